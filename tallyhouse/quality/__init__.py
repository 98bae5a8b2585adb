"""Data quality checks and audits for deliveries and all layers. Reports omit names and emails."""
