"""Batch jobs that load source data through the Bronze, Silver and Gold layers."""
