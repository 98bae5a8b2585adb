"""Models trained on warehouse data: customer segments, recommendations and question topics."""
