"""Sales, time-series, product, customer and market basket analytics.

All fact rows are counted, including duplicates and returns, and sums ignore nulls. Where possible,
facts are aggregated before dimension joins to avoid skew from high-volume customers.
"""
