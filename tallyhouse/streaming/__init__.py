"""Structured Streaming jobs for the loads and monitors.

Each job checkpoints to the warehouse and writes idempotently, so it can restart without losing
or duplicating data. No job uses a watermark: orders can arrive months late, and late rows must
not be dropped.
"""
