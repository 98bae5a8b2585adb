"""A sales warehouse on Apache Spark: from raw order deliveries to a star schema and its reports."""

__version__ = "0.1.0"
