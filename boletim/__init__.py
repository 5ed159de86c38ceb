"""School analytics on Spark: exam results and school census to marts, checks and dashboard tables."""

__version__ = "0.1.0"
