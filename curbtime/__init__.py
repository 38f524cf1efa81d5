"""Trip-reliability analytics on Spark: ingest and clean monthly taxi files and analyze delays."""

__version__ = "0.1.0"
