"""Air-quality analytics on Spark, from raw sensor messages to a validated air-quality index."""

__version__ = "0.1.0"
