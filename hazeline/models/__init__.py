"""Models trained on historical sensor network data using Spark aggregations and MLlib."""
