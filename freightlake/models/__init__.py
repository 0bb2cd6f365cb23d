"""Models trained on Silver data with MLlib and Spark aggregations."""
