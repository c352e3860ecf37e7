"""Models trained on connection data, using Spark ML or grouped aggregations."""
