"""Models trained on telemetry and tickets using Spark ML and distributed aggregations."""
