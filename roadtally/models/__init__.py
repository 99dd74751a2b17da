"""Statistical models of roads and zones, trained on aggregates computed in Spark."""
