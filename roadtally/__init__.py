"""Road-traffic analytics on Apache Spark, from the sensor topic to the dashboard database."""

__version__ = "0.1.0"
