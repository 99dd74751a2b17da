"""Data sources and sinks: the topic, the raw data lake, Parquet tables and the serving database."""
