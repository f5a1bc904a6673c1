"""Data sources and sinks: topics, Parquet layers, star schema stores and databases."""
