"""Data sources and sinks: schemas, Parquet tables, the warehouse layout and the Kafka broker."""
