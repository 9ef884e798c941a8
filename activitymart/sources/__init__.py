"""Data sources and sinks: raw exports, Parquet tables and relational databases."""
