"""Readers and writers: Parquet tables, JSON deliveries, received files and relational tables."""
