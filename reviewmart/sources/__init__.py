"""Readers and writers: landed Parquet tables, JSON Lines feeds, text files,
catalog tables and the sinks the jobs publish to."""
