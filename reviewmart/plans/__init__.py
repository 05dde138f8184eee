"""End-to-end dataflows that write: cleaning to Parquet, publishing the wide
table, the per-category full refresh and the incremental maintenance jobs."""
