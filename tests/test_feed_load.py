"""The continuous load of feed lines: any grouping of lines, stops and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff_rows, duck_rows
from reviewmart.jobs import duckdb_sql as sql
from reviewmart.jobs.streaming import streaming_feed_load_job
from reviewmart.streaming import feed_load


def _stores(spark, root):
    bad = feed_load.read_store(spark, root, "quarantine").collect()
    listings = feed_load.read_store(spark, root, "listings").collect()
    return feed_load.stored_reviews(spark, root).collect(), bad, listings


def _matches(stores, folder):
    reviews, bad, listings = stores
    assert diff_rows(reviews, duck_rows(sql.STREAMING_FEED_LOAD_SQL, folder)[1]) is None
    assert diff_rows(bad, duck_rows(sql.QUARANTINE_BAD_LINES_SQL, folder)[1]) is None
    good = f"SELECT * FROM ({sql.SCAN_PRODUCTS_JSONL_SQL}) WHERE line_id NOT IN (SELECT line_id FROM ({sql.QUARANTINE_BAD_LINES_SQL}))"
    assert diff_rows(listings, duck_rows(good, folder)[1]) is None


def test_one_batch(spark, sf001, odd):
    for folder in (sf001, odd):
        assert diff_rows(streaming_feed_load_job(spark, folder).collect(), duck_rows(sql.STREAMING_FEED_LOAD_SQL, folder)[1]) is None


def test_a_stop_between_the_stores_loses_and_repeats_nothing(spark, sf0001, scratch, monkeypatch):
    # The lines land in five files in no order, the last one after a restart.
    lines = spark.read.parquet(f"{sf0001}/feed_lines.parquet").withColumn("file", F.pmod(F.xxhash64("line_id"), F.lit(5)))
    for file in range(4):
        lines.where(F.col("file") == file).drop("file").write.parquet(f"{scratch}/landing/{file}")
    root, write = f"{scratch}/stores", feed_load.write_part
    for failing in ("listings", "reviews", "finished"):

        def stop(rows, root, name, batch_id, failing=failing):
            if name == failing and batch_id > 0:
                raise OSError("stopped for the test")
            write(rows, root, name, batch_id)

        monkeypatch.setattr(feed_load, "write_part", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            feed_load.load_feed_lines(spark, f"{scratch}/landing/*", root, files_per_batch=1)
        # Readers see the first batch alone, not the parts of the stopped one.
        first = spark.read.parquet(f"{root}/reviews/batch=0").count()
        assert feed_load.read_store(spark, root, "reviews").count() == first
    monkeypatch.setattr(feed_load, "write_part", write)
    feed_load.load_feed_lines(spark, f"{scratch}/landing/*", root, files_per_batch=1)
    lines.where(F.col("file") == 4).drop("file").write.parquet(f"{scratch}/landing/4")
    feed_load.load_feed_lines(spark, f"{scratch}/landing/*", root, files_per_batch=1)
    _matches(_stores(spark, root), sf0001)
    feed_load.load_feed_lines(spark, f"{scratch}/landing/*", root)
    _matches(_stores(spark, root), sf0001)
