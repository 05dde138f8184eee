"""Incremental and streaming jobs: final tables, reruns, resumption, restarts."""

from __future__ import annotations

import datetime as dt

from compare import diff_rows, duck_rows
from reviewmart.jobs import duckdb_sql as sql
from reviewmart.plans import incremental as inc
from reviewmart.schemas import PRODUCT_FIELDS
from reviewmart.sources.tables import product_feed, review_feed
from reviewmart.streaming import reviews as stream


def test_summary_by_day_reruns_and_resumes(spark, sf0001, scratch):
    reviews = review_feed(spark, sf0001, ("received_at",))
    products = product_feed(spark, sf0001, ("received_at",))
    days = inc.landing_days(reviews, products)
    state = f"{scratch}/summary"
    # A first catch-up that stops after a middle day ...
    cut = days[len(days) // 2]
    inc.incremental_product_summary(
        spark, state, reviews.where(inc.landing_day() <= cut), products.where(inc.landing_day() <= cut)
    )
    # ... then a full catch-up that resumes, and a rerun that changes nothing.
    first = inc.incremental_product_summary(spark, state, reviews, products).collect()
    again = inc.incremental_product_summary(spark, state, reviews, products).collect()
    _, want = duck_rows(sql.PRODUCT_SUMMARY_SQL, sf0001)
    assert diff_rows(first, want) is None and diff_rows(again, want) is None


def test_daily_runs_match_one_pass(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(inc, "_WHOLE", 2)  # marts are also read across parts written in full
    reviews = review_feed(spark, sf0001, ("received_at",))
    products = product_feed(spark, sf0001, ("received_at",))
    days = inc.landing_days(reviews, products)
    for day in days[-5:]:
        landed = inc.landing_day() <= day
        out = inc.incremental_reviews_over_time(spark, f"{scratch}/daily", reviews.where(landed), products.where(landed))
    _, want = duck_rows(sql.INCREMENTAL_REVIEWS_OVER_TIME_SQL, sf0001)
    assert diff_rows(out.collect(), want) is None


def test_dedup_append_rerun_adds_nothing(spark, sf0001, scratch):
    lines = review_feed(spark, sf0001, ("received_at",))
    store = f"{scratch}/store"
    inc.dedup_append(spark, store, lines)
    again = inc.dedup_append(spark, store, lines)
    _, want = duck_rows(sql.INCREMENTAL_DEDUP_APPEND_SQL, sf0001)
    assert diff_rows(again.collect(), want) is None


def test_snapshot_keeps_latest_line(spark, sf0001, scratch):
    products = product_feed(spark, sf0001, ("received_at",))
    inc.latest_product_snapshot(spark, f"{scratch}/snap", products.where(inc.landing_day() <= inc.landing_days(products)[-6]))
    out = inc.latest_product_snapshot(spark, f"{scratch}/snap", products)
    _, want = duck_rows(sql.LATEST_PRODUCT_SNAPSHOT_SQL, sf0001)
    assert diff_rows(out.select("parent_asin", "received_at", "lines").collect(), want) is None
    assert out.columns[1:10] == [c for c in PRODUCT_FIELDS if c != "parent_asin"] + ["received_at"]


def _landing_folder(spark, sf, folder, parts=4):
    """Split the landed review lines into ``parts`` files by a hash of the
    line, so that repeats of one review (and lines of one hour) fall into
    different files and, read one file per batch, into different batches."""
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{sf}/review_feed.parquet")
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in lines.columns if c != "images"]), F.lit(parts))
    for i in range(parts):
        lines.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")


def test_streams_over_several_batches_and_a_restart(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    _landing_folder(spark, sf0001, landing)
    glob = f"{landing}/*"
    state = f"{scratch}/daily"
    first = stream.daily_review_counts(spark, glob, state, files_per_batch=1).collect()
    # A restart over the same input and checkpoint must give the same result.
    second = stream.daily_review_counts(spark, glob, state, files_per_batch=1).collect()
    _, want = duck_rows(sql.STREAMING_DAILY_REVIEW_COUNTS_SQL, sf0001)
    assert diff_rows(first, want) is None and diff_rows(second, want) is None
    dedup = stream.dedup_reviews_stream(spark, glob, f"{scratch}/dedup", files_per_batch=1).collect()
    _, want = duck_rows(sql.STREAMING_DEDUP_REVIEWS_SQL, sf0001)
    # The earliest arrival is exact when a review's lines come in arrival
    # order; here the files split them arbitrarily, so only the rows are
    # compared.
    assert diff_rows([tuple(r)[:9] for r in dedup], [tuple(r)[:9] for r in want]) is None
    hourly = stream.hourly_arrivals(spark, glob, f"{scratch}/hourly", files_per_batch=1).collect()
    _, want = duck_rows(sql.STREAMING_HOURLY_ARRIVALS_SQL, sf0001)
    assert diff_rows(hourly, want) is None
    summary = stream.product_summary_stream(
        spark, glob, product_feed(spark, sf0001), f"{scratch}/summary", files_per_batch=1
    ).collect()
    _, want = duck_rows(sql.STREAMING_PRODUCT_SUMMARY_SQL, sf0001)
    assert diff_rows(summary, want) is None


def test_watermark_drops_only_late_lines(spark, scratch):
    # Made-up review lines: a repeat within the delay, then a line that
    # arrives after the watermark has passed it.
    rows = [
        (5.0, "t", "x", "A1", "P1", "u1", 1704067200000, True, 1, "C", dt.datetime(2024, 1, 1, 10)),
        (5.0, "t", "x", "A1", "P1", "u1", 1704067200000, True, 1, "C", dt.datetime(2024, 1, 1, 11)),
        (4.0, "t", "y", "A2", "P1", "u2", 1704153600000, True, 1, "C", dt.datetime(2024, 1, 10, 10)),
    ]
    late = [(3.0, "t", "z", "A3", "P1", "u3", 1704067200000, True, 1, "C", dt.datetime(2024, 1, 2, 10))]
    schema = stream.LANDED_REVIEW_SCHEMA
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/a")
    state = f"{scratch}/wm"
    stream.watermarked_day_counts(spark, f"{scratch}/in/*", state, delay="1 day")
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{scratch}/in/b")
    got = {r.review_date: r.review_count for r in stream.watermarked_day_counts(spark, f"{scratch}/in/*", state, "1 day").collect()}
    assert got == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 2): 1}


def test_stream_dedup_treats_zero_signs_and_nan_as_equal(spark, scratch):
    # Made-up review lines that differ only in the sign of a zero rating or
    # repeat a NaN rating.
    base = ("t", "x", "A1", "P1", "u1", 1704067200000, True, 1, "C")
    rows = [
        (0.0,) + base + (dt.datetime(2024, 1, 1, 10),),
        (-0.0,) + base + (dt.datetime(2024, 1, 1, 11),),
        (float("nan"),) + base + (dt.datetime(2024, 1, 1, 12),),
        (float("nan"),) + base + (dt.datetime(2024, 1, 1, 13),),
    ]
    spark.createDataFrame(rows, stream.LANDED_REVIEW_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/a")
    got = stream.daily_review_counts(spark, f"{scratch}/in/*", f"{scratch}/s1").collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 1, 1), 2)]
    dedup = stream.dedup_reviews_stream(spark, f"{scratch}/in/*", f"{scratch}/s2").collect()
    assert len(dedup) == 2
