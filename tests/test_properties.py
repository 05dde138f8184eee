"""Laws the jobs must keep, and the shape of their physical plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import diff_rows
from reviewmart.jobs import core
from reviewmart.operators import clean, marts
from reviewmart.operators.staging import staged_rows, stg_reviews
from reviewmart.sources.tables import product_feed, review_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_is_idempotent(spark, sf001):
    once = clean.clean_reviews(review_feed(spark, sf001))
    assert once.count() == once.distinct().count()


def test_deduplicating_listings_first_equals_wide_distinct(spark, sf001):
    reviews = core.cleaned_reviews(spark, sf001)
    products = core.cleaned_products(spark, sf001)
    fast = clean.review_product(reviews, products)
    literal = clean.review_product_literal(reviews, products)
    assert fast.count() == literal.count()
    assert fast.exceptAll(literal).count() == 0 and literal.exceptAll(fast).count() == 0


def test_mart_totals_match_staging(spark, sf001):
    rows = core.staged(spark, sf001)
    n = rows.count()
    summary = marts.product_summary(rows)
    totals = summary.agg(
        F.sum("total_reviews"), F.max(F.col("positive_reviews") + F.col("negative_reviews") - F.col("total_reviews"))
    ).collect()[0]
    assert totals[0] == n and totals[1] <= 0
    assert marts.daily_counts(rows).agg(F.sum("review_count")).collect()[0][0] == n


def test_review_numbers_are_one_to_n_and_partition_independent(spark, sf001):
    wide = core.review_product_table(spark, sf001)
    a = stg_reviews(wide, "2024-06-01", partitions=3)
    b = stg_reviews(wide, "2024-06-01", partitions=11)
    per_item = a.groupBy("asin").agg(F.count(F.lit(1)).alias("n"), F.min("review_id"), F.max("review_id"),
                                     F.count_distinct("review_id").alias("d"))
    bad = per_item.where((F.col("min(review_id)") != 1) | (F.col("max(review_id)") != F.col("n")) | (F.col("d") != F.col("n")))
    assert bad.count() == 0
    assert diff_rows(a.collect(), b.collect()) is None


def test_marts_run_without_python_or_windows(spark, sf001):
    for df in (core.product_summary_job(spark, sf001), core.reviews_over_time_job(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "Window" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = review_feed(spark, sf001).groupBy("asin").agg(F.avg("helpful_vote"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "images" not in plan and "received_at" not in plan


def test_broadcast_when_asked(spark, sf001):
    reviews = core.cleaned_reviews(spark, sf001)
    products = core.cleaned_products(spark, sf001)
    joined = clean.join_reviews_products(reviews, products, broadcast_products=True)
    joined.collect()
    assert "BroadcastHashJoin" in _plan(joined)


def test_staging_columns(spark, sf001):
    stg = core.stg_reviews_job(spark, sf001)
    assert [f.dataType.simpleString() for f in stg.schema.fields] == [
        "double", "string", "string", "string", "string", "string", "timestamp", "boolean", "bigint",
        "double", "string", "double", "bigint", "string", "string", "bigint", "string", "date",
    ]
    assert staged_rows(core.review_product_table(spark, sf001)).where(F.col("review_date").isNull()).count() > 0
    assert product_feed(spark, sf001).columns[0] == "average_rating"


def test_join_key_filter_reaches_both_scans(spark, sf001):
    df = core.product_summary_job(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(formatted)
    assert text.count("PushedFilters: [IsNotNull(parent_asin)]") == 2
    assert "images" not in text and "received_at" not in text and "details" not in text
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
