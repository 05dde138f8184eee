"""Streaming jobs run over the landed review feed until it is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart.session import new_run_dir
from reviewmart.sources.tables import product_feed, table_path
from reviewmart.streaming import alerts, feed_load
from reviewmart.streaming import reviews as stream


def streaming_daily_review_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream.daily_review_counts(spark, table_path(tables_dir, "review_feed"), new_run_dir(spark, "stream-daily"))


def streaming_product_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream.product_summary_stream(
        spark, table_path(tables_dir, "review_feed"), product_feed(spark, tables_dir),
        new_run_dir(spark, "stream-summary"),
    )


def streaming_dedup_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream.dedup_reviews_stream(spark, table_path(tables_dir, "review_feed"), new_run_dir(spark, "stream-dedup"))


def streaming_hourly_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream.hourly_arrivals(spark, table_path(tables_dir, "review_feed"), new_run_dir(spark, "stream-hourly"))


def streaming_watermarked_day_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream.watermarked_day_counts(
        spark, table_path(tables_dir, "review_feed"), new_run_dir(spark, "stream-watermark")
    )


def streaming_feed_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw feed lines as a stream; returns the stored reviews."""
    root = new_run_dir(spark, "feed-load")
    feed_load.load_feed_lines(spark, table_path(tables_dir, "feed_lines"), root)
    return feed_load.stored_reviews(spark, root)


def streaming_complaint_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch the review feed for products that suddenly draw complaints; returns the alerts that stand."""
    root = new_run_dir(spark, "complaint-alerts")
    alerts.watch_complaints(spark, table_path(tables_dir, "review_feed"), root)
    return alerts.current_alerts(spark, root)
