"""Incremental jobs over the landing days of the landed feeds.

The first run catches up on the backlog; the last days are then run one by one,
each merged into what is stored, as a daily job would. State lives in a fresh
folder below the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewmart.plans import deliveries
from reviewmart.plans import incremental as inc
from reviewmart.schemas import PRODUCT_FIELDS
from reviewmart.session import new_run_dir
from reviewmart.sources.tables import product_feed, review_feed


#: Landing days that get a run of their own after the backlog.
DAILY_RUNS = 2


def _day_by_day(run: Callable[..., DataFrame], *feeds: DataFrame) -> DataFrame:
    """``run`` on the lines landed up to the backlog's last day, then up to each later day."""
    days = inc.landing_days(*feeds)
    for day in days[-DAILY_RUNS - 1 : -1]:
        run(*[lines.where(inc.landing_day() <= day) for lines in feeds])
    return run(*feeds)


def incremental_dedup_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = new_run_dir(spark, "dedup-append")
    return _day_by_day(lambda lines: inc.dedup_append(spark, state, lines), review_feed(spark, tables_dir, ("received_at",)))


def incremental_product_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = review_feed(spark, tables_dir, ("received_at",))
    products = product_feed(spark, tables_dir, ("received_at",))
    state = new_run_dir(spark, "product-summary")
    return _day_by_day(lambda *feeds: inc.incremental_product_summary(spark, state, *feeds), reviews, products)


def incremental_reviews_over_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = review_feed(spark, tables_dir, ("received_at",))
    products = product_feed(spark, tables_dir, ("received_at",))
    state = new_run_dir(spark, "reviews-over-time")
    return _day_by_day(lambda *feeds: inc.incremental_reviews_over_time(spark, state, *feeds), reviews, products)


def withdraw_delivery_job(spark: SparkSession, tables_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """Store all deliveries, then withdraw those of ``days`` (default: every Monday of 2023 and 2024)."""
    if days is None:
        days = [dt.date(2023, 1, 2) + dt.timedelta(weeks=week) for week in range(105)]
    state = new_run_dir(spark, "deliveries")
    deliveries.load_deliveries(spark, state, review_feed(spark, tables_dir, ("received_at",)), product_feed(spark, tables_dir))
    return deliveries.withdraw_deliveries(spark, state, days)


def latest_product_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = product_feed(spark, tables_dir, ("received_at",))
    out = inc.latest_product_snapshot(spark, new_run_dir(spark, "snapshot"), products)
    return out.select("parent_asin", *[c for c in PRODUCT_FIELDS if c != "parent_asin"], "received_at", "lines")


def product_history_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = product_feed(spark, tables_dir, ("received_at",))
    return inc.product_history(spark, new_run_dir(spark, "history"), products)
