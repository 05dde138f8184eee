"""The staging view over the wide review-product table.

Types the review time, renames the verified flag, numbers each item's
reviews, labels sentiment from the stars and stamps the load date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.columns import (
    epoch_millis_to_timestamp,
    rating_sentiment,
    timestamp_to_day,
)
from reviewmart.operators.sequence import number_within
from reviewmart.schemas import REVIEW_ORDER_COLUMNS, STAGING_COLUMNS


def _load_date(load_date: dt.date | str | None):
    """The given load date, or today's UTC date whatever the session zone."""
    if load_date is None:
        return timestamp_to_day(F.current_timestamp())
    return F.lit(str(load_date)).cast("date")


def staged_rows(
    review_product_rows: DataFrame,
    load_date: dt.date | str | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Staging columns except ``review_id``, keeping the raw ``timestamp``.

    The marts read this form: none of them needs the per-item numbering, so
    they skip its shuffle. ``timestamp`` stays for day arithmetic; ``extra``
    names further columns to carry (a feed category, a review number).
    """
    return review_product_rows.select(
        *extra,
        "user_rating",
        "review_title",
        "review_text",
        "asin",
        "parent_asin",
        "user_id",
        epoch_millis_to_timestamp("timestamp").alias("review_date"),
        F.col("verified_purchase").cast("boolean").alias("is_verified_purchase"),
        "helpful_vote",
        "average_rating",
        "main_category",
        "price",
        "rating_number",
        "store",
        "item_title",
        rating_sentiment("user_rating").alias("sentiment"),
        _load_date(load_date).alias("etl_loaded_date"),
        "timestamp",
    )


def stg_reviews(
    review_product_rows: DataFrame,
    load_date: dt.date | str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The 18-column staging table.

    ``review_id`` numbers each asin's rows from 1 by review time, ties
    broken by the remaining columns (nulls first, NaN after numbers), with a
    numbering that stays balanced when one item has most of the reviews.
    ``load_date`` defaults to today's UTC date.
    """
    order = [F.col(c).asc_nulls_first() for c in REVIEW_ORDER_COLUMNS]
    rows = review_product_rows.select("asin", *REVIEW_ORDER_COLUMNS)
    numbered = number_within(rows, "asin", order, "review_id", partitions)
    return staged_rows(numbered, load_date, ("review_id",)).select(*STAGING_COLUMNS)
