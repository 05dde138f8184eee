"""Stored review datasets from which faulty deliveries can be withdrawn.

Each stored review keeps the dates of the deliveries that brought it, so a
delivery can be taken out as if it had never landed: a review goes only when no
other delivery brought it too. All datasets are rewritten together; any step can
be repeated, also after a run that stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.operators import clean
from reviewmart.operators.changes import changes
from reviewmart.plans.erasure import DATASETS, stage_tables
from reviewmart.plans.incremental import landing_day
from reviewmart.schemas import CLEAN_REVIEW_COLUMNS
from reviewmart.sources.versions import VersionedDatasets


def open_deliveries(spark: SparkSession, root: str) -> VersionedDatasets:
    """The stored datasets, with the column ``landed`` in ``reviews``."""
    stored = VersionedDatasets(spark, root, (*DATASETS, "withdrawn"))
    stored.clear()
    return stored


def load_deliveries(spark: SparkSession, root: str, raw_reviews: DataFrame, raw_products: DataFrame) -> VersionedDatasets:
    """Add the reviews of some deliveries (with ``received_at``) to those stored, and take over the listings."""
    stored = open_deliveries(spark, root)
    lines = clean.rename_reviews(raw_reviews, ("received_at",)).withColumn("received_at", landing_day())
    reviews = lines.groupBy(*CLEAN_REVIEW_COLUMNS).agg(F.collect_set("received_at").alias("landed"))
    if stored.version:
        both = stored.read("reviews").unionByName(reviews)
        reviews = both.groupBy(*CLEAN_REVIEW_COLUMNS).agg(F.array_distinct(F.flatten(F.collect_list("landed"))).alias("landed"))
    _publish(stored, clean.clean_products(raw_products), reviews)
    return stored


def withdraw_deliveries(spark: SparkSession, root: str, days: list[dt.date]) -> DataFrame:
    """Take the deliveries of some dates out of all datasets.

    Returns the products that have lost reviews, with their number of reviews
    and mean rating before and after.
    """
    stored = open_deliveries(spark, root)
    faulty = F.array(*map(F.lit, days)).cast("array<date>")
    reviews = stored.read("reviews").withColumn("landed", F.array_except("landed", faulty)).where(F.size("landed") > 0)
    _publish(stored, stored.read("products"), reviews)
    return stored.read("withdrawn")


def _publish(stored: VersionedDatasets, products: DataFrame, reviews: DataFrame) -> None:
    """Rewrite all datasets, and note what changed in the product summary."""
    after = stage_tables(stored, products, reviews)["product_summary"]
    before = stored.read("product_summary") if stored.version else after
    changed = changes(before, after, "parent_asin", {"total_reviews": "reviews_before", "average_rating": "rating_before"})
    lost = changed.withColumn("reviews_after", F.coalesce("total_reviews", F.lit(0))).where(F.col("reviews_before") > F.col("reviews_after"))
    stored.stage("withdrawn", lost.select("parent_asin", "reviews_before", "reviews_after", "rating_before", F.col("average_rating").alias("rating_after")))
    stored.publish()
