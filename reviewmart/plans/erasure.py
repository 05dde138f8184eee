"""Stored review datasets from which reviewers can be erased for good.

``load`` stores the cleaned feeds, the wide review-product table and both marts
below one folder. ``erase_reviewers`` first notes who is to be erased and then
rewrites all of them; from then on every load leaves these reviewers out. The
note holds digests, not the ids themselves. Both can be repeated at any time,
also after a run that stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.operators import clean, marts
from reviewmart.schemas import CLEAN_REVIEW_COLUMNS
from reviewmart.sources.versions import VersionedDatasets, read_if_stored

DATASETS = ("products", "reviews", "review_product", "product_summary", "reviews_over_time")

#: Key and count of each mart.
_MARTS = {"product_summary": ("parent_asin", "total_reviews"), "reviews_over_time": ("review_date", "review_count")}


def _digest() -> Column:
    return F.sha2("user_id", 256)


def _erased(spark: SparkSession, root: str) -> DataFrame:
    return read_if_stored(spark, f"{root}/erased", "digest string")


def _without(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """Rows of reviewers who are not erased; rows without a reviewer stay."""
    return rows.join(erased, _digest() == erased["digest"], "left_anti")


def stage_tables(stored: VersionedDatasets, products: DataFrame, reviews: DataFrame, wide: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write the next version of all datasets, the marts from what was written before."""
    products, reviews = stored.stage("products", products), stored.stage("reviews", reviews)
    wide = clean.review_product(reviews.select(CLEAN_REVIEW_COLUMNS), products) if wide is None else wide
    return {
        "reviews": reviews,
        "review_product": stored.stage("review_product", wide),
        "product_summary": stored.stage("product_summary", marts.product_summary_of_feeds(reviews, products)),
        "reviews_over_time": stored.stage("reviews_over_time", marts.reviews_over_time_of_feeds(reviews, products)),
    }


def open_datasets(spark: SparkSession, root: str) -> VersionedDatasets:
    """The stored datasets; older copies that a stopped run left are emptied first."""
    stored = VersionedDatasets(spark, root, DATASETS)
    stored.clear()
    return stored


def load(spark: SparkSession, root: str, raw_reviews: DataFrame, raw_products: DataFrame) -> VersionedDatasets:
    """Store both feeds in full, without erased reviewers, with the tables built from them."""
    stored = open_datasets(spark, root)
    reviews = clean.clean_reviews(_without(raw_reviews, _erased(spark, root)))
    stage_tables(stored, clean.clean_products(raw_products), reviews)
    stored.publish()
    return stored


def erase_reviewers(spark: SparkSession, root: str, users: DataFrame) -> DataFrame:
    """Erase the reviews of ``users`` (user_id) from all stored datasets.

    Returns for each dataset its rows before and after, and for the marts how
    many of the rows that stay count fewer reviews than before.
    """
    stored = open_datasets(spark, root)
    requested = users.where(F.col("user_id").isNotNull()).select(_digest().alias("digest")).distinct()
    requested.join(_erased(spark, root), "digest", "left_anti").write.mode("append").parquet(f"{root}/erased")
    erased = _erased(spark, root)
    before = {name: stored.read(name) for name in DATASETS}
    after = stage_tables(stored, before["products"], _without(before["reviews"], erased), _without(before["review_product"], erased))
    report = [(name, before[name].count(), rows.count(), _reduced(before[name], rows, *_MARTS[name]) if name in _MARTS else 0) for name, rows in after.items()]
    stored.publish()
    return spark.createDataFrame(report, "dataset string, rows_before bigint, rows_after bigint, rows_reduced bigint")


def _reduced(before: DataFrame, after: DataFrame, key: str, count: str) -> int:
    """Rows of a mart whose count fell; null is a key like any other."""
    earlier = before.select(F.col(key).alias("key"), F.col(count).alias("earlier"))
    return after.join(earlier, F.col(key).eqNullSafe(F.col("key"))).where(F.col(count) < F.col("earlier")).count()
