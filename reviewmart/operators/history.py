"""Product-listing history: latest snapshot and slowly changing versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.schemas import PRODUCT_FIELDS

_VALUE_FIELDS = [c for c in PRODUCT_FIELDS if c != "parent_asin"]


def latest_product_snapshot(lines: DataFrame, count: Column | None = None) -> DataFrame:
    """One row per product key: the values of a line with the greatest
    ``received_at`` (ties broken by the line's values, so the pick is
    repeatable) and the product's line count (``count`` is the number of lines
    that a row stands for, one by default). One aggregation; ``max_by``
    is combined map-side, so a product with many lines is no hot spot."""
    keyed = lines.where(F.col("parent_asin").isNotNull())
    pick = F.struct(*[F.col(c) for c in _VALUE_FIELDS], F.col("received_at"))
    order = F.struct(F.col("received_at"), *[F.col(c) for c in _VALUE_FIELDS])
    agg = keyed.groupBy("parent_asin").agg(
        F.max_by(pick, order).alias("latest"), F.sum(F.lit(1) if count is None else count).alias("lines")
    )
    return agg.select("parent_asin", *[F.col(f"latest.{c}").alias(c) for c in _VALUE_FIELDS],
                      F.col("latest.received_at").alias("received_at"), "lines")


def product_versions(lines: DataFrame) -> DataFrame:
    """Every distinct listing version per product with its validity period.

    A version is a distinct combination of the nine declared values; it is
    valid from its earliest arrival until the next version's. The window
    runs over versions (a handful per product), not over lines.
    """
    keyed = lines.where(F.col("parent_asin").isNotNull())
    versions = keyed.groupBy(*PRODUCT_FIELDS).agg(F.min("received_at").alias("valid_from"))
    # Equal arrival times are ordered by price, title and store, then by the
    # remaining values so that the numbering is repeatable.
    w = Window.partitionBy("parent_asin").orderBy(
        F.col("valid_from").asc(),
        *[
            F.col(c).asc_nulls_first()
            for c in ("price", "title", "store", "average_rating", "rating_number", "main_category",
                      "description", "features")
        ],
    )
    numbered = versions.select(
        "*",
        F.row_number().over(w).cast("long").alias("version_no"),
        F.lead("valid_from").over(w).alias("valid_to"),
    )
    return numbered.select(
        "parent_asin",
        "version_no",
        *_VALUE_FIELDS,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
