"""Cleaning: rename feed fields, remove repeated review lines, join.

Deduplication is a whole-row ``distinct``: Spark hashes every column, so a
product or reviewer holding a large share of the rows does not concentrate
work on one task, and floating-point keys are normalised (NaN equals NaN,
0.0 equals -0.0) as the cleaning rules require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.schemas import (
    CLEAN_PRODUCT_COLUMNS,
    CLEAN_REVIEW_COLUMNS,
    PRODUCT_FIELDS,
    PRODUCT_RENAMES,
    REVIEW_FIELDS,
    REVIEW_PRODUCT_COLUMNS,
    REVIEW_RENAMES,
)


def rename_reviews(raw_reviews: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nine raw review fields to their cleaned names (rating -> user_rating,
    title -> review_title, text -> review_text), after the columns ``keep``."""
    return raw_reviews.select(*keep, *[F.col(c).alias(REVIEW_RENAMES.get(c, c)) for c in REVIEW_FIELDS])


def rename_products(raw_products: DataFrame) -> DataFrame:
    """Nine raw listing fields with description, features and title prefixed
    by ``item_``."""
    return raw_products.select(
        *[F.col(c).alias(PRODUCT_RENAMES.get(c, c)) for c in PRODUCT_FIELDS]
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over every column of ``df``."""
    return df.distinct()


def clean_reviews(raw_reviews: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Renamed, distinct reviews. ``by`` adds columns (such as the feed
    category) that are kept and take part in the row identity."""
    renamed = raw_reviews.select(
        *by, *[F.col(c).alias(REVIEW_RENAMES.get(c, c)) for c in REVIEW_FIELDS]
    )
    return renamed.distinct()


def clean_products(raw_products: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Renamed product lines, every line kept (listings are not deduplicated)."""
    return raw_products.select(
        *by, *[F.col(c).alias(PRODUCT_RENAMES.get(c, c)) for c in PRODUCT_FIELDS]
    )


def join_reviews_products(
    reviews: DataFrame,
    products: DataFrame,
    by: tuple[str, ...] = (),
    broadcast_products: bool | None = None,
) -> DataFrame:
    """Pair each review with every product line of its product.

    Inner equi-join on ``parent_asin`` (and the ``by`` columns): null and
    unmatched keys drop out, and a product with k lines repeats each of its
    reviews k times. Spark picks the strategy from the products' measured
    size (``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time by
    adaptive execution) and falls back to a sort-merge join. Adaptive execution
    splits its skewed partitions, but not where the joined rows are then grouped
    by product: sum the reviews up first there (``marts.per_listing``).
    ``broadcast_products=True`` forces a broadcast for callers who know the
    listing table is small.
    """
    right = F.broadcast(products) if broadcast_products else products
    keys = [*by, "parent_asin"]
    joined = reviews.join(right, keys, "inner")
    return joined.select(*by, *REVIEW_PRODUCT_COLUMNS)


def review_product(
    reviews: DataFrame,
    products: DataFrame,
    by: tuple[str, ...] = (),
    broadcast_products: bool | None = None,
) -> DataFrame:
    """The distinct wide review-product table.

    Equal to ``distinct(join(reviews, products))`` when ``reviews`` is
    already distinct: every joined row carries all columns of both sides, so
    duplicate pairs can only come from duplicate product lines. Removing
    those on the small listing side first avoids shuffling the wide joined
    rows (review text, arrays) just to deduplicate them.
    """
    distinct_products = products.distinct()
    return join_reviews_products(reviews, distinct_products, by, broadcast_products)


def review_product_literal(reviews: DataFrame, products: DataFrame,
                           by: tuple[str, ...] = ()) -> DataFrame:
    """The same table computed as written: join, then a wide distinct."""
    return join_reviews_products(reviews, products, by).distinct()


def drop_incomplete_reviews(review_product_rows: DataFrame) -> DataFrame:
    """Remove rows lacking a rating (null or NaN) or a review text (null).

    Empty and blank texts are kept.
    """
    rated = F.col("user_rating").isNotNull() & ~F.isnan("user_rating")
    return review_product_rows.where(rated & F.col("review_text").isNotNull())


__all__ = [
    "CLEAN_PRODUCT_COLUMNS",
    "CLEAN_REVIEW_COLUMNS",
    "clean_products",
    "clean_reviews",
    "dedup_rows",
    "drop_incomplete_reviews",
    "join_reviews_products",
    "rename_products",
    "rename_reviews",
    "review_product",
    "review_product_literal",
]
