"""Batch refresh: raw feeds to cleaned Parquet, the wide review-product
table, the staging view, both marts and their checks.

Every output is replaced in full (overwrite), so a rerun -- also one after
a stopped run -- leaves the same tables as one clean run. Stages hand over
through stored datasets, which cuts lineage: a lost executor costs a
recomputation of one stage, not of the whole chain.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.operators import clean, feeds, marts, quality
from reviewmart.operators.staging import staged_rows, stg_reviews
from reviewmart.schemas import PRODUCT_FIELDS, REVIEW_FIELDS
from reviewmart.sources.jsonl import parse_lines, read_category, validate_lines
from reviewmart.sources.sinks import (
    publish_view,
    save_table_overwrite,
    write_parquet_overwrite,
)

DEFAULT_OUTPUT_FILES = 24


def clean_to_parquet(
    raw_reviews: DataFrame,
    raw_products: DataFrame,
    output_review: str,
    output_meta: str,
    partitions: int | None = DEFAULT_OUTPUT_FILES,
) -> None:
    """Clean both raw feeds and store them as Parquet, replacing both folders.

    Reviews are renamed and made distinct over their nine fields; product
    lines are renamed and all kept. ``partitions`` output files per dataset
    (``None`` lets adaptive execution decide and saves a shuffle).
    """
    write_parquet_overwrite(clean.clean_reviews(raw_reviews), output_review, partitions)
    write_parquet_overwrite(clean.clean_products(raw_products), output_meta, partitions)


def publish_review_product(
    spark: SparkSession,
    input_review: str,
    input_meta: str,
    table: str,
    broadcast_products: bool | None = None,
) -> DataFrame:
    """Join the cleaned datasets and replace the wide review-product table."""
    reviews = spark.read.parquet(input_review)
    products = spark.read.parquet(input_meta)
    joined = clean.review_product(reviews, products, broadcast_products=broadcast_products)
    save_table_overwrite(joined, table)
    return spark.table(table)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if needed, optionally at an explicit location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def table_tags(categories: list[str]) -> dict[str, str]:
    """A table-name prefix per category: lower-cased, other characters as
    ``_``; a short hash of the exact name is added where two categories would
    otherwise share a prefix (names compare exactly, tables do not)."""
    base = {c: re.sub(r"[^0-9a-z]+", "_", c.lower()).strip("_") or "category" for c in categories}
    counts: dict[str, int] = {}
    for b in base.values():
        counts[b] = counts.get(b, 0) + 1
    tags = {}
    for c, b in base.items():
        if counts[b] > 1:
            b = f"{b}_{hashlib.sha1(c.encode('utf-8')).hexdigest()[:8]}"
        tags[c] = b
    return tags


def read_category_feeds(spark: SparkSession, root: str, categories: list[str], mode: str = "PERMISSIVE"):
    """Raw JSON Lines feeds of several categories, each row tagged with its
    category (``raw/review/<category>.jsonl.gz`` and
    ``raw/meta/meta_<category>.jsonl.gz`` below ``root``)."""
    reviews, products = [], []
    for c in categories:
        r, p = read_category(spark, root, c, mode)
        reviews.append(r.withColumn("category", F.lit(c)))
        products.append(p.withColumn("category", F.lit(c)))
    return reduce(DataFrame.unionByName, reviews), reduce(DataFrame.unionByName, products)


def full_refresh(
    spark: SparkSession,
    raw_reviews: DataFrame,
    raw_products: DataFrame,
    root: str,
    database: str,
    load_date: dt.date | str | None = None,
    parallel_categories: int = 4,
) -> DataFrame:
    """Rebuild every category from its raw feeds to checked marts.

    ``raw_reviews`` and ``raw_products`` carry a ``category`` column (see
    ``read_category_feeds``); each category value is one feed pair and only
    meets its own lines. Writes below ``root`` and into ``database``:

    * ``root/clean/reviews`` and ``root/clean/products``: cleaned datasets,
      one Parquet partition folder per category, written in one pass each;
    * ``<tag>_review_product``: the distinct wide table of each category;
    * ``<tag>_stg_reviews``: the staging view, over the table ``<tag>_stg_reviews_rows``;
    * ``<tag>_product_summary`` and ``<tag>_reviews_over_time``: the marts.

    Returns the check report, one row per category and check. Errors
    propagate to the caller.
    """
    by = ("category",)
    ensure_database(spark, database, f"{root}/warehouse")
    review_dir, product_dir = f"{root}/clean/reviews", f"{root}/clean/products"
    cleaned_reviews = clean.clean_reviews(raw_reviews.select("category", *REVIEW_FIELDS), by)
    cleaned_products = clean.clean_products(raw_products.select("category", *PRODUCT_FIELDS), by)
    write_parquet_overwrite(cleaned_reviews, review_dir, partition_by=["category"])
    write_parquet_overwrite(cleaned_products, product_dir, partition_by=["category"])
    # The category list is metadata (one entry per landed feed pair).
    categories = sorted(
        r[0]
        for r in raw_reviews.select("category")
        .unionByName(raw_products.select("category"))
        .distinct()
        .collect()
    )
    tags = table_tags(categories)
    # With the schema given, a category such as 01 is not read back as a number.
    reviews_all = spark.read.schema(cleaned_reviews.schema).parquet(review_dir)
    products_all = spark.read.schema(cleaned_products.schema).parquet(product_dir)

    def build(category: str) -> DataFrame:
        tag = f"`{database}`.`{tags[category]}"
        in_category = F.col("category") == F.lit(category)
        reviews = reviews_all.where(in_category).drop("category")
        products = products_all.where(in_category).drop("category")
        wide_name = f"{tag}_review_product`"
        place = f"{root}/warehouse/{tags[category]}"
        save_table_overwrite(clean.review_product(reviews, products), wide_name, path=f"{place}_review_product")
        wide = spark.table(wide_name)
        publish_view(stg_reviews(wide, load_date), f"{tag}_stg_reviews`", f"{place}_stg_reviews")
        rows = staged_rows(wide, load_date)
        summary_name = f"{tag}_product_summary`"
        save_table_overwrite(marts.product_summary(rows), summary_name, path=f"{place}_product_summary")
        save_table_overwrite(marts.daily_counts(rows), f"{tag}_reviews_over_time`", path=f"{place}_reviews_over_time")
        return quality.product_summary_checks(spark.table(summary_name)).select(
            F.lit(category).alias("category"), "*"
        )

    # Categories are independent chains of jobs; submitting them from a few
    # threads lets small categories use the slots a large one leaves idle.
    # Any failure is raised here, after the other chains finish.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_categories, len(categories)))) as pool:
        reports = list(pool.map(build, categories))
    if not reports:
        schema = "category string, check_name string, column_name string, failures bigint, passed boolean"
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, reports)


def save_word_counts(lines: DataFrame, path: str, text_col: str = "value") -> None:
    """Count the white-space separated words of text lines and write one
    ``word<TAB>count`` line per word into the new folder ``path`` (fails if
    it exists)."""
    from reviewmart.operators.text import word_count
    from reviewmart.sources.sinks import write_word_counts_text

    write_word_counts_text(word_count(lines, text_col), path)


def save_word_totals(tallies: DataFrame, table: str) -> DataFrame:
    """Roll partial word tallies up per word and save them as a new table
    (fails if it exists)."""
    from reviewmart.operators.text import sum_word_counts
    from reviewmart.sources.sinks import save_table_create

    save_table_create(sum_word_counts(tallies), table)
    return tallies.sparkSession.table(table)


def quarantine_lines(lines: DataFrame, folder: str) -> None:
    """Part raw feed lines into good and bad ones, and store both below ``folder``.

    ``quarantine`` holds the bad lines with their reason; ``review`` and
    ``meta`` hold the parsed rows of the good lines of each feed.
    """
    write_parquet_overwrite(feeds.bad_lines(lines), f"{folder}/quarantine")
    for feed, schema in feeds.FEED_SCHEMAS.items():
        good = validate_lines(lines.where(F.col("feed") == feed), schema).where(F.col("reason").isNull())
        write_parquet_overwrite(parse_lines(good, schema, ("line_id", "category")), f"{folder}/{feed}")
