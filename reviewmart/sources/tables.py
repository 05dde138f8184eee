"""Landed feed tables.

A landing folder holds one Parquet dataset per feed: ``review_feed``,
``product_feed`` (both with ``category`` and ``received_at`` columns added
on landing), ``feed_lines`` (raw JSON Lines text, one row per line),
``text_lines`` (plain text, one row per line) and ``word_tallies`` (partial
word counts). Readers select only the columns a job needs, so Parquet
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.schemas import PRODUCT_FIELDS, REVIEW_FIELDS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet dataset (a file, folder or glob)."""
    return spark.read.parquet(table_path(tables_dir, name))


def review_feed(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The review feed over its nine declared fields (plus ``extra`` columns)."""
    return read_table(spark, tables_dir, "review_feed").select(*REVIEW_FIELDS, *extra)


def product_feed(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The product-listing feed over its nine declared fields (plus ``extra``)."""
    return read_table(spark, tables_dir, "product_feed").select(*PRODUCT_FIELDS, *extra)


def panel_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews by members of a tester panel, over the nine declared fields."""
    return read_table(spark, tables_dir, "panel_reviews").select(*REVIEW_FIELDS)


def feed_lines(spark: SparkSession, tables_dir: str, feed: str | None = None) -> DataFrame:
    """Raw feed lines; ``feed`` selects ``review`` or ``meta`` lines."""
    df = read_table(spark, tables_dir, "feed_lines")
    if feed is not None:
        df = df.where(F.col("feed") == feed)
    return df


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_tallies")
