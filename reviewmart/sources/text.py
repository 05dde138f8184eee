"""Plain text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text files (plain or compressed; files, folders or globs) as rows of
    ``value``, one per line without its line break. Splittable files are
    read in parallel by byte ranges."""
    return spark.read.text(path)
