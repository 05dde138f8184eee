"""Word jobs over text lines, partial word tallies and review texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart.operators import text as ops
from reviewmart.sources.tables import review_feed, text_lines, word_tallies


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-kept word counts over every text line."""
    return ops.word_count(text_lines(spark, tables_dir).select("value"))


def tokenize_whitespace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tokenize_whitespace(text_lines(spark, tables_dir).select("line_id", "value"))


def sum_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sum_word_counts(word_tallies(spark, tables_dir).select("word", "word_count"))


def review_text_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.review_text_word_count(review_feed(spark, tables_dir).distinct())


def word_count_by_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count_by_sentiment(review_feed(spark, tables_dir).distinct())


def product_review_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_keywords(review_feed(spark, tables_dir).distinct())
