"""Approximate and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart.jobs.core import staged
from reviewmart.jobs.reviews import distinct_reviews
from reviewmart.operators import approx
from reviewmart.sources.tables import text_lines


def approx_distinct_reviewers_per_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_reviewers(distinct_reviews(spark, tables_dir))


def approx_helpful_vote_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_quantiles(staged(spark, tables_dir), "main_category", "helpful_vote")


def approx_top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.top_words(text_lines(spark, tables_dir).select("value"))


def sample_reviews_by_sentiment_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return approx.sample_by_sentiment(distinct_reviews(spark, tables_dir), 0.01, seed)
