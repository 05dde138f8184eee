"""Approximate and sampled summaries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.columns import rating_sentiment
from reviewmart.operators.text import words
from reviewmart.session import checkpoint_root


def distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Reviews and distinct reviewers per product.

    Counted exactly at every size: rows are summed up per product and reviewer
    first, so a busy product is spread over its reviewers.
    """
    pairs = reviews.where(F.col("parent_asin").isNotNull()).groupBy("parent_asin", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("parent_asin").agg(F.sum("n").alias("reviews"), F.count("user_id").alias("reviewers"))


def approx_quantiles(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of ``value`` per ``group``.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group and
    returns values from the data; the rank error is at most n / accuracy.
    """
    rows = df.where(F.col(value).isNotNull())
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        group,
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def top_words(lines: DataFrame, share: float = 0.005, text_col: str = "value") -> DataFrame:
    """Words making up at least ``share`` of all words, with their counts.

    The counts come from one map-side-combined aggregation over the data;
    the total is summed from the (much smaller) per-word table, so the
    threshold costs no second pass over the text. Counts are exact, which
    is within any stated error.
    """
    counts = words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("approx_count"))
    # The per-word table is stored once (reliable checkpoint) and read twice.
    checkpoint_root(lines.sparkSession)
    counts = counts.checkpoint()
    total = counts.agg(F.sum("approx_count")).collect()[0][0] or 0
    return counts.where(F.col("approx_count") >= F.lit(share * total)).select("word", "approx_count")


def sample_by_sentiment(reviews: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of ``fraction`` of each sentiment class.

    Each row is kept when a seeded 64-bit hash of its nine values falls in
    the lowest ``fraction`` of the hash range, so the decision is
    independent per row, the same for the same seed and does not depend on
    partitioning or task retries.
    """
    labelled = reviews.withColumn("sentiment", rating_sentiment("rating"))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in reviews.columns])
    u = F.pmod(h, F.lit(1 << 40)) / F.lit(float(1 << 40))
    return labelled.where(u < F.lit(fraction))
