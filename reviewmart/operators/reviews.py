"""Review-level reports over the cleaned (distinct) reviews or raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions.columns import (
    MILLIS_PER_DAY,
    epoch_millis_to_day,
    epoch_millis_to_timestamp,
    instant_millis,
    is_rated,
)
from reviewmart.schemas import REVIEW_FIELDS



def top_helpful_reviews(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Per product, the reviews with the most helpful votes, ties kept.

    rank = 1 + the number of the product's rows with strictly more votes.
    Instead of a window over every review of a product (one task for a hot
    product), the vote values are aggregated first: per (product, votes) a
    count, then a window over those distinct values gives each value its
    rank, and the reviews are joined back on (product, votes) for the values
    within the top ``k`` ranks only.
    """
    rows = reviews.where(F.col("parent_asin").isNotNull() & F.col("helpful_vote").isNotNull())
    levels = rows.groupBy("parent_asin", "helpful_vote").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy("parent_asin").orderBy(F.desc("helpful_vote")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = levels.select(
        "parent_asin",
        "helpful_vote",
        (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("long").alias("rank"),
    ).where(F.col("rank") <= k)
    return rows.join(ranked, ["parent_asin", "helpful_vote"], "inner").select(
        "parent_asin", "rank", "asin", "user_id", "timestamp", "helpful_vote", "rating"
    )


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, products, mean rating, first and last review
    time and verified share.

    The distinct product count uses a two-level aggregation (reviewer and
    product first) so the most active reviewer is combined map-side too.
    """
    rows = reviews.where(F.col("user_id").isNotNull())
    per_product = rows.groupBy("user_id", "parent_asin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(is_rated("rating"), F.col("rating"))).alias("rating_sum"),
        F.count_if(is_rated("rating")).alias("rated"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
        F.count_if(F.col("verified_purchase")).alias("verified"),
        F.count("verified_purchase").alias("flagged"),
    )
    out = per_product.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("reviews"),
        F.count("parent_asin").alias("products"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
        epoch_millis_to_timestamp(F.min("first_ms")).alias("first_review"),
        epoch_millis_to_timestamp(F.max("last_ms")).alias("last_review"),
        F.try_divide(F.sum("verified"), F.sum("flagged")).alias("verified_share"),
    )
    return out


def lateness_band(lag_ms: F.Column) -> F.Column:
    """unknown / early / on_time (< 2 days) / late (< 30 days) / very_late."""
    return (
        F.when(lag_ms.isNull(), F.lit("unknown"))
        .when(lag_ms < 0, F.lit("early"))
        .when(lag_ms < 2 * MILLIS_PER_DAY, F.lit("on_time"))
        .when(lag_ms < 30 * MILLIS_PER_DAY, F.lit("late"))
        .otherwise(F.lit("very_late"))
    )


def late_review_report(lines: DataFrame) -> DataFrame:
    """Lines per feed category and lateness band, with the largest lag in
    whole days."""
    arrived = instant_millis("received_at", lines.schema["received_at"].dataType)
    lag = arrived - F.col("timestamp")
    banded = lines.select("category", lag.alias("lag"), lateness_band(lag).alias("band"))
    return banded.groupBy("category", "band").agg(
        F.count(F.lit(1)).alias("lines"),
        F.floor(F.max("lag") / F.lit(MILLIS_PER_DAY)).cast("long").alias("max_lag_days"),
    )


def duplicate_review_groups(lines: DataFrame) -> DataFrame:
    """Groups of review lines repeating the same nine values (two or more),
    with line count, distinct arrival times and distinct image lists."""
    groups = lines.groupBy(*REVIEW_FIELDS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("received_at").alias("deliveries"),
        # Distinct image lists, a missing list counted as one value of its own.
        F.count_distinct(F.struct(F.col("images").isNull().alias("none"), F.col("images").alias("v"))).alias(
            "image_variants"
        ),
    )
    return groups.where(F.col("lines") >= 2).select(
        "user_id", "asin", "parent_asin", "timestamp", "lines", "deliveries", "image_variants"
    )


def review_length_stats(reviews: DataFrame) -> DataFrame:
    """Per product: reviews, reviews with text, empty or blank texts, mean
    and largest text length in code points."""
    from reviewmart.functions.columns import WHITESPACE_RUN

    text = F.col("text")
    length = F.char_length(text)
    blank = text.isNotNull() & (F.regexp_replace(text, WHITESPACE_RUN, "") == "")
    return (
        reviews.where(F.col("parent_asin").isNotNull())
        .groupBy("parent_asin")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(text).alias("with_text"),
            F.count_if(blank).alias("empty_texts"),
            F.avg(length).alias("avg_length"),
            F.max(length).cast("long").alias("max_length"),
        )
    )


def yearly_category_volume(lines: DataFrame) -> DataFrame:
    """Distinct reviews (with category in the identity) per category and
    UTC year of writing."""
    distinct = lines.select("category", *REVIEW_FIELDS).distinct()
    year = F.year(epoch_millis_to_day("timestamp")).alias("year")
    return distinct.groupBy("category", year).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("verified_purchase")).alias("verified")
    )


def latest_review_votes(lines: DataFrame) -> DataFrame:
    """Per review identity (user_id, asin, timestamp): the latest helpful-vote
    figure, line and delivery counts and the last arrival time.

    One aggregation: ``max_by`` over (arrival time, votes) picks the largest
    non-null vote among the latest arrival's lines.
    """
    keyed = lines.where(
        F.col("user_id").isNotNull() & F.col("asin").isNotNull() & F.col("timestamp").isNotNull()
    )
    return keyed.groupBy("user_id", "asin", "timestamp").agg(
        F.max_by("helpful_vote", F.struct(F.col("received_at"), F.col("helpful_vote").isNotNull(), F.col("helpful_vote"))).alias(
            "helpful_vote"
        ),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("received_at").alias("deliveries"),
        F.max("received_at").alias("last_received"),
    )


def landing_day_report(lines: DataFrame) -> DataFrame:
    """A daily load monitor: per feed category and UTC landing date, the
    lines landed, the distinct reviews among them, how many of those were
    never landed before (in any earlier day of that category), the repeated
    lines and the lines landing 30 days or more after they were written.

    Lines are first combined per (category, day, review); the earliest
    landing day of each review is a window over those rows, so no day is
    compared with all earlier days.
    """
    arrived = instant_millis("received_at", lines.schema["received_at"].dataType)
    day = F.to_date(F.col("received_at")).alias("landing_day")
    keyed = lines.select("category", day, *REVIEW_FIELDS, arrived.alias("arrived_ms"))
    per_review_day = keyed.groupBy("category", "landing_day", *REVIEW_FIELDS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("arrived_ms") - F.col("timestamp") >= F.lit(30 * MILLIS_PER_DAY)).alias("late"),
    )
    # The window's groups are one review's landing days, at most one row per
    # day however many copies of the review were delivered.
    same_review = Window.partitionBy("category", *REVIEW_FIELDS)
    flagged = per_review_day.withColumn("first_day", F.min("landing_day").over(same_review))
    return flagged.groupBy("category", "landing_day").agg(
        F.sum("n").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_reviews"),
        F.count_if(F.col("first_day") == F.col("landing_day")).alias("new_reviews"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_lines"),
        F.sum("late").cast("long").alias("late_lines"),
    )


def cohort_retention(reviews: DataFrame) -> DataFrame:
    """Reviewers by the month of their first review, and how many of them write again in each later month.

    A reviewer is reduced to the months with a review of theirs, so repeated
    lines change nothing and very active reviewers are small.
    """
    month = F.trunc(epoch_millis_to_day("timestamp"), "month")
    rows = reviews.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    months = rows.groupBy("user_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("reviewers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("reviewers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_later", size.alias("cohort_size"), "reviewers", (F.col("reviewers") / size).alias("retention"))
