"""Marts over the staged review rows.

Every mart is one grouped aggregation (partial aggregation on the map side,
so a product or day holding a large share of rows costs one partial row per
task, not a hot task) or a window over such an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions.columns import epoch_millis_to_day, is_rated, rating_sentiment


def _rated_avg(c: str) -> F.Column:
    """Mean over values that are neither null nor NaN; null when none."""
    return F.avg(F.when(is_rated(c), F.col(c)))


def summary_measures() -> list:
    """The six per-product measures of the product summary."""
    return [
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("user_rating").alias("average_rating"),
        F.sum("helpful_vote").alias("total_helpful_votes"),
        F.count_if(F.col("is_verified_purchase")).alias("count_verified_purchases"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive_reviews"),
        F.count_if(F.col("sentiment") == "Negative").alias("negative_reviews"),
    ]


def product_summary(staged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Six review measures per product.

    total_reviews counts rows (unrated included); average_rating is the mean
    of non-null ratings (NaN if one is NaN); total_helpful_votes is null when
    every vote is null; the last three count verified, Positive and Negative
    rows. ``by`` prefixes grouping columns such as the feed category.
    """
    return staged.groupBy(*by, "parent_asin").agg(*summary_measures())


def review_rows(reviews: DataFrame) -> DataFrame:
    """Distinct cleaned reviews of a known product, with the staged flag and sentiment."""
    return reviews.where(F.col("parent_asin").isNotNull()).withColumns({
        "is_verified_purchase": F.col("verified_purchase").cast("boolean"), "sentiment": rating_sentiment("user_rating")})


def per_listing(
    measures: DataFrame, products: DataFrame, counts: tuple[str, ...], by: tuple[str, ...] = (), listing: tuple[str, ...] = ()
) -> DataFrame:
    """Measures of the joined review-product rows from measures of the reviews alone.

    A review counts once for each distinct listing line of its product, so the
    columns ``counts`` are multiplied by the number of lines; means stay. Both
    sides of the join hold summed rows: a product with most of the reviews is
    as small as any other. ``listing`` names listing columns to split by.
    """
    lines = products.where(F.col("parent_asin").isNotNull()).distinct().groupBy(*by, "parent_asin", *listing).agg(F.count(F.lit(1)).alias("_lines"))
    joined = measures.join(lines, [*by, "parent_asin"])
    return joined.select(*listing, *[(F.col(c) * F.col("_lines")).alias(c) if c in counts else F.col(c) for c in measures.columns])


SUMMARY_COUNTS = ("total_reviews", "total_helpful_votes", "count_verified_purchases", "positive_reviews", "negative_reviews")


def product_summary_of_feeds(reviews: DataFrame, products: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``product_summary`` of distinct reviews joined to the distinct listing lines."""
    return per_listing(product_summary(review_rows(reviews), by), products, SUMMARY_COUNTS, by)


def daily_counts(staged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per UTC day of writing; null timestamps form one null day."""
    day = epoch_millis_to_day("timestamp").alias("review_date")
    return staged.groupBy(*by, day).agg(F.count(F.lit(1)).alias("review_count"))


def reviews_over_time(staged: DataFrame) -> DataFrame:
    """Daily review volume in date order, the null day first."""
    return daily_counts(staged).orderBy(F.col("review_date").asc_nulls_first())


def reviews_over_time_of_feeds(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """``daily_counts`` of distinct reviews joined to the distinct listing lines."""
    known = reviews.where(F.col("parent_asin").isNotNull())
    per_product = known.groupBy("parent_asin", epoch_millis_to_day("timestamp").alias("review_date")).agg(F.count(F.lit(1)).alias("review_count"))
    return per_listing(per_product, products, ("review_count",)).groupBy("review_date").agg(F.sum("review_count").alias("review_count"))


def reviews_over_time_by_category(staged: DataFrame) -> DataFrame:
    return daily_counts(staged, ("category",))


def sentiment_by_main_category(staged: DataFrame) -> DataFrame:
    """Sentiment mix and mean rating per shop department."""
    s = F.col("sentiment")
    return staged.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(s == "Positive").alias("positive"),
        F.count_if(s == "Neutral").alias("neutral"),
        F.count_if(s == "Negative").alias("negative"),
        _rated_avg("user_rating").alias("avg_rating"),
    )


def daily_sentiment_counts(staged: DataFrame) -> DataFrame:
    """Rows per UTC day and sentiment label."""
    day = epoch_millis_to_day("timestamp").alias("review_date")
    return staged.groupBy(day, "sentiment").agg(F.count(F.lit(1)).alias("review_count"))


def monthly_product_ratings(staged: DataFrame) -> DataFrame:
    """Per product and UTC calendar month: rows, rated rows, mean rating."""
    month = F.trunc(epoch_millis_to_day("timestamp"), "month").alias("month")
    return (
        staged.where(F.col("timestamp").isNotNull())
        .groupBy("parent_asin", month)
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(is_rated("user_rating")).alias("rated"),
            _rated_avg("user_rating").alias("avg_rating"),
        )
    )


def store_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per store: products reviewed, reviews, mean rating, verified reviews.

    ``reviews`` are summed up per product, then per store of its listing lines.
    """
    per_product = reviews.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(is_rated("user_rating"), F.col("user_rating"))).alias("rating_sum"),
        F.count_if(is_rated("user_rating")).alias("rated"),
        F.count_if(F.col("is_verified_purchase")).alias("verified"),
    )
    return per_listing(per_product, products, ("n", "rating_sum", "rated", "verified"), listing=("store",)).groupBy("store").agg(
        F.count("parent_asin").alias("products"),
        F.sum("n").alias("reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
        F.sum("verified").alias("verified_reviews"),
    )


def verified_rating_gap(staged: DataFrame) -> DataFrame:
    """Mean rating of verified against unverified purchases per product."""
    rated = is_rated("user_rating")
    v = F.col("is_verified_purchase")
    r = F.col("user_rating")
    out = staged.groupBy("parent_asin").agg(
        F.count_if(rated & (v == F.lit(True))).alias("verified_n"),
        F.avg(F.when(rated & (v == F.lit(True)), r)).alias("verified_avg"),
        F.count_if(rated & (v == F.lit(False))).alias("unverified_n"),
        F.avg(F.when(rated & (v == F.lit(False)), r)).alias("unverified_avg"),
    )
    return out.withColumn("gap", F.col("verified_avg") - F.col("unverified_avg"))


def rating_histogram_per_product(staged: DataFrame) -> DataFrame:
    """Counts of 1 to 5 stars, other values and missing ratings per product."""
    r = F.col("user_rating")
    whole = [F.count_if(r == float(k)).alias(f"stars_{k}") for k in range(1, 6)]
    exact = r.isin(1.0, 2.0, 3.0, 4.0, 5.0)
    return staged.groupBy("parent_asin").agg(
        *whole,
        F.count_if(r.isNotNull() & (F.isnan(r) | ~exact)).alias("other_ratings"),
        F.count_if(r.isNull()).alias("unrated"),
    )


def catalog_rating_gap(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Mean review rating against the catalog's own average per product.

    The catalog figure counts only when every listing line with one agrees.
    """
    review_avg = staged.groupBy("parent_asin").agg(_rated_avg("user_rating").alias("review_avg"))
    catalog = (
        products.where(F.col("parent_asin").isNotNull() & F.col("average_rating").isNotNull())
        .groupBy("parent_asin")
        .agg(
            F.min("average_rating").alias("lo"),
            F.max("average_rating").alias("hi"),
        )
        .select(
            "parent_asin",
            F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("catalog_avg"),
            (F.col("lo") != F.col("hi")).alias("catalog_conflict"),
        )
    )
    out = review_avg.join(catalog, "parent_asin", "left")
    return out.select(
        "parent_asin",
        "review_avg",
        "catalog_avg",
        F.coalesce(F.col("catalog_conflict"), F.lit(False)).alias("catalog_conflict"),
        (F.col("review_avg") - F.col("catalog_avg")).alias("gap"),
    )


def price_band(c: str = "price") -> F.Column:
    """Price band label: under_10, 10_25, 25_50, 50_100, 100_plus or unknown."""
    p = F.col(c)
    return (
        F.when(p.isNull() | F.isnan(p), F.lit("unknown"))
        .when(p < 10, F.lit("under_10"))
        .when(p < 25, F.lit("10_25"))
        .when(p < 50, F.lit("25_50"))
        .when(p < 100, F.lit("50_100"))
        .otherwise(F.lit("100_plus"))
    )


def price_band_ratings(staged: DataFrame) -> DataFrame:
    """Reviews, mean rating and positive share per price band."""
    return staged.groupBy(price_band().alias("band")).agg(
        F.count(F.lit(1)).alias("reviews"),
        _rated_avg("user_rating").alias("avg_rating"),
        (F.count_if(F.col("sentiment") == "Positive") / F.count(F.lit(1))).alias("positive_share"),
    )


def top_products_per_category(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most reviewed products of each shop department.

    The window runs over per-product counts (one row per product), so a
    department with a dominant product is no hotter than any other.
    """
    reviewed = reviews.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("reviews"))
    counts = per_listing(reviewed, products, ("reviews",), listing=("main_category",))
    w = Window.partitionBy("main_category").orderBy(F.desc("reviews"), F.asc("parent_asin"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= k).select("main_category", "rank", "parent_asin", "reviews")


def rolling_7day_review_volume(daily: DataFrame) -> DataFrame:
    """Reviews of each day and of the six days before it.

    Runs over the daily series (one row per day), so the window's single
    partition holds at most one row per calendar day.
    """
    dated = daily.where(F.col("review_date").isNotNull()).withColumn(
        "_day", F.unix_date("review_date")
    )
    w = Window.orderBy("_day").rangeBetween(-6, 0)
    return dated.select(
        "review_date", "review_count", F.sum("review_count").over(w).alias("rolling_7d")
    )


def cumulative_reviews_per_product(staged: DataFrame) -> DataFrame:
    """Running total of each product's reviews by UTC day.

    The running sum is a window over per-(product, day) counts, whose size is
    bounded by products times days whatever the review volume.
    """
    day = epoch_millis_to_day("timestamp").alias("review_date")
    daily = (
        staged.where(F.col("timestamp").isNotNull())
        .groupBy("parent_asin", day)
        .agg(F.count(F.lit(1)).alias("daily_reviews"))
    )
    w = Window.partitionBy("parent_asin").orderBy("review_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_reviews", F.sum("daily_reviews").over(w))


def first_review_per_item(staged: DataFrame, order_columns: list[str]) -> DataFrame:
    """The first review of each item by the staging order, with its item's
    review count.

    Computed as an arg-min aggregate (``min_by`` over a sort key struct)
    rather than a numbered window, so it is a map-side-combined aggregation
    even for an item with most of the reviews.
    """
    # Sort key matching the staging order: nulls first, NaN after numbers.
    parts = []
    for c in order_columns:
        parts.append(F.col(c).isNotNull().alias(f"{c}__set"))
        parts.append(F.col(c).alias(c))
    key = F.struct(*parts)
    picked = F.struct(
        F.col("review_date"), F.col("user_id"), F.col("user_rating"), F.col("sentiment")
    )
    agg = staged.groupBy("asin").agg(
        F.min_by(picked, key).alias("first"), F.count(F.lit(1)).alias("reviews")
    )
    return agg.select(
        "asin",
        "first.review_date",
        "first.user_id",
        "first.user_rating",
        "first.sentiment",
        "reviews",
    )


def preview_rows(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a top-n:
    every task keeps its own ``n`` best rows and only those are merged)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
