"""Core review jobs: cleaning, the wide review-product table, staging and
the two marts, plus the marts and checks built on the same staged rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.operators import clean, marts, quality
from reviewmart.operators.changes import changes
from reviewmart.operators.staging import staged_rows, stg_reviews
from reviewmart.schemas import PRODUCT_FIELDS, REVIEW_FIELDS, REVIEW_ORDER_COLUMNS
from reviewmart.sources.tables import product_feed, review_feed


def cleaned_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviews over the nine fields, renamed."""
    return clean.clean_reviews(review_feed(spark, tables_dir))


def cleaned_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product line over the nine fields, renamed."""
    return clean.clean_products(product_feed(spark, tables_dir))


def review_product_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct wide review-product table (17 columns)."""
    return clean.review_product(cleaned_reviews(spark, tables_dir), cleaned_products(spark, tables_dir))


def staged(spark: SparkSession, tables_dir: str, load_date: dt.date | str | None = None) -> DataFrame:
    """Staged rows without the per-item numbering (what the marts read)."""
    return staged_rows(review_product_table(spark, tables_dir), load_date)


def join_reviews_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (distinct review, product line) pair before duplicate removal."""
    return clean.join_reviews_products(
        cleaned_reviews(spark, tables_dir), cleaned_products(spark, tables_dir)
    )


def stg_reviews_job(spark: SparkSession, tables_dir: str, load_date=None) -> DataFrame:
    """The staging table, with per-item review numbers."""
    return stg_reviews(review_product_table(spark, tables_dir), load_date)


def product_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six review measures per product (the flagship mart)."""
    return marts.product_summary_of_feeds(cleaned_reviews(spark, tables_dir), cleaned_products(spark, tables_dir))


def reviews_over_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily review volume in date order."""
    counts = marts.reviews_over_time_of_feeds(cleaned_reviews(spark, tables_dir), cleaned_products(spark, tables_dir))
    return counts.orderBy(F.col("review_date").asc_nulls_first())


def product_summary_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four declared checks run on the product summary."""
    return quality.product_summary_checks(product_summary_job(spark, tables_dir))


def drop_incomplete_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.drop_incomplete_reviews(review_product_table(spark, tables_dir))


def audit_missing_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audit_missing_values(review_product_table(spark, tables_dir))


def preview_rows_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the product summary in product-key order
    (a top-n: Spark keeps ``n`` rows per task and merges them)."""
    return marts.preview_rows(product_summary_job(spark, tables_dir), n, ["parent_asin"])


def avg_helpful_per_item_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean helpful votes per item over the cleaned reviews."""
    return cleaned_reviews(spark, tables_dir).groupBy("asin").agg(
        F.avg("helpful_vote").alias("avg_helpful_vote")
    )


def row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct rows of both feeds and of the joined pairs."""
    return (
        quality.row_counts(review_feed(spark, tables_dir), "reviews")
        .unionByName(quality.row_counts(product_feed(spark, tables_dir), "products"))
        .unionByName(quality.joined_row_counts(cleaned_reviews(spark, tables_dir), cleaned_products(spark, tables_dir), "review_product"))
    )


def audit_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audit_duplicates(product_feed(spark, tables_dir))


def check_unique_product_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(product_feed(spark, tables_dir), "parent_asin")


def null_counts_per_field_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_counts(review_feed(spark, tables_dir), REVIEW_FIELDS, "reviews").unionByName(
        quality.null_counts(product_feed(spark, tables_dir), PRODUCT_FIELDS, "products")
    )


def product_key_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.product_key_conflicts(product_feed(spark, tables_dir))


def orphan_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_reviews(cleaned_reviews(spark, tables_dir), product_feed(spark, tables_dir))


def unreviewed_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unreviewed_products(product_feed(spark, tables_dir), review_feed(spark, tables_dir))


# Marts over the staged rows. Those by product sum up the reviews before they meet the listings.


def _review_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.review_rows(cleaned_reviews(spark, tables_dir))


def sentiment_by_main_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sentiment_by_main_category(staged(spark, tables_dir))


def daily_sentiment_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.daily_sentiment_counts(staged(spark, tables_dir))


def monthly_product_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = marts.monthly_product_ratings(_review_rows(spark, tables_dir))
    return marts.per_listing(ratings, cleaned_products(spark, tables_dir), ("reviews", "rated"))


def store_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.store_summary(_review_rows(spark, tables_dir), cleaned_products(spark, tables_dir))


def verified_rating_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    gaps = marts.verified_rating_gap(_review_rows(spark, tables_dir))
    return marts.per_listing(gaps, cleaned_products(spark, tables_dir), ("verified_n", "unverified_n"))


def rating_histogram_per_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    histogram = marts.rating_histogram_per_product(_review_rows(spark, tables_dir))
    return marts.per_listing(histogram, cleaned_products(spark, tables_dir), tuple(histogram.columns[1:]))


def catalog_rating_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    gaps = marts.catalog_rating_gap(_review_rows(spark, tables_dir), product_feed(spark, tables_dir))
    return marts.per_listing(gaps, cleaned_products(spark, tables_dir), ())


def price_band_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.price_band_ratings(staged(spark, tables_dir))


def top_products_per_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.top_products_per_category(_review_rows(spark, tables_dir), cleaned_products(spark, tables_dir))


def rolling_7day_review_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.rolling_7day_review_volume(marts.daily_counts(staged(spark, tables_dir)))


def cumulative_reviews_per_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    running = marts.cumulative_reviews_per_product(_review_rows(spark, tables_dir))
    return marts.per_listing(running, cleaned_products(spark, tables_dir), ("daily_reviews", "cumulative_reviews"))


def first_review_per_item_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = staged(spark, tables_dir).withColumnRenamed("is_verified_purchase", "verified_purchase")
    return marts.first_review_per_item(rows, REVIEW_ORDER_COLUMNS)


def category_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One health row per feed category over both feeds."""
    return quality.category_overview(
        review_feed(spark, tables_dir, ("category",)), product_feed(spark, tables_dir, ("category",))
    )


def product_summary_changes_job(
    spark: SparkSession, tables_dir: str, before: dt.date = dt.date(2025, 2, 28), after: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """What changed in the product summary between the loads of two landing dates."""

    def summary(day: dt.date) -> DataFrame:
        landed = F.col("received_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
        reviews = review_feed(spark, tables_dir, ("received_at",)).where(landed).drop("received_at")
        products = product_feed(spark, tables_dir, ("received_at",)).where(landed).drop("received_at")
        return marts.product_summary_of_feeds(clean.clean_reviews(reviews), clean.clean_products(products))

    return changes(summary(before), summary(after), "parent_asin", {"total_reviews": "reviews_before"})
