"""Jobs that run the writing dataflows into a fresh folder below the
session's checkpoint root and return what they stored."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.jobs import core
from reviewmart.plans import refresh, search, star
from reviewmart.session import new_run_dir
from reviewmart.sources.sinks import publish_view, save_table_overwrite
from reviewmart.sources.tables import feed_lines, product_feed, review_feed, text_lines, word_tallies


def new_database(spark: SparkSession, run: str) -> str:
    """A new database below the folder of a run; returns its name."""
    database = f"reviewmart_{uuid.uuid4().hex[:12]}"
    refresh.ensure_database(spark, database, f"{run}/warehouse")
    return database


def product_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the product summary in full, store it as a table and return that."""
    return _stored(spark, core.product_summary_job(spark, tables_dir), "product_summary")


def reviews_over_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily review volume in full, store it as a table and return that in date order."""
    stored = _stored(spark, core.reviews_over_time_job(spark, tables_dir), "reviews_over_time")
    return stored.orderBy(F.col("review_date").asc_nulls_first())


def stg_reviews_job(spark: SparkSession, tables_dir: str, load_date=None) -> DataFrame:
    """Store the numbered staging rows and return the view that is published over them."""
    staging = new_database(spark, new_run_dir(spark, "staging"))
    return publish_view(core.stg_reviews_job(spark, tables_dir, load_date), f"`{staging}`.`stg_reviews`")


def _stored(spark: SparkSession, mart: DataFrame, name: str) -> DataFrame:
    table = f"`{new_database(spark, new_run_dir(spark, name))}`.`{name}`"
    save_table_overwrite(mart, table)
    return spark.table(table)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the word counts of all text lines as text and return what was written."""
    folder = f"{new_run_dir(spark, 'words')}/counts"
    refresh.save_word_counts(text_lines(spark, tables_dir).select("value"), folder)
    parts = F.split("value", "\t")
    return spark.read.text(folder).select(parts[0].alias("word"), parts[1].cast("long").alias("count"))


def sum_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the total of each word as a new table and return it."""
    database = new_database(spark, new_run_dir(spark, "word-totals"))
    return refresh.save_word_totals(word_tallies(spark, tables_dir).select("word", "word_count"), f"`{database}`.`word_totals`")


def quarantine_bad_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part the feed lines into stored good rows and a quarantine; returns the quarantine."""
    folder = new_run_dir(spark, "feed-lines")
    refresh.quarantine_lines(feed_lines(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/quarantine")


def clean_to_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean both feeds into Parquet and return the stored cleaned reviews."""
    run = new_run_dir(spark, "clean")
    out_review, out_meta = f"{run}/parquet/review", f"{run}/parquet/meta"
    refresh.clean_to_parquet(review_feed(spark, tables_dir), product_feed(spark, tables_dir), out_review, out_meta)
    return spark.read.parquet(out_review)


def publish_review_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, then publish the wide table from the cleaned datasets."""
    run = new_run_dir(spark, "publish")
    out_review, out_meta = f"{run}/parquet/review", f"{run}/parquet/meta"
    refresh.clean_to_parquet(review_feed(spark, tables_dir), product_feed(spark, tables_dir), out_review, out_meta)
    database = new_database(spark, run)
    return refresh.publish_review_product(spark, out_review, out_meta, f"`{database}`.`review_product`")


def full_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every category of the landed feeds; return the check report."""
    run = new_run_dir(spark, "full-refresh")
    database = f"reviewmart_{uuid.uuid4().hex[:12]}"
    return refresh.full_refresh(
        spark,
        review_feed(spark, tables_dir, ("category",)),
        product_feed(spark, tables_dir, ("category",)),
        run,
        database,
    )


def review_star_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both feeds into the star schema, publish its tables and return the facts with their identifiers."""
    root = new_run_dir(spark, "star")
    star.load(spark, review_feed(spark, tables_dir), product_feed(spark, tables_dir, ("received_at",)), root)
    database = new_database(spark, root)
    star.publish(spark, root, database)
    return star.described_facts(*[spark.table(f"`{database}`.`{name}`") for name in ("facts", "products", "reviewers")])


def review_search_job(spark: SparkSession, tables_dir: str, phrases: tuple[str, ...] = ("leaked pump", "itchy rash", "gentle crème")) -> DataFrame:
    """Index all review texts and return those that match the phrases best."""
    root = new_run_dir(spark, "search")
    search.add_reviews(spark, review_feed(spark, tables_dir), root)
    return search.search(spark, root, list(phrases))
