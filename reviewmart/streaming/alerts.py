"""Alerts on products that suddenly draw complaints, while reviews stream in.

A window is seven UTC days long and one starts on every day. A product is
reported for a window once at least three reviewers wrote about it and half of
them or more complained. The stream's state holds each reviewer of a product
and window once, so repeated and late lines are treated like any other. A
micro-batch writes what it adds to the two counts, and from that the alerts
that it raises, changes or withdraws. Both go to a folder named by the batch:
a batch that is repeated after a restart writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.functions.columns import epoch_millis_to_day, is_rated
from reviewmart.sources.versions import read_if_stored
from reviewmart.streaming.reviews import read_review_stream, run_to_end, use_state_store

WINDOW_DAYS, LEAST_REVIEWERS, COMPLAINT_RATING = 7, 3, 2
_KEY = ["parent_asin", "window_start"]
_COUNTS = "parent_asin string, window_start date, reviewers long, complainers long"


def _is_alert(reviewers: str, complainers: str):
    return (F.col(reviewers) >= LEAST_REVIEWERS) & (F.col(complainers) * 2 >= F.col(reviewers))


def watch_complaints(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> None:
    """Take up all review lines that have landed since the last call and bring the alerts below ``root`` up to date."""
    use_state_store(spark)
    lines = read_review_stream(spark, source, files_per_batch).where(
        F.col("parent_asin").isNotNull() & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull() & is_rated("rating"))
    day = epoch_millis_to_day("timestamp")
    placed = lines.select(
        "parent_asin", "user_id", (F.col("rating") <= COMPLAINT_RATING).alias("complaint"), F.current_timestamp().alias("batch_time"),
        F.explode(F.sequence(F.date_sub(day, WINDOW_DAYS - 1), day)).alias("window_start"))
    # A reviewer is new, or complains for the first time, if the first batch that saw it is also the last one.
    seen = placed.groupBy(*_KEY, "user_id").agg(
        F.min("batch_time").alias("first"), F.max("batch_time").alias("last"), F.min(F.when(F.col("complaint"), F.col("batch_time"))).alias("complained"))

    def store(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        added = batch.groupBy(*_KEY).agg(
            F.count_if(F.col("first") == F.col("last")).alias("reviewers"), F.count_if(F.col("complained") == F.col("last")).alias("complainers"))
        path = f"{root}/counts/batch={batch_id}"
        added.where("reviewers > 0 OR complainers > 0").write.mode("overwrite").parquet(path)
        now = session.read.schema(_COUNTS).parquet(path)
        past = read_if_stored(session, f"{root}/counts", f"{_COUNTS}, batch long").where(F.col("batch") < batch_id).join(now, _KEY, "left_semi")
        before = past.groupBy(*_KEY).agg(F.sum("reviewers").alias("old_reviewers"), F.sum("complainers").alias("old_complainers"))
        both = now.join(before, _KEY, "left").select(
            *_KEY, *[F.coalesce(f"old_{c}", F.lit(0)).alias(f"old_{c}") for c in ("reviewers", "complainers")],
            *[(F.col(c) + F.coalesce(f"old_{c}", F.lit(0))).alias(c) for c in ("reviewers", "complainers")])
        was, is_now = _is_alert("old_reviewers", "old_complainers"), _is_alert("reviewers", "complainers")
        change = F.when(is_now & ~was, "raised").when(is_now, "changed").otherwise("withdrawn")
        both.where(was | is_now).select(*_KEY, "reviewers", "complainers", change.alias("change")).write.mode("overwrite").parquet(
            f"{root}/alerts/batch={batch_id}")

    run_to_end(seen, f"{root}/checkpoint", store, "update")


def alert_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every alert raised, changed or withdrawn so far, with the number of its batch."""
    return read_if_stored(spark, f"{root}/alerts", f"{_COUNTS}, change string, batch long")


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand: parent_asin, window_start, reviewers and complainers."""
    latest = alert_changes(spark, root).groupBy(*_KEY).agg(F.max_by(F.struct("reviewers", "complainers", "change"), "batch").alias("latest"))
    return latest.where(F.col("latest.change") != "withdrawn").select(*_KEY, "latest.reviewers", "latest.complainers")
