"""Streaming review jobs.

Each job reads landed review lines as a file stream with the declared schema
(new files of the landing folder are new input), keeps its progress and
state in a checkpoint folder and writes through ``foreachBatch``. Batch
outputs are written to a folder named by the batch id with overwrite, so a
batch replayed after a restart replaces its own output instead of adding to
it: a restart neither loses nor double-counts lines.

New keys are told from repeats inside the aggregation itself: each key keeps
the first and the last batch time that saw it, and a key whose two are the
current batch's is new. No batch reads the output of earlier batches to find
out what it has already emitted.

Stateful operators use Spark's state store; ``STATE_STORE_CONF`` selects the
RocksDB provider, which keeps large state (every distinct review key for
exact deduplication) on local disk instead of the executor heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewmart.functions.columns import (
    epoch_millis_to_day,
    hour_start,
    instant_millis,
    rating_sentiment,
)
from reviewmart.operators import clean, marts
from reviewmart.schemas import REVIEW_FIELDS, REVIEW_SCHEMA

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

LANDED_REVIEW_SCHEMA = T.StructType(
    REVIEW_SCHEMA.fields
    + [
        T.StructField("category", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)


def read_review_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed review lines as a stream."""
    return read_parquet_stream(spark, path, LANDED_REVIEW_SCHEMA, files_per_batch)


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Landed rows as a stream: Parquet files below the folder ``path``, or a
    single Parquet file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # The file source treats a plain path as the folder to watch; a glob
        # that matches exactly this one name makes it watch a single file.
        folder, name = path.rsplit("/", 1)
        path = f"{folder}/[{name[0]}]{name[1:]}"
    return reader.parquet(path)


def _same_floats(df: DataFrame) -> DataFrame:
    """Rewrite -0.0 as 0.0 and every NaN as one NaN in double columns, so that
    the state store's binary key comparison treats them as equal, as a batch
    ``distinct`` does."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def use_state_store(spark: SparkSession) -> None:
    for k, v in STATE_STORE_CONF.items():
        spark.conf.set(k, v)


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Process everything available now, then stop (``availableNow``)."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _versions(out: str) -> str:
    return f"{out}/versions"


def _latest_version(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The newest complete table version written below ``out``."""
    try:
        log = spark.read.parquet(f"{out}/log")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    row = log.agg(F.max("batch_id")).collect()[0][0]
    return None if row is None else spark.read.parquet(f"{_versions(out)}/batch={row}")


def merge_versioned(spark: SparkSession, out: str, changed: DataFrame, key: list[str], batch_id: int) -> None:
    """Replace the rows of ``changed`` keys in the table at ``out``.

    Writes version ``batch_id`` (previous version minus changed keys, plus
    the changed rows) with overwrite, then logs it; replaying a batch
    rewrites the same version from the same previous one.
    """
    previous = _latest_version(spark, out, before=batch_id)
    if previous is None:
        table = changed
    else:
        renamed = changed.select(*[F.col(k).alias(f"__key_{k}") for k in key])
        cond = None
        for k in key:
            c = previous[k].eqNullSafe(renamed[f"__key_{k}"])
            cond = c if cond is None else cond & c
        table = previous.join(renamed, cond, "left_anti").unionByName(changed)
    table.write.mode("overwrite").parquet(f"{_versions(out)}/batch={batch_id}")
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{out}/log")


def read_result(spark: SparkSession, out: str) -> DataFrame:
    result = _latest_version(spark, out)
    if result is None:
        raise ValueError(f"no batch has been written to {out}")
    return result


def daily_review_counts(
    spark: SparkSession, source: str, state: str, files_per_batch: int | None = None
) -> DataFrame:
    """Distinct reviews per UTC day of writing, kept current as lines stream
    in; repeated lines never count twice however late they arrive.

    Exact deduplication keeps every distinct nine-field key in the state
    store; the per-day counts are a streaming aggregation in update mode,
    merged into the output table batch by batch.
    """
    use_state_store(spark)
    lines = read_review_stream(spark, source, files_per_batch)
    distinct = _same_floats(lines.select(*REVIEW_FIELDS)).dropDuplicates(REVIEW_FIELDS)
    counts = distinct.groupBy(epoch_millis_to_day("timestamp").alias("review_date")).agg(
        F.count(F.lit(1)).alias("review_count")
    )
    out = f"{state}/out"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_versioned(batch.sparkSession, out, batch, ["review_date"], batch_id)

    run_to_end(counts, f"{state}/checkpoint", handle, "update")
    return read_result(spark, out)


def product_summary_stream(
    spark: SparkSession, source: str, products: DataFrame, state: str, files_per_batch: int | None = None
) -> DataFrame:
    """The product summary maintained from streaming review lines joined to
    the static product listings.

    Reviews are deduplicated in the stream; listing lines are deduplicated
    once on the static side, so the stream-static join yields the distinct
    review-product pairs without deduplicating the wide rows.
    """
    use_state_store(spark)
    lines = read_review_stream(spark, source, files_per_batch)
    reviews = _same_floats(clean.rename_reviews(lines)).dropDuplicates()
    listed = clean.clean_products(products).distinct()
    joined = clean.join_reviews_products(reviews, listed)
    staged = joined.select(
        "parent_asin",
        "user_rating",
        "helpful_vote",
        F.col("verified_purchase").alias("is_verified_purchase"),
        rating_sentiment("user_rating").alias("sentiment"),
    )
    summary = marts.product_summary(staged)
    out = f"{state}/out"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_versioned(batch.sparkSession, out, batch, ["parent_asin"], batch_id)

    run_to_end(summary, f"{state}/checkpoint", handle, "update")
    return read_result(spark, out)


def dedup_reviews_stream(
    spark: SparkSession, source: str, state: str, files_per_batch: int | None = None
) -> DataFrame:
    """Emit each distinct review once, with the earliest arrival of its lines.

    A streaming aggregation per nine-field review keeps, in the state store,
    the earliest arrival and the first and last micro-batch (by batch time)
    in which the review was seen. In update mode a batch returns the
    reviews it touched; those whose first and last batch are this one are
    new and are appended as the batch's own partition. A replayed batch gets
    the same batch time and state, and overwrites its partition, so no row
    is emitted twice and no batch reads earlier output.
    """
    use_state_store(spark)
    # current_timestamp() is fixed per micro-batch (and recorded with it, so a
    # replay sees the same value).
    lines = _same_floats(read_review_stream(spark, source, files_per_batch)).withColumn(
        "batch_time", F.current_timestamp()
    )
    per_review = lines.groupBy(*REVIEW_FIELDS).agg(
        F.min("received_at").alias("first_received"),
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"),
    )
    out = f"{state}/out"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_batch") == F.col("last_batch")).select(
            *REVIEW_FIELDS, "first_received", F.lit(batch_id).cast("long").alias("batch_id")
        )
        (
            new.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out)
        )

    run_to_end(per_review, f"{state}/checkpoint", handle, "update")
    return spark.read.parquet(out).select(*REVIEW_FIELDS, "first_received")


def hourly_arrivals(
    spark: SparkSession, source: str, state: str, files_per_batch: int | None = None
) -> DataFrame:
    """Landed lines and distinct reviews per category and UTC arrival hour.

    Two streaming aggregations over the same landed lines, each with small
    outputs keyed by (category, hour):

    * lines: a count per (category, hour) in update mode, whose changed
      rows replace the stored ones;
    * distinct reviews: the state store keeps each (category, hour, review)
      with the first and last batch that saw it; a batch adds, per hour, the
      reviews whose first and last batch are this one.
    """
    use_state_store(spark)
    lines = read_review_stream(spark, source, files_per_batch)
    hour = hour_start("received_at", lines.schema["received_at"].dataType).alias("window_start")
    key = ["category", "window_start"]

    counts = lines.groupBy("category", hour).agg(F.count(F.lit(1)).alias("lines"))
    lines_out = f"{state}/lines"

    def handle_lines(batch: DataFrame, batch_id: int) -> None:
        merge_versioned(batch.sparkSession, lines_out, batch, key, batch_id)

    run_to_end(counts, f"{state}/checkpoint-lines", handle_lines, "update")

    seen = (
        lines.withColumn("batch_time", F.current_timestamp())
        .groupBy("category", hour, *REVIEW_FIELDS)
        .agg(F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"))
    )
    distinct_out = f"{state}/distinct"

    def handle_distinct(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        added = (
            batch.where(F.col("first_batch") == F.col("last_batch"))
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("distinct_reviews"))
        )
        previous = _latest_version(session, distinct_out, before=batch_id)
        if previous is not None:
            added = (
                previous.unionByName(added)
                .groupBy(*key)
                .agg(F.sum("distinct_reviews").cast("long").alias("distinct_reviews"))
            )
        added.write.mode("overwrite").parquet(f"{_versions(distinct_out)}/batch={batch_id}")
        session.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(
            f"{distinct_out}/log"
        )

    run_to_end(seen, f"{state}/checkpoint-distinct", handle_distinct, "update")
    return read_result(spark, lines_out).join(read_result(spark, distinct_out), key, "left").select(
        *key, "lines", F.coalesce(F.col("distinct_reviews"), F.lit(0)).cast("long").alias("distinct_reviews")
    )


def watermarked_day_counts(
    spark: SparkSession, source: str, state: str, delay: str = "2 days", files_per_batch: int | None = None
) -> DataFrame:
    """Daily review counts that stop accepting lines more than ``delay``
    behind the newest arrival.

    The watermark on ``received_at`` drops lines that arrive later than the
    delay allows, and lets Spark evict deduplication state older than it;
    repeats within the delay count once. Counts are per UTC day of writing.
    """
    use_state_store(spark)
    raw = read_review_stream(spark, source, files_per_batch)
    # Watermarks need a zoned timestamp; landed arrival times are UTC.
    arrived = F.timestamp_millis(instant_millis("received_at", raw.schema["received_at"].dataType))
    lines = raw.withColumn("received_at", arrived).withWatermark("received_at", delay)
    distinct = _same_floats(lines).dropDuplicatesWithinWatermark(REVIEW_FIELDS)
    counts = distinct.groupBy(
        F.window("received_at", "1 day").alias("arrival_day"),
        epoch_millis_to_day("timestamp").alias("review_date"),
    ).agg(F.count(F.lit(1)).alias("review_count"))
    flat = counts.select(
        F.col("arrival_day.start").alias("arrival_day"), "review_date", "review_count"
    )
    out = f"{state}/out"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_versioned(batch.sparkSession, out, batch, ["arrival_day", "review_date"], batch_id)

    run_to_end(flat, f"{state}/checkpoint", handle, "update")
    per_pair = read_result(spark, out)
    return per_pair.groupBy("review_date").agg(F.sum("review_count").cast("long").alias("review_count"))
