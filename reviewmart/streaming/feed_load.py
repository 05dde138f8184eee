"""Continuous load of raw feed lines into three stores.

One stream reads the lines as they land. Each micro-batch adds its part to
``quarantine`` (bad lines with their reason), ``listings`` (every good listing
line, parsed) and ``reviews`` (each distinct good review once), and is then
logged. A part lies in a folder named by the batch, so a batch that stopped
anywhere between the writes is written over when it is repeated. Readers see
logged batches only, hence all three parts of a batch or none.

Repeated reviews are told by a digest of their values in the stream's state,
which is kept on disk; no batch reads the reviews stored before. A line that
makes up much of the feed is first reduced to a few rows in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewmart.schemas import PRODUCT_SCHEMA, REVIEW_FIELDS, REVIEW_SCHEMA
from reviewmart.sources.jsonl import parse_lines, validate_lines
from reviewmart.streaming.reviews import read_parquet_stream, run_to_end, use_state_store

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("value", T.StringType()),
])

#: Tasks that share the repeats of one review before they meet.
_SALTS = 16


def review_digest() -> Column:
    """Digest of a review's category and nine fields; null equals null, 0.0 equals -0.0."""
    values = F.struct("category", (F.col("rating") + 0.0).alias("rating"), *[c for c in REVIEW_FIELDS if c != "rating"])
    return F.unhex(F.sha2(F.to_json(values, {"ignoreNullFields": "false"}), 256))


def _new_rows(lines: DataFrame) -> DataFrame:
    """Good review lines, parsed, the first of each distinct review only; all other lines as they are, with ``reason``."""
    reviews = validate_lines(lines.where(F.col("feed") == "review"), REVIEW_SCHEMA)
    listings = validate_lines(lines.where(F.col("feed") == "meta"), PRODUCT_SCHEMA)
    parsed = parse_lines(reviews.where(F.col("reason").isNull()), REVIEW_SCHEMA, ("line_id", "category"))
    keyed = parsed.withColumns({"digest": review_digest(), "salt": F.pmod(F.xxhash64("line_id"), F.lit(_SALTS))})
    new = keyed.dropDuplicates(["digest", "salt"]).dropDuplicates(["digest"]).drop("salt")
    others = reviews.where(F.col("reason").isNotNull()).unionByName(listings)
    return new.unionByName(others, allowMissingColumns=True)


def load_feed_lines(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> None:
    """Load all lines that have landed below ``source`` since the last call into the stores below ``root``."""
    use_state_store(spark)
    lines = read_parquet_stream(spark, source, FEED_LINE_SCHEMA, files_per_batch)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # written in three parts, but taken from the stream's state once
        try:
            reviews = batch.where(F.col("digest").isNotNull()).select("category", *REVIEW_FIELDS)
            lines = batch.where(F.col("digest").isNull())
            listings = parse_lines(lines.where(F.col("reason").isNull()), PRODUCT_SCHEMA, ("line_id", "category"))
            bad = lines.where(F.col("reason").isNotNull()).select("line_id", "feed", "category", "reason", "value")
            for name, rows in (("quarantine", bad), ("listings", listings), ("reviews", reviews)):
                write_part(rows, root, name, batch_id)
            write_part(spark.range(1), root, "finished", batch_id)
        finally:
            batch.unpersist()

    run_to_end(_new_rows(lines), f"{root}/checkpoint", store, "append")


def write_part(rows: DataFrame, root: str, name: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")


def read_store(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The store ``reviews``, ``listings`` or ``quarantine`` as of the last finished batch."""
    last = spark.read.parquet(f"{root}/finished").agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{root}/{name}").where(F.col("batch") <= last).drop("batch")


def stored_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct review loaded so far, with its category."""
    return read_store(spark, root, "reviews").select("category", *REVIEW_FIELDS)
