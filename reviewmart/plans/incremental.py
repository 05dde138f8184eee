"""Incremental maintenance by landing day.

Lines land by UTC date of ``received_at``. A run takes all landing days that
no earlier run has finished, one or many, in any order. It writes its own part
of each stored table (``<table>/run=<number>`` in the state folder) and then
logs its days in ``progress``. A finished day is not read again, so a rerun
changes nothing; a stopped run has logged no day, and the next one writes over
what it left.

What is stored can be added up: distinct rows with the day they first landed,
and sums per key and landing day. The tables are therefore the same however
days are grouped into runs. A run shuffles its own lines; of the rows stored
before it reads the digests, not the texts. Of a mart it writes the rows that
its lines touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewmart.functions.columns import epoch_millis_to_day
from reviewmart.operators import history, marts
from reviewmart.schemas import CLEAN_REVIEW_COLUMNS, PRODUCT_FIELDS, REVIEW_FIELDS

_PROGRESS_SCHEMA = "day date, run int"

#: Every so many runs a mart is written in full, so that readers need no older parts.
_WHOLE = 30


def landing_day(col: str = "received_at") -> Column:
    """UTC landing date of an arrival time (wall-clock UTC)."""
    return F.to_date(F.col(col))


def landing_days(*frames: DataFrame) -> list[dt.date]:
    """Distinct landing days of the inputs, ascending (one value per day)."""
    days = set()
    for lines in frames:
        days |= {r[0] for r in lines.select(landing_day()).distinct().collect()}
    return sorted(days - {None})


class Run:
    """The landing days that are not finished yet, and the tables stored so far."""

    def __init__(self, spark: SparkSession, state: str, *frames: DataFrame):
        self.spark, self.state = spark, state
        finished = self._finished()
        self.number = max(finished.values(), default=0) + 1
        self.days = [day for day in landing_days(*frames) if day not in finished]
        self.between = [day for day in finished if self.days and day is not None and self.days[0] < day < self.days[-1]]
        #: The very first run takes place even without lines, so that its tables exist.
        self.needed = bool(self.days) or not finished
        self._written: set[str] = set()

    def _finished(self) -> dict[dt.date | None, int]:
        try:
            rows = self.spark.read.schema(_PROGRESS_SCHEMA).parquet(f"{self.state}/progress").collect()
        except Exception as exc:  # no run has finished yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return {}
            raise
        return {r["day"]: r["run"] for r in rows}

    def new(self, lines: DataFrame) -> DataFrame:
        """Lines that landed on the days of this run."""
        if not self.days:
            return lines.where(F.lit(False))
        return lines.where(landing_day().between(F.lit(self.days[0]), F.lit(self.days[-1])) & ~landing_day().isin(self.between))

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Store this run's part of a table; returns that part."""
        rows.write.mode("overwrite").parquet(f"{self.state}/{table}/run={self.number:08d}")
        self._written.add(table)
        return self.part(table)

    def part(self, table: str) -> DataFrame | None:
        """The newest part of a table; None before the first."""
        parts = self._parts(table)
        return self.spark.read.parquet(parts[-1]) if parts else None

    def rows(self, table: str) -> DataFrame | None:
        """All parts of a table; None before the first."""
        parts = self._parts(table)
        return self.spark.read.parquet(*parts) if parts else None

    def put(self, table: str, key: str, changed: DataFrame) -> None:
        """Store the rows of a mart that this run changed."""
        if self.number % _WHOLE == 0:
            other = changed.select(F.col(key).alias("_key"))
            changed = self.mart(table, key).join(other, F.col(key).eqNullSafe(F.col("_key")), "left_anti").unionByName(changed)
        self.write(table, changed)

    def mart(self, table: str, key: str) -> DataFrame:
        """The newest row of each key."""
        parts = self._parts(table)
        whole = max((i for i in range(len(parts)) if (i + 1) % _WHOLE == 0), default=0)
        rows = self.spark.read.option("basePath", f"{self.state}/{table}").parquet(*parts[whole:])
        columns = [c for c in rows.columns if c != "run"]
        return rows.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*columns), "run").alias("row")).select("row.*")

    def _parts(self, table: str) -> list[str]:
        return [f"{self.state}/{table}/run={n:08d}" for n in range(1, self.number + (table in self._written))]

    def finish(self) -> None:
        """Log the days of this run as finished."""
        days = [(day, self.number) for day in self.days or [None]]
        self.spark.createDataFrame(days, _PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.state}/progress")


def _first_landings(new: DataFrame, stored: DataFrame | None, columns: list[str]) -> DataFrame:
    """Distinct rows of ``new`` with their digest and first_landed, and first_stored where they are stored already.

    Null equals null and NaN equals NaN.
    """
    doubles = {f.name for f in new.schema.fields if isinstance(f.dataType, T.DoubleType)}
    values = F.struct(*[(F.col(c) + 0.0).alias(c) if c in doubles else F.col(c) for c in columns])  # -0.0 is 0.0
    digest = F.unhex(F.sha2(F.to_json(values, {"ignoreNullFields": "false"}), 256))
    found = new.where(F.col("first_landed").isNotNull()).groupBy(*columns).agg(F.min("first_landed").alias("first_landed")).withColumn("digest", digest)
    if stored is None:
        return found.withColumn("first_stored", F.lit(None).cast("date"))
    return found.join(stored.groupBy("digest").agg(F.min("first_landed").alias("first_stored")), "digest", "left")


def _reviews(lines: DataFrame) -> DataFrame:
    named = [F.col(c).alias(n) for c, n in zip(REVIEW_FIELDS, CLEAN_REVIEW_COLUMNS, strict=True)]
    return lines.select(*named, landing_day().alias("first_landed"))


def dedup_append(spark: SparkSession, store: str, review_lines: DataFrame) -> DataFrame:
    """Append each landing day's new distinct reviews to the cleaned store.

    Each row carries ``first_landed``, the landing date of its earliest line.
    A day that lands late may store a row again with its earlier date; the
    result has each row once.
    """
    run = Run(spark, store, review_lines)
    if run.needed:
        found = _first_landings(_reviews(run.new(review_lines)), run.rows("reviews"), CLEAN_REVIEW_COLUMNS)
        earlier = F.col("first_stored").isNull() | (F.col("first_landed") < F.col("first_stored"))
        run.write("reviews", found.where(earlier).drop("first_stored"))
        run.finish()
    return run.rows("reviews").groupBy(*CLEAN_REVIEW_COLUMNS).agg(F.min("first_landed").alias("first_landed"))


def _add_sums(run: Run, review_lines: DataFrame, product_lines: DataFrame, by: list[str], measures: list[Column]) -> None:
    """Store this run's new reviews and listings, and their sums per landing day."""
    listings = product_lines.select(*PRODUCT_FIELDS, "received_at").withColumn("first_landed", landing_day())
    for name, lines, columns in (("reviews", _reviews(run.new(review_lines)), CLEAN_REVIEW_COLUMNS), ("listings", run.new(listings), PRODUCT_FIELDS)):
        found = _first_landings(lines.where(F.col("parent_asin").isNotNull()), run.rows(name), columns)
        run.write(name, found.where(F.col("first_stored").isNull()).drop("first_stored"))
    reviews = marts.review_rows(run.part("reviews")).withColumn("review_date", epoch_millis_to_day("timestamp"))
    run.write("review_sums", reviews.groupBy("first_landed", *by).agg(*measures))
    run.write("listing_counts", run.part("listings").groupBy("first_landed", "parent_asin").agg(F.count(F.lit(1)).alias("lines")))


def _touched(run: Run) -> DataFrame:
    """Products with new reviews or listings in this run."""
    return run.part("review_sums").select("parent_asin").union(run.part("listing_counts").select("parent_asin")).distinct()


def _with_lines(run: Run, day: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """Review sums, and listing lines per product, of the days up to ``day``."""
    landed = F.lit(True) if day is None else F.col("first_landed") <= F.lit(day)
    lines = run.rows("listing_counts").where(landed).groupBy("parent_asin").agg(F.sum("lines").alias("lines"))
    return run.rows("review_sums").where(landed), lines


def _summary(run: Run, day: dt.date | None = None) -> DataFrame:
    sums, lines = _with_lines(run, day)
    added = sums.groupBy("parent_asin").agg(*[F.sum(c).alias(c) for c in ("ratings", "rated", *marts.SUMMARY_COUNTS)])
    counts = {c: F.col(c) * F.col("lines") for c in marts.SUMMARY_COUNTS}
    return added.join(lines, "parent_asin").select(
        "parent_asin", counts.pop("total_reviews").alias("total_reviews"), F.try_divide("ratings", "rated").alias("average_rating"),
        *[value.alias(name) for name, value in counts.items()])


def incremental_product_summary(spark: SparkSession, state: str, review_lines: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Product summary kept current by landing day.

    A run adds the sums of its new reviews and the number of its new listing
    lines, for the products they name. A review counts once for each listing
    line of its product, so a late listing also changes earlier reviews' figures.
    """
    run = Run(spark, state, review_lines, product_lines)
    if run.needed:
        ratings = [F.sum("user_rating").alias("ratings"), F.count("user_rating").alias("rated")]
        _add_sums(run, review_lines, product_lines, ["parent_asin"], [*ratings, *marts.summary_measures()])
        run.put("summary", "parent_asin", _summary(run).join(_touched(run), "parent_asin", "left_semi"))
        run.finish()
    return run.mart("summary", "parent_asin")


def product_summary_as_of(spark: SparkSession, state: str, day: dt.date) -> DataFrame:
    """The stored product summary as it was after a landing day."""
    return _summary(Run(spark, state), day)


def incremental_reviews_over_time(spark: SparkSession, state: str, review_lines: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Daily review volume kept current by landing day; late reviews count
    under the day they were written, and null timestamps form one null day."""
    run = Run(spark, state, review_lines, product_lines)
    if run.needed:
        _add_sums(run, review_lines, product_lines, ["parent_asin", "review_date"], [F.count(F.lit(1)).alias("reviews")])
        sums, lines = _with_lines(run, None)
        # Days that a touched product has reviews on; a late listing changes all of its product's days.
        days = sums.join(_touched(run), "parent_asin", "left_semi").select(F.col("review_date").alias("_day")).distinct()
        sums = sums.join(days, F.col("review_date").eqNullSafe(F.col("_day")), "left_semi")
        products = sums.groupBy("parent_asin", "review_date").agg(F.sum("reviews").alias("reviews")).join(lines, "parent_asin")
        run.put("volume", "review_date", products.groupBy("review_date").agg(F.sum(F.col("reviews") * F.col("lines")).alias("review_count")))
        run.finish()
    return run.mart("volume", "review_date")


def latest_product_snapshot(spark: SparkSession, state: str, product_lines: DataFrame) -> DataFrame:
    """Merge landed listings into a table with a row per product: a line with
    the latest arrival, and the number of lines."""
    run = Run(spark, state, product_lines)
    if run.needed:
        rows, stored = run.new(product_lines).select(*PRODUCT_FIELDS, "received_at", F.lit(1).cast("long").alias("lines")), run.part("snapshot")
        run.write("snapshot", history.latest_product_snapshot(rows if stored is None else rows.unionByName(stored), F.col("lines")))
        run.finish()
    return run.part("snapshot")


def product_history(spark: SparkSession, state: str, product_lines: DataFrame) -> DataFrame:
    """Merge landed listings into a slowly changing history: a new version of
    a product closes its previous current version."""
    run = Run(spark, state, product_lines)
    if run.needed:
        rows, stored = run.new(product_lines).select(*PRODUCT_FIELDS, "received_at"), run.part("history")
        if stored is not None:
            rows = rows.unionByName(stored.select(*PRODUCT_FIELDS, F.col("valid_from").alias("received_at")))
        run.write("history", history.product_versions(rows))
        run.finish()
    return run.part("history")
