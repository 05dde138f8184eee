"""Tables outside the catalog, named by the format and options of Spark's data sources.

Format and options are passed through as they are, so that any source on the
session's class path can be used: ``parquet``, ``orc`` or ``json`` with a
``path``, ``jdbc`` with a ``url`` and a ``dbtable``, and so on.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_external_table(
    spark: SparkSession, fmt: str, options: dict[str, str], schema: T.StructType | str | None = None, name: str | None = None
) -> DataFrame:
    """Read an external table and, with a ``name``, make it known to SQL under it.

    A missing table or an unknown format is an error.
    """
    reader = spark.read.format(fmt).options(**options)
    table = (reader.schema(schema) if schema is not None else reader).load()
    if name:
        table.createOrReplaceTempView(name)
    return table


def save_external_table(rows: DataFrame, fmt: str, options: dict[str, str], replace: bool = False) -> None:
    """Write an external table; one that exists is replaced, or else an error and left as it is."""
    rows.write.format(fmt).options(**options).mode("overwrite" if replace else "errorifexists").save()


def _comparable(rows: DataFrame) -> DataFrame:
    """Columns under neutral names, as sources may change the case of names."""
    return rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])


def _digest(schema: T.StructType) -> Column:
    """Digest of the values of ``schema``; 0.0 equals -0.0."""
    number = (T.DoubleType, T.FloatType)
    values = [(F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, number) else F.col(f.name)).alias(f.name) for f in schema]
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.unhex(F.sha2(F.to_json(F.struct(*values), exact), 256))


def compare_rows(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """One row with rows_sent, rows_stored, missing_rows and extra_rows, repeated rows counted each time.

    Null equals null and NaN equals NaN; an empty array differs from null. Only
    digests of the rows are brought together.
    """
    sides = [_comparable(rows).withColumns({"_sent": F.lit(int(side)), "_stored": F.lit(int(not side))}) for side, rows in ((True, sent), (False, stored))]
    both = reduce(DataFrame.union, sides)
    digest = _digest(both.drop("_sent", "_stored").schema).alias("digest")
    counts = both.select(digest, "_sent", "_stored").groupBy("digest").agg(F.sum("_sent").alias("s"), F.sum("_stored").alias("t"))

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).alias(name)

    missing, extra = F.greatest(F.col("s") - F.col("t"), F.lit(0)), F.greatest(F.col("t") - F.col("s"), F.lit(0))
    return counts.agg(total(F.col("s"), "rows_sent"), total(F.col("t"), "rows_stored"), total(missing, "missing_rows"), total(extra, "extra_rows"))


def publish_to_external_store(
    datasets: dict[str, DataFrame], fmt: str, options: Callable[[str], dict[str, str]], replace: bool = False
) -> DataFrame:
    """Write datasets to an external store, read them back and report for each whether it arrived whole.

    ``options`` gives the source's options for a dataset's name.
    """
    reports = []
    for name, rows in datasets.items():
        save_external_table(rows, fmt, options(name), replace)
        # With the schema given, text stores return the same types too.
        stored = scan_external_table(rows.sparkSession, fmt, options(name), None if fmt == "jdbc" else rows.schema)
        reports.append(compare_rows(rows, stored).select(F.lit(name).alias("dataset"), "*"))
    return reduce(DataFrame.union, reports)
