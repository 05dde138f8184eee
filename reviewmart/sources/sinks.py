"""Writers the jobs publish through.

Overwrite sinks replace a whole dataset or table; create sinks refuse to
touch an existing target. Writes are Spark jobs: every executor writes its
own files and the commit protocol makes the result appear at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def repartition_output(df: DataFrame, partitions: int | None) -> DataFrame:
    """Spread rows evenly over ``partitions`` files before a write.

    ``None`` leaves the file count to adaptive execution, which avoids a
    second shuffle after a deduplication.
    """
    return df if partitions is None else df.repartition(partitions)


def write_parquet_overwrite(df: DataFrame, path: str, partitions: int | None = None,
                            partition_by: list[str] | None = None) -> None:
    """Replace a Parquet dataset with ``df`` (a second run keeps only its rows)."""
    writer = repartition_output(df, partitions).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_location(spark: SparkSession, name: str) -> str | None:
    """Where a table lies that is not given a path: below the folder of its database, if that has one."""
    database, _, table = name.replace("`", "").rpartition(".")
    folder = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{folder.rstrip('/')}/{table.lower()}" if folder else None


def save_table_overwrite(df: DataFrame, name: str, fmt: str = "parquet",
                         partitions: int | None = None, path: str | None = None) -> None:
    """Replace a catalog table with ``df``.

    The table lies at ``path``, or below its database's folder. Its files are
    replaced also where the catalog of a new session doesn't know the table yet.
    """
    writer = repartition_output(df, partitions).write.format(fmt).mode("overwrite")
    path = path or table_location(df.sparkSession, name)
    (writer.option("path", path) if path else writer).saveAsTable(name)


def save_table_create(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Create a new catalog table; fails when the table already exists."""
    df.write.format(fmt).mode("errorifexists").saveAsTable(name)


def write_word_counts_text(counts: DataFrame, path: str, word: str = "word",
                           count: str = "count") -> None:
    """Write one ``word<TAB>count`` line per row into a new folder.

    Fails when the folder already exists.
    """
    line = F.concat_ws("\t", F.col(word), F.col(count).cast("string"))
    counts.select(line.alias("value")).write.mode("errorifexists").text(path)


def publish_view(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Store ``df`` as the table ``<name>_rows`` and publish a catalog view ``name`` over it.

    The view lasts as long as the catalog does and shows the newest rows stored.
    """
    plain = name.replace("`", "")
    rows = ".".join(f"`{part}`" for part in f"{plain}_rows".split("."))
    save_table_overwrite(df, rows, path=path)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {rows}")
    return df.sparkSession.table(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view by name."""
    return spark.table(name)


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Name ``df`` as a temporary view and query it in Spark SQL."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)
