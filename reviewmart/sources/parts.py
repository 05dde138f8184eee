"""Datasets that grow by one part with each load.

A load writes its parts to folders named by its number and counts only once it
is logged as finished, so readers see all parts of a load or none, and a load
that stopped is written over by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.schemas import REVIEW_FIELDS
from reviewmart.sources.versions import read_if_stored


def row_digest() -> Column:
    """Digest of a review's nine fields; null equals null, NaN equals NaN, 0.0 equals -0.0."""
    values = F.struct((F.col("rating") + 0.0).alias("rating"), *[c for c in REVIEW_FIELDS if c != "rating"])
    return F.unhex(F.sha2(F.to_json(values, {"ignoreNullFields": "false"}), 256))


class GrowingDatasets:
    """The datasets below ``root``; ``schemas`` names them and gives their columns as DDL."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]):
        self.spark, self.root, self.schemas = spark, root, schemas
        last = read_if_stored(spark, f"{root}/finished", "load int").agg(F.max("load")).first()[0]
        self.finished = -1 if last is None else last

    def read(self, name: str, with_current: bool = False) -> DataFrame:
        """Rows of all finished loads, with their number as ``load``; ``with_current`` adds those of the load under way."""
        rows = read_if_stored(self.spark, f"{self.root}/{name}", f"{self.schemas[name]}, load int")
        return rows.where(F.col("load") <= self.finished + int(with_current))

    def write(self, name: str, rows: DataFrame) -> None:
        """Write a dataset's part of the load under way."""
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/load={self.finished + 1}")

    def finish(self) -> None:
        """Let readers see the load under way."""
        self.finished += 1
        self.spark.createDataFrame([(self.finished,)], "load int").coalesce(1).write.mode("append").parquet(f"{self.root}/finished")
