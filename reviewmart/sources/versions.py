"""Datasets that are rewritten together and never read half-written.

Each rewrite goes to folders of its own, named by a version number, and counts
only once it is logged. The versions before it are then overwritten with no
rows, so that nothing dropped from the datasets lasts in an older copy. A
rewrite that stopped is written over by the next one, and clearing that stopped
is taken up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet dataset at ``path``; no rows where nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class VersionedDatasets:
    """The named datasets below ``root``, at their newest complete version."""

    def __init__(self, spark: SparkSession, root: str, names: tuple[str, ...]):
        self.spark, self.root, self.names = spark, root, names
        log = read_if_stored(spark, f"{root}/versions", "version int, cleared boolean")
        self.version, self._cleared = log.agg(
            F.coalesce(F.max("version"), F.lit(0)), F.coalesce(F.max(F.when(F.col("cleared"), F.col("version"))), F.lit(0))).first()

    def _path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/version={version}"

    def read(self, name: str) -> DataFrame:
        if not self.version:
            raise ValueError(f"nothing has been stored below {self.root} yet")
        return self.spark.read.parquet(self._path(name, self.version))

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a dataset's next version and return it; readers still see the current one."""
        rows.write.mode("overwrite").parquet(self._path(name, self.version + 1))
        return self.spark.read.parquet(self._path(name, self.version + 1))

    def publish(self) -> None:
        """Make the staged datasets, all of them, the current ones and clear those before."""
        self._log(self.version + 1, False)
        self.version += 1
        self.clear()

    def clear(self) -> None:
        """Empty all versions before the current one."""
        for version in range(self._cleared + 1, self.version):
            for name in self.names:
                self.read(name).where(F.lit(False)).write.mode("overwrite").parquet(self._path(name, version))
            self._log(version, True)
            self._cleared = version

    def _log(self, version: int, cleared: bool) -> None:
        self.spark.createDataFrame([(version, cleared)], "version int, cleared boolean").coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
