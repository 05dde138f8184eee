"""Jobs that read from and publish to stores outside the catalog.

Without arguments they use Parquet; any other format and its options can be given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart.jobs import core
from reviewmart.session import new_run_dir
from reviewmart.sources import external
from reviewmart.sources.tables import table_path


def scan_external_table_job(
    spark: SparkSession, tables_dir: str, fmt: str = "parquet", options: dict[str, str] | None = None, schema=None, name: str = "external_word_tallies"
) -> DataFrame:
    """The word tallies as a table outside the catalog, read through SQL by the name given to it."""
    external.scan_external_table(spark, fmt, options or {"path": table_path(tables_dir, "word_tallies")}, schema, name)
    return spark.sql(f"SELECT word, word_count, corpus, corpus_date FROM `{name}`")


def publish_to_external_store_job(spark: SparkSession, tables_dir: str, fmt: str = "parquet", options=None, replace: bool = False) -> DataFrame:
    """Publish the wide table and both marts, and report whether they arrived whole.

    ``options`` gives the source's options for a dataset's name; the default
    is a new folder.
    """
    folder = new_run_dir(spark, "external-store")
    datasets = {
        "review_product": core.review_product_table(spark, tables_dir),
        "product_summary": core.product_summary_job(spark, tables_dir),
        "reviews_over_time": core.reviews_over_time_job(spark, tables_dir),
    }
    return external.publish_to_external_store(datasets, fmt, options or (lambda name: {"path": f"{folder}/{name}"}), replace)
