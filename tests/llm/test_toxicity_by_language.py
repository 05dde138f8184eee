"""Held-out toxic documents are found in every language, not only in the most common one."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reviewmart.llm import toxicity
from reviewmart.session import ship_package


def test_held_out_recall_by_language(spark):
    ship_package(spark)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = documents.repartition(8)
    model = toxicity.fit(documents, labels.where(~held_out))
    scored = documents.select("doc_id", "lang", toxicity.probability_column(F.col("text"), model).alias("p")).join(labels.where(held_out), "doc_id")
    found = scored.groupBy("lang").agg(
        F.avg(F.when(F.col("toxic") == 1, (F.col("p") >= 0.5).cast("int"))).alias("recall"),
        F.avg(F.when(F.col("toxic") == 0, (F.col("p") >= 0.5).cast("int"))).alias("false_alarms")).collect()
    # Some labels mark documents without any toxic word, so not all can be found.
    assert len(found) == 4 and all(r.recall >= 0.6 and r.false_alarms <= 0.02 for r in found)
