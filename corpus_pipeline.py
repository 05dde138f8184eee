"""A training corpus from raw documents: filter, deduplicate, decontaminate, tokenise.

``STAGES`` are applied in turn; each is written as Parquet and read again by
the next one. All but the last return rows of the documents table as they are.

Rows are judged by their text, also where several rows share a doc_id. A null
text counts as empty. Of rows that repeat both the doc_id and the text, those
that remove duplicates keep one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm import bpe, decontaminate, exact, simhash, toxicity
from reviewmart.session import checkpoint_root, new_run_dir, ship_package
from reviewmart.sources.tables import read_table

def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.probability_column(F.col("text"), model) < 0.5)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text, that with the largest doc_id."""
    found = exact.duplicates(*exact.halves(docs))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return _one_of_each(docs, F.unhex(F.sha2(_text(), 256)), found.select("doc_id", F.col("sha").alias("mark"), stays.alias("stays")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id."""
    mark = F.xxhash64(_text())
    found = simhash.near_duplicates(docs.select(F.struct("doc_id", mark.alias("mark")).alias("doc_id"), "text"))
    stays = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return _one_of_each(docs, mark, found.select("doc_id.doc_id", "doc_id.mark", stays.alias("stays")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark item, whole or edited."""
    return docs.where(F.size(decontaminate.leaks_column(docs, read_table(spark, tables_dir, "benchmark"))) == 0)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source and token ids of each document."""
    vocabulary = bpe.load_vocabulary(bpe.default_vocabulary_path())
    return docs.select("doc_id", "source", bpe.encode_column(spark, F.col("text"), vocabulary).alias("ids"))


def _one_of_each(docs: DataFrame, mark: Column, found: DataFrame) -> DataFrame:
    """Rows whose doc_id and mark stay according to ``found``; of several with the same of both, one."""
    rows = docs.withColumn("_mark", mark)
    ids = found.groupBy("doc_id", "mark").agg(F.bool_and("stays").alias("stays"), F.count("*").alias("n"))
    dropped, repeated = ids.where(~F.col("stays")), ids.where(F.col("stays") & (F.col("n") > 1))

    def same(other: DataFrame) -> Column:
        return rows["doc_id"].eqNullSafe(other["doc_id"]) & (rows["_mark"] == other["mark"])

    kept = rows.join(dropped, same(dropped), "left_anti")
    once = kept.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "_mark"])
    return kept.join(repeated, same(repeated), "left_anti").union(once).select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns what the last one returns."""
    ship_package(spark)
    checkpoint_root(spark)
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
