"""Corpus reports over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic,
...), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding) as Parquet. Every job reads its whole table.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm import (
    bpe,
    decontaminate,
    exact,
    packing,
    perplexity,
    repeats,
    secret_scan,
    shards,
    simhash,
    toxicity,
    warc,
    whitening,
)
from reviewmart.session import checkpoint_root, new_run_dir, ship_package
from reviewmart.sources.tables import read_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    checkpoint_root(spark)
    return read_table(spark, tables_dir, name)


def _remainder(by: int) -> Column:
    """Remainder of the CRC-32 of doc_id as text, by which rows are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % by


def perplexity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    scored = perplexity.score_documents(_table(spark, tables_dir, "documents"), _remainder(7) != 2)
    held_out = F.coalesce(_remainder(7) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, whole or edited, with their place."""
    return decontaminate.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat a passage of an earlier one, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    kept = F.when(F.col("kept") == "", 0).otherwise(F.size(F.split("kept", " ", -1)))
    return found.select("doc_id", "n_words", (F.col("n_words") - kept).cast("long").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"), "repeats")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text, one half of the table screened against the other."""
    found = exact.duplicates(*exact.halves(_table(spark, tables_dir, "documents")))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("sha")).alias("text_sha256"))


def token_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of the token ids of each document, and a digest of the text they decode to."""
    vocabulary = bpe.load_vocabulary(bpe.default_vocabulary_path())
    encoded = _table(spark, tables_dir, "documents").select("doc_id", bpe.encode_column(spark, F.col("text"), vocabulary).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode_column(spark, F.col("ids"), vocabulary))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes that keep equal texts together."""
    return shards.assign_shards(_table(spark, tables_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def web_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back through their ordered index."""
    pages, folder = _table(spark, tables_dir, "pages"), new_run_dir(spark, "warc")
    index = warc.write_archives(pages, folder).checkpoint()
    ordered = warc.merge_index(index, index.count() // 1_000_000 + 4)
    return warc.read_archives(ordered, folder).drop("html")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest doc_id of its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from four fifths of the labels."""
    documents = _table(spark, tables_dir, "documents")
    model = toxicity.fit(documents, _table(spark, tables_dir, "labels").where(_remainder(5) != 0))
    scored = documents.select("doc_id", toxicity.probability_column(F.col("text"), model).alias("score"))
    return scored.select("doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts by rule, and the places of all of them."""
    documents = _table(spark, tables_dir, "documents")
    found = documents.select("doc_id", secret_scan.spans_column(F.col("text"), secret_scan.fit(documents)).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, ("assign", "access", "hex")),
                        F.sha2(told(F.filter("found", lambda s: s["kind"] != "other")), 256).alias("base_sha256"), told(F.col("found")).alias("spans"))


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, each with unit variance."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors, "embedding")
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    placed = whitening.whiten(vectors, "embedding", model).select(
        "vec_id", "deviation", F.posexplode(F.arrays_zip(F.col("whitened"), explained.alias("explained"))).alias("place", "found"))
    return placed.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "found.whitened", "found.explained", F.lit(model.identity_error).alias("identity_error"))


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's token ids in sequences of 1024 tokens."""

    @F.arrow_udf("long")
    def crc32(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(row.values.to_numpy().astype("<u4").tobytes()) for row in ids], pa.int64())

    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack(_table(spark, tables_dir, "documents"), tokenizer, end_token=2, size=1024)
    return packed.select("doc_id", "piece", "start", "length", crc32(F.col("ids")).alias("ids_crc32"), "sequence_id", "offset")
