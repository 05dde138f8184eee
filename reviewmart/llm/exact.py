"""Exact duplicates of a new batch, in itself and against earlier snapshots.

A snapshot never changes once written, so each bucket of its digests has a
static binary-fuse filter of about nine bits a digest. The distinct digests
of a new batch are screened by these filters: most are new for certain. The
rest meet the exact digests of their bucket, and where one is found the bytes
of both texts are compared.

Null counts as the empty text. Of equal texts the largest doc_id names the
group; rows that share it are all kept, and a null doc_id names a group only
if no other row of it has one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Digests behind one filter, about.
BUCKET_ROWS = 200_000


def _places(keys: np.ndarray, seed: int, segments: int, length: int) -> np.ndarray:
    """Three slots of each key, in neighbouring segments of the filter."""
    mixed = (keys ^ np.uint64(seed)) * _MIX
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    segment = ((mixed >> np.uint64(40)).astype(np.int64) * segments) >> 24
    slots = [(mixed >> np.uint64(13 * k)).astype(np.int64) & (length - 1) for k in range(3)]
    return np.stack([(segment + k) * length + slots[k] for k in range(3)])


def _prints(keys: np.ndarray) -> np.ndarray:
    return ((keys * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(56)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """Binary-fuse filter of distinct 64-bit keys: seed, segments, segment length and slots.

    Keys that alone hold a slot are peeled off, round by round; in reverse
    order each then sets its slot so that its three slots give its print.
    """
    length = 1 << max(3, min(13, int(np.log2(max(len(keys), 1)) * 0.9) - 1))
    segments = max(1, int(len(keys) * 1.25 + 32) // length + 1)
    for seed in range(1, 1000):
        places = _places(keys, seed, segments, length)
        size = (segments + 2) * length
        degree = np.bincount(places.ravel(), minlength=size)
        owners = np.zeros(size, np.int64)  # the sum of a slot's keys, so its last key can be read off
        for row in places:
            np.add.at(owners, row, np.arange(len(keys)))
        peeled, left = [], len(keys)
        while len(single := np.flatnonzero(degree == 1)):
            some, first = np.unique(owners[single], return_index=True)
            peeled.append((some, single[first]))
            for row in places:
                np.subtract.at(degree, row[some], 1)
                np.subtract.at(owners, row[some], some)
            left -= len(some)
        if not left:
            slots, prints = np.zeros(size, np.uint8), _prints(keys)
            for some, at in reversed(peeled):
                slots[at] = 0
                slots[at] = prints[some] ^ np.bitwise_xor.reduce(slots[places[:, some]], axis=0)
            return seed, segments, length, slots.tobytes()
        segments += 1 + segments // 20
    raise ValueError("keys are not distinct")


def may_contain(keys: np.ndarray, seed: int, segments: int, length: int, slots: bytes) -> np.ndarray:
    """False only for keys that the filter was not built from."""
    held = np.frombuffer(slots, np.uint8)
    return np.bitwise_xor.reduce(held[_places(keys, seed, segments, length)], axis=0) == _prints(keys)


def digests(documents: DataFrame) -> DataFrame:
    """doc_id, SHA-256 and the 64-bit key of each text."""
    sha = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return documents.select("doc_id", sha.alias("sha")).withColumn("key", F.xxhash64("sha"))


def _groups(rows: DataFrame, buckets: int) -> DataFrame:
    found = rows.groupBy("sha", "key").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return found.withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int"))


def filters(groups: DataFrame) -> DataFrame:
    """A filter for each bucket of a snapshot's digests."""

    def build(table: pa.Table) -> pa.Table:
        seed, segments, length, slots = build_filter(np.unique(table["key"].to_numpy().view(np.uint64)))
        return pa.table({"bucket": table["bucket"][:1], "seed": pa.array([seed], pa.int64()), "segments": pa.array([segments], pa.int64()),
                         "length": pa.array([length], pa.int64()), "slots": pa.array([slots], pa.binary())})

    return groups.select("bucket", "key").groupBy("bucket").applyInArrow(
        build, "bucket int, seed long, segments long, length long, slots binary")


def screen(groups: DataFrame, snapshot_filters: DataFrame) -> DataFrame:
    """The digests of ``groups`` that may be in the snapshot."""

    def probe(batch: pa.Table, held: pa.Table) -> pa.Table:
        batch = batch.select(["bucket", "key", "sha", "keep_id"])
        if not batch.num_rows or not held.num_rows:
            return batch.slice(0, 0)
        one = held.to_pylist()[0]
        maybe = may_contain(batch["key"].to_numpy().view(np.uint64), one["seed"], one["segments"], one["length"], one["slots"])
        return batch.filter(pa.array(maybe))

    return groups.groupBy("bucket").cogroup(snapshot_filters.groupBy("bucket")).applyInArrow(
        probe, "bucket int, key long, sha binary, keep_id long")


def _texts(documents: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """One text for each wanted (sha, id)."""
    rows = documents.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias(name)).withColumn("sha", F.unhex(F.sha2(name, 256)))
    named = wanted.select(F.col("sha").alias("wanted"), F.col(f"{name}_id").alias("wanted_id"))
    found = rows.join(named, (F.col("sha") == F.col("wanted")) & F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi")
    return found.dropDuplicates(["sha"]).select("sha", name)


def duplicates(batch: DataFrame, snapshot: DataFrame) -> DataFrame:
    """doc_id, sha (binary), keep_id and group_size of every row of ``batch`` and ``snapshot``."""
    rows, held = digests(batch).checkpoint(), digests(snapshot).checkpoint()
    buckets = held.count() // BUCKET_ROWS + 1
    new, old = _groups(rows, buckets), _groups(held, buckets).checkpoint()
    maybe = screen(new, filters(old))
    met = maybe.withColumnRenamed("keep_id", "new_id").join(
        old.select("sha", F.col("keep_id").alias("old_id")), "sha").select("sha", "new_id", "old_id").checkpoint()
    same = _texts(batch, met, "new").join(_texts(snapshot, met, "old"), "sha").where(F.encode("new", "utf-8") == F.encode("old", "utf-8"))
    # Groups found on both sides become one; all others stay as they are.
    shared = met.join(same.select("sha"), "sha").select("sha").withColumn("shared", F.lit(True))
    sides = new.withColumn("side", F.lit(1)).unionByName(old.withColumn("side", F.lit(0))).join(shared, "sha", "left")
    merged = sides.groupBy("sha", F.when(F.col("shared"), F.lit(2)).otherwise(F.col("side")).alias("side")).agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = merged.select("sha", F.explode(F.when(F.col("side") == 2, F.array(F.lit(0), F.lit(1))).otherwise(F.array("side"))).alias("side"), "keep_id", "group_size")
    every = rows.withColumn("side", F.lit(1)).unionByName(held.withColumn("side", F.lit(0)))
    return every.join(groups, ["sha", "side"]).select("doc_id", "sha", "keep_id", "group_size")


def halves(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A table dealt into a new batch and the snapshot before it."""
    late = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    return documents.where(late), documents.where(~late)
