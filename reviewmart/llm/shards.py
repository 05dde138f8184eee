"""Contiguous shards of near-equal size.

Documents with equal texts form a group that no cut may split. Groups have a
fixed order, by the digest of their text, and a shard is a run of them. The
smallest shard capacity that needs no more than the wanted number of shards
is found by bisection: for a capacity, each shard in turn takes all groups
that still fit. The order's running totals stay in a table; the driver sees a
few totals of each trial only.

Null counts as the empty text. With fewer groups than shards some shards are
empty; an empty table has no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Groups whose running totals are computed in one task, about.
SLICE_GROUPS = 50_000
#: Capacities tried at once.
TRIALS = 2_000


def _measured(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("group"))


def _totals(groups: DataFrame, slices: int) -> DataFrame:
    """Running total of the sizes up to and with each group, in the order of the digests."""
    part = (F.conv(F.substring("group", 1, 8), 16, 10).cast("long") * slices / 2**32).cast("int")
    groups = groups.withColumn("slice", part)
    before = groups.groupBy("slice").agg(F.sum("size").alias("own")).withColumn(  # a row for each slice
        "before", F.sum("own").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)))
    running = F.sum("size").over(Window.partitionBy("slice").orderBy("group").rowsBetween(Window.unboundedPreceding, 0))
    return groups.withColumn("own", running).join(before.select("slice", F.coalesce("before", F.lit(0)).alias("before")), "slice").select(
        "group", (F.col("own") + F.col("before")).alias("total"))


def _next_ends(starts: list[int], limits: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each trial, among a task's groups the last total up to its limit and the first one after its start; 0 for none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.sort(np.concatenate([np.empty(0, np.int64), *(batch["total"].to_numpy() for batch in batches)]))
        own = np.concatenate([[0], own, [0]])
        last = own[np.searchsorted(own[:-1], np.array(limits, np.int64), side="right") - 1]
        following = own[np.searchsorted(own[:-1], np.array(starts, np.int64), side="right")]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(limits)), pa.int32()), pa.array(last), pa.array(following)], ["trial", "last", "following"])

    return find


def _fill(totals: DataFrame, capacities: list[int], shards: int, everything: int) -> list[list[int]]:
    """Totals at which each shard ends when filled greedily, for each capacity; a larger group has a shard to itself."""
    ends: list[list[int]] = [[] for _ in capacities]
    at = [0] * len(capacities)
    for _ in range(shards):
        limits = [a + c for a, c in zip(at, capacities, strict=True)]
        if min(limits) >= everything:
            at = [everything] * len(capacities)
        else:
            found = totals.mapInArrow(_next_ends(at, limits), "trial int, last long, following long").groupBy("trial").agg(
                F.max("last").alias("last"), F.min(F.when(F.col("following") > 0, F.col("following"))).alias("following"))
            ends_at = {row["trial"]: (row["last"], row["following"]) for row in found.collect()}
            at = [ends_at[i][0] if ends_at[i][0] > a else ends_at[i][1] or everything for i, a in enumerate(at)]
        for row, a in zip(ends, at, strict=True):
            row.append(a)
    return ends


def smallest_capacity(totals: DataFrame, largest: int, everything: int, shards: int) -> tuple[int, list[int]]:
    """Smallest capacity for which the shards hold all groups, and where each shard ends.

    Groups beyond the capacity don't count against it: they have a shard each,
    so that all others stay near equal beside a very large group.
    """
    low = max(1, everything // shards - largest)  # no smaller one can do
    high, best = max(largest, -(-everything // shards)) + largest, None  # greedy shards leave less than one group's size free
    while best is None or low < high:
        step = max(1, -(-(high - low) // TRIALS))
        tried = [*range(low, high, step), high][: TRIALS + 1]
        ends = _fill(totals, tried, shards, everything)
        fits = next(i for i, e in enumerate(ends) if e[-1] >= everything)
        best, high = ends[fits], tried[fits]
        low = tried[fits - 1] + 1 if fits else high
    return high, best


def assign_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size (bytes of the text and one more), text_crc32, shard and slot, its place in the shard."""
    rows = _measured(documents).checkpoint()
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    count, largest, everything = groups.agg(F.count("*"), F.max("size"), F.sum("size")).first()
    if not count:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    slices = count // SLICE_GROUPS + 1
    totals = _totals(groups, slices).coalesce(slices).checkpoint()  # read in many short jobs
    _, ends = smallest_capacity(totals, largest, everything, shards)
    last = {r["total"]: r["group"] for r in totals.where(F.col("total").isin(ends)).collect()}  # one for each shard
    bounds = [last[e] for e in ends[:-1] if e in last]
    shard = sum((F.when(F.col("group") > b, 1).otherwise(0) for b in bounds), F.lit(0)).cast("int")
    return _slots(rows.withColumn("shard", shard))


def _slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, over many tasks a shard."""
    parts = rows.count() // (16 * SLICE_GROUPS) + 4
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    before = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(
        F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "group"))
    return rows.withColumn("place", place).join(before.drop("n"), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
