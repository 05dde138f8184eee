"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint has one bit for each bit of a 64-bit hash, set where over half
of the text's shingles have it set. Two fingerprints that differ in at most
three bits differ in at most one bit of one of their halves. So each half is
a table, and each fingerprint looks up all values within one bit of its own
halves; the whole distance decides about what it meets there.

Only distinct fingerprints are compared, and a table entry met by many sends
on the links that connect its fingerprints, not all their pairs.

Null and empty texts have the fingerprint zero, which links like any other.
A text with fewer words than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.text import raw, slices
from reviewmart.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased words of a text."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > size:
        starts, ends = starts[: 1 - size], ends[size - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    hash_ = xxhash.xxh64_intdigest
    ones, n = np.zeros(64, np.int64), len(starts)
    for at in range(0, n, 8192):
        some = [hash_(joined[a:b], 42) for a, b in zip(starts[at : at + 8192].tolist(), ends[at : at + 8192].tolist(), strict=True)]
        bits = np.unpackbits(np.array(some, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(_BITS[ones * 2 > n].sum())


def fingerprint_column(text: Column) -> Column:
    """Fingerprint of a text column as the signed long with the same bits."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t) for part in slices(texts) for t in raw(part)]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints.asNondeterministic()(text)


def _lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of both tables, and the table values within one bit of each half."""
    near = np.concatenate([[0], 1 << np.arange(32)])
    for batch in batches:
        for part in (batch.slice(i, 20_000) for i in range(0, batch.num_rows, 20_000)):
            prints = part["print"].to_numpy(zero_copy_only=False)
            halves = np.stack([prints & 0xFFFFFFFF, (prints >> 32) & 0xFFFFFFFF])
            keys = (halves[:, :, None] ^ near) | (np.arange(2)[:, None, None] << 32)
            own = np.zeros(keys.shape, bool)
            own[:, :, 0] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.broadcast_to(prints[None, :, None], keys.shape).ravel()), pa.array(own.ravel())],
                ["key", "print", "own"])


def near_pairs(own: np.ndarray, met: np.ndarray, bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of pairs (one of ``own``, one of ``met``) that differ in at most ``bits`` bits.

    A large group is cut first: of ``bits + 1`` parts of the bits that vary in
    it, such a pair has one in common. A pair may come more than once.
    """
    every = np.bitwise_or.reduce(own ^ own[0]) | np.bitwise_or.reduce(met ^ own[0])
    varying = _BITS[(every & _BITS) > 0]
    if len(own) * len(met) <= 4_000_000 or len(varying) <= 16:
        step = max(1, 2_000_000 // max(1, len(met)))
        for at in range(0, len(own), step):
            some = own[at : at + step]
            i, j = np.nonzero(np.bitwise_count(some[:, None] ^ met) <= bits)
            yield some[i], met[j]
        return
    for part in np.array_split(varying, bits + 1):
        mask = np.bitwise_or.reduce(part)
        own, met = own[np.argsort(own & mask)], met[np.argsort(met & mask)]
        values = np.intersect1d(own & mask, met & mask)
        bounds = [np.searchsorted(x & mask, values, side) for x in (own, met) for side in ("left", "right")]
        for p, q, r, s in zip(*bounds, strict=True):
            yield from near_pairs(own[p:q], met[r:s], bits)


def _link(keys: np.ndarray, prints: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among the rows of each key, less those that others already imply."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    left, right = [], []
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    held = np.add.reduceat(own, cuts[:-1]) if len(keys) else np.empty(0)
    sizes = np.diff(cuts)
    for k in np.flatnonzero((sizes > 1) & (held > 0)):
        some = slice(cuts[k], cuts[k + 1])
        mine = own[some]
        for a, b in near_pairs(prints[some][mine], np.unique(prints[some])):
            differ = a != b
            for x, y in zip(a[differ].tolist(), b[differ].tolist(), strict=True):
                p, q = root(x), root(y)
                if p != q:
                    parent[p] = q
                    left.append(x)
                    right.append(y)
    return np.array(left, np.uint64), np.array(right, np.uint64)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a partition sorted by key; a key that goes on in the next batch waits for it."""
    rest = None
    for batch in batches:
        now = [batch["key"].to_numpy(), batch["print"].to_numpy().view(np.uint64), batch["own"].to_numpy(zero_copy_only=False)]
        if rest is not None:
            now = [np.concatenate(x) for x in zip(rest, now, strict=True)]
        cut = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
        rest = [x[cut:] for x in now]
        yield _pairs_batch(*_link(*(x[:cut] for x in now)))
    if rest is not None:
        yield _pairs_batch(*_link(*rest))


def _pairs_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within three bits, directly or through others."""
    looked = prints.select("print").distinct().mapInArrow(_lookups, "key long, print long, own boolean")
    return looked.repartition("key").sortWithinPartitions("key").mapInArrow(_links, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, print (long) and component_id, the smallest doc_id reachable over near-duplicate links.

    Rows with equal doc_id keep their own texts' fingerprints. A null doc_id
    never names a component unless all documents of it have none.
    """
    marked = documents.select("doc_id", fingerprint_column(F.col("text")).alias("print")).checkpoint()
    groups = marked.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    components = connected_components(fingerprint_links(groups))
    classes = groups.join(components, groups["print"] == components["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("class"))
    least = classes.groupBy("class").agg(F.min("first").alias("component_id"))
    named = classes.join(least, "class").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", "print", "component_id")
