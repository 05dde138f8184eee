"""Passages that repeat across documents.

Every window of ``WINDOW`` words is an edge of a de Bruijn graph whose nodes
are the runs of one word less. An edge belongs to the document with the
smallest id that it occurs in. Edges of a document that belong to an earlier
one and follow each other without a branch, that is with the same source, are
compacted into one path: a repeated span with its source.

Null and empty texts, and texts shorter than a window, have no edges. Rows
with equal doc_id are one document to each other. A null doc_id counts as the
largest.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.blocks import bucket_cuts, deal, pack, unpack
from reviewmart.llm.text import raw, word_hashes

WINDOW = 13
_LAST = np.iinfo(np.int64).max
_STEP = 0xD6E8FEB86659FD93


class _Block:
    """Words and edges of the documents of a block, by doc_id."""

    def __init__(self, table: pa.Table, window: int):
        table = table.combine_chunks()
        ids = table["doc_id"].fill_null(_LAST).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.ids, self.null = ids[order], table["doc_id"].is_null().to_numpy(zero_copy_only=False)[order]
        texts = raw(table["text"])
        self.words = [texts[i].split() for i in order]
        self.sizes = np.fromiter(map(len, self.words), np.int64, len(self.words))
        hashes = word_hashes([*chain.from_iterable(self.words)])
        keys, length, step = hashes, 1, _STEP
        for bit in bin(window)[3:]:  # a window's key from those of its halves
            keys = keys[: max(0, len(keys) - length)] + np.uint64(step) * keys[length:]
            length, step = 2 * length, step * step % 2**64
            if bit == "1":
                keys = keys[: max(0, len(keys) - 1)] + np.uint64(step) * hashes[length:]
                length, step = length + 1, step * _STEP % 2**64
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
        ends = np.cumsum(self.sizes)
        owner = np.repeat(np.arange(len(ends)), self.sizes)[: len(keys)]
        self.at = np.flatnonzero(np.arange(len(keys)) + window <= ends[owner])
        self.owner, keys = owner[self.at], keys[self.at]
        self.order = np.argsort(keys, kind="stable")  # so the smallest doc_id of a key comes first
        keys = keys[self.order]
        new = np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]])
        self.rank = np.cumsum(new) - 1
        self.keys, self.first = keys[new], self.ids[self.owner[self.order[new]]]


def _ask(buckets: int, window: int):
    kind = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary())])

    def ask(table: pa.Table) -> pa.Table:
        block, number = _Block(table, window), table["block"][0].as_py()
        cuts = bucket_cuts(block.keys, buckets)
        rows = [(b, number, pack(block.keys[i:j]), pack(block.first[i:j])) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if i < j]
        return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), kind, strict=True)], schema=kind) if rows else kind.empty_table()

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """For each block, which of its keys occur in an earlier document than the block's own, and in which."""
    keys = [unpack(x, np.uint64) for x in table["keys"].to_pylist()]
    docs = np.concatenate([unpack(x, np.int64) for x in table["docs"].to_pylist()])
    ends = np.cumsum([len(x) for x in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    least = np.empty(len(keys), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(docs[order], cuts), np.diff(np.concatenate([cuts, [len(keys)]])))
    earlier = least < docs
    parts = [slice(a, b) for a, b in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True)]
    return pa.table({
        "block": table["block"], "bucket": table["bucket"],
        "flags": pa.array([np.packbits(earlier[p]).tobytes() for p in parts], pa.binary()),
        "docs": pa.array([pack(least[p][earlier[p]]) for p in parts], pa.binary())})


def _paths(buckets: int, window: int):
    kind = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("kept", pa.string()),
        ("repeats", pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("source_id", pa.int64())])))])

    def paths(documents: pa.Table, answers: pa.Table) -> pa.Table:
        if not documents.num_rows:
            return kind.empty_table()
        block = _Block(documents, window)
        first, cuts = block.first.copy(), bucket_cuts(block.keys, buckets)
        for bucket, flags, docs in zip(*(answers[c].to_pylist() for c in ("bucket", "flags", "docs")), strict=True):
            a, b = cuts[bucket], cuts[bucket + 1]
            first[a + np.flatnonzero(np.unpackbits(np.frombuffer(flags, np.uint8), count=b - a))] = unpack(docs, np.int64)
        source = np.empty(len(block.at), np.int64)
        source[block.order] = first[block.rank]
        later = np.flatnonzero(source < block.ids[block.owner])
        at, owner, source = block.at[later], block.owner[later], source[later]
        new = np.concatenate([np.ones(min(1, len(at)), bool), (np.diff(at) != 1) | (np.diff(owner) != 0) | (np.diff(source) != 0)])
        begin = np.flatnonzero(new)
        end = at[np.concatenate([begin[1:], [len(at)]])[: len(begin)] - 1] + window
        starts = np.cumsum(block.sizes) - block.sizes
        marks = np.bincount(at[begin], minlength=int(block.sizes.sum()) + 1) - np.bincount(end, minlength=int(block.sizes.sum()) + 1)
        keep = np.cumsum(marks) == 0
        spans: list[list[dict]] = [[] for _ in block.words]
        for d, a, b, s in zip(owner[begin].tolist(), at[begin].tolist(), end.tolist(), source[begin].tolist(), strict=True):
            spans[d].append({"first_word": a - starts[d], "end_word": b - starts[d], "source_id": s})
        kept = [b" ".join([w for w, k in zip(words, keep[a : a + len(words)].tolist(), strict=True) if k] if found else words)
                for words, a, found in zip(block.words, starts.tolist(), spans, strict=True)]
        return pa.Table.from_arrays([
            pa.array(block.ids, mask=block.null), pa.array(block.sizes), pa.array(kept, pa.binary()).cast(pa.string()),
            pa.array(spans, kind.field("repeats").type)], schema=kind)

    return paths


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the words that a window of an earlier document covers.

    Returns doc_id, n_words (before), kept (the words left, joined by blanks)
    and repeats: the compacted spans with the document each was first seen in.
    Windows are judged on the texts as given.
    """
    dealt, count = deal(documents)
    asked = dealt.groupBy("block").applyInArrow(_ask(count, window), "bucket int, block int, keys binary, docs binary")
    answers = asked.groupBy("bucket").applyInArrow(_answer, "block int, bucket int, flags binary, docs binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _paths(count, window),
        "doc_id long, n_words long, kept string, repeats array<struct<first_word:int,end_word:int,source_id:long>>")
