"""Packing of tokenised documents into sequences of equal length.

Documents are cut into pieces of a sequence's length at most; only a document's
first piece may be shorter. The histogram of piece lengths decides how pieces
are put together. All patterns of two or three lengths that fill a sequence
exactly are fitted to it by non-negative least squares, and each pattern is
used as often as the fit says, in whole numbers. Best-fit decreasing packs what is
left over. The plan depends on the number of lengths alone, not on the rows;
Spark numbers the pieces of each length, and a piece's number gives its place.

A null text counts as empty: it is a piece with the end token only. Repeated
rows are packed like any others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from reviewmart.llm.bpe import SPLIT_PATTERN
from reviewmart.llm.text import slices
from reviewmart.session import new_run_dir

#: Gradient steps of the least-squares fit.
_STEPS = 300
#: Shares of the fitted repeats that are tried.
_SHARES = (1.0, 0.75, 0.5, 0.25)
#: Characters of text that are encoded at once.
_CHARS = 1_000_000
#: Texts of so many characters are very long.
_LONG_TEXT = 500_000
#: Rows of the table of piece counts by part and length up to which it is sent to all tasks.
_BROADCAST_ROWS = 2_000_000


def filling_patterns(size: int) -> np.ndarray:
    """All patterns of two or three lengths with the sum ``size``, as rows of falling lengths (0: none).

    Lengths below an eighth of ``size`` are in none: they fill the gaps of other sequences.
    """
    first = np.arange(1, size)
    a, b = (x.ravel() for x in np.meshgrid(first, np.arange(size), indexing="ij"))
    c = size - a - b
    keep = (a >= b) & (b >= c) & (c >= 0) & (np.where(c > 0, c, b) >= size / 8)
    return np.stack([a[keep], b[keep], c[keep]], 1)


def fit_repeats(counts: np.ndarray, patterns: np.ndarray, steps: int = _STEPS) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the counts by length.

    A length's misfit weighs as much as its tokens. Solved by accelerated
    projected gradient steps, which touch only the lengths of each pattern.
    """
    weight = np.arange(len(counts)) / len(counts)  # length 0 stands for no piece

    def used(repeats: np.ndarray) -> np.ndarray:
        return sum(np.bincount(lengths, repeats, len(counts)) for lengths in patterns.T)

    def gain(by_length: np.ndarray) -> np.ndarray:
        by_length = weight**2 * by_length
        return sum(by_length[lengths] for lengths in patterns.T)

    along = np.ones(len(patterns))
    for _ in range(20):  # the largest curvature sets the step
        along = gain(used(along))
        curvature = np.linalg.norm(along)
        along /= curvature
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        following = np.maximum(0, ahead + gain(counts - used(ahead)) / (1.05 * curvature))
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = following + (pace - 1) / faster * (following - repeats)
        repeats, pace = following, faster
    return repeats


@dataclass
class Plan:
    """Where the pieces of each length go.

    A row (length, first, each, sequence, offset) says: from the piece with the
    number ``first`` on, every sequence from ``sequence`` on takes ``each``
    pieces of the length, one behind the other from ``offset`` on. Rows are
    ordered by length and number.
    """

    rows: np.ndarray
    sequences: int

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their length and their number among those of equal length."""
        length, first, each, sequence, offset = self.rows.T
        row = np.searchsorted((length << 44) + first, (lengths << 44) + numbers, side="right") - 1
        later, turn = np.divmod(numbers - first[row], each[row])
        return sequence[row] + later, offset[row] + turn * lengths


def _use_patterns(counts: np.ndarray, patterns: np.ndarray, repeats: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Use patterns as often as given while pieces last, and pack the rest by best fit."""
    left, groups = counts.copy(), []
    # Rounding the running total hands fractions on to the next, similar pattern.
    whole = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    for k in np.flatnonzero(whole):
        content = Counter(patterns[k][patterns[k] > 0].tolist())
        times = min(int(whole[k]), *(int(left[length]) // each for length, each in content.items()))
        if times:
            for length, each in content.items():
                left[length] -= times * each
            groups.append((times, content))
    return groups + best_fit(left)


def plan_sequences(counts: np.ndarray) -> Plan:
    """Pack ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1`` tokens.

    Leaving more pieces to best fit than the fit does can save sequences, so
    several shares of the fitted repeats are tried, and its pairs alone.
    """
    size = len(counts) - 1
    short = counts.astype(np.int64)
    short[size] = 0
    patterns = filling_patterns(size)
    repeats = fit_repeats(short, patterns) if len(patterns) else np.zeros(0)
    shares = [*_SHARES, patterns[:, 2] == 0]
    packed = (_use_patterns(short, patterns, share * repeats) for share in shares)
    groups = [(int(counts[size]), {size: 1}), *min(packed, key=lambda found: sum(times for times, _ in found))]
    rows, taken, sequence = [], np.zeros(size + 1, np.int64), 0
    for times, content in groups:
        offset = 0
        for length, each in content.items():
            if times:
                rows.append((length, taken[length], each, sequence, offset))
            taken[length] += times * each
            offset += each * length
        sequence += times
    return Plan(np.array(sorted(rows), np.int64).reshape(-1, 5), sequence)


def best_fit(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Best-fit decreasing over a histogram: (number of sequences, pieces of each length in them).

    Sequences with the same content are filled together, so the work depends on
    the number of lengths, not of pieces.
    """
    size = len(counts) - 1
    open_: list[list[tuple[int, dict[int, int]]]] = [[] for _ in range(size + 1)]  # by free tokens
    for length in range(size, 0, -1):
        left, free = int(counts[length]), length
        while left:
            while free <= size and not open_[free]:
                free += 1
            if free > size:
                each = size // length
                times, over = divmod(left, each)
                for n, content in ((times, each), (min(over, 1), over)):
                    if n:
                        open_[size - content * length].append((n, {length: content}))
                break
            times, content = open_[free].pop()
            each = min(free // length, max(1, left // times))
            used = min(times, left // each)
            if used < times:
                open_[free].append((times - used, content))
            open_[free - each * length].append((used, {**content, length: content.get(length, 0) + each}))
            left -= used * each
    return [group for groups in open_ for group in groups]


class _Encoder:
    """Ids of texts by a byte-level BPE tokenizer file; names of special tokens are ordinary text.

    Most texts are encoded by a faster library with the same vocabulary and
    split pattern. It can't split a million white-space characters in a row, so
    very long texts go through the tokenizer itself.
    """

    def __init__(self, content: str):
        self.whole = Tokenizer.from_str(content)
        self.whole.encode_special_tokens = True
        # Such files write a byte as its character where that is visible, others as those from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(other)}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in self.whole.get_vocab(with_added_tokens=False).items() if set(token) <= byte.keys()}
        special = {token.content.encode() for token in self.whole.get_added_tokens_decoder().values()}
        self.fast = Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for t, i in ranks.items() if t not in special}, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) < _LONG_TEXT:
            return self.fast.encode_ordinary(text)
        return self.whole.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def _encoder(content: str) -> _Encoder:
    return _Encoder(content)


def _pieces(documents: DataFrame, tokenizer_path: str, end_token: int, size: int) -> DataFrame:
    """Pieces of all documents with their ids; ``nth`` counts those of equal length in a ``part``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())  # bounded by the tokenizer's file

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(shared.value), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            row = 0
            for texts in slices(batch["text"], _CHARS):
                ids = [[*encoder.encode(text or ""), end_token] for text in texts.to_pylist()]
                total = np.array([len(found) for found in ids])
                pieces = -(-total // size)
                owner = np.repeat(np.arange(len(ids)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = total[owner] - (pieces[owner] - 1 - piece) * size
                start = np.where(piece == 0, 0, end - size)
                length = end - start
                order = np.argsort(length, kind="stable")
                run = np.bincount(length, minlength=size + 1)
                nth = np.empty(len(owner), np.int64)
                nth[order] = np.arange(len(owner)) - np.repeat(np.cumsum(run) - run, run)
                nth += seen[length]
                seen += run
                ends = pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32))
                flat = pa.array(np.concatenate([np.array(found, np.int32) for found in ids]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(row + owner)), "piece": pa.array(piece.astype(np.int32)),
                    "start": start, "length": length, "ids": pa.ListArray.from_arrays(ends, flat),
                    "part": pa.array(np.full(len(owner), part, np.int32)), "nth": nth})
                row += len(ids)

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {key}, piece int, start long, length long, ids array<int>, part int, nth long")


def pack(documents: DataFrame, tokenizer_path: str, end_token: int, size: int = 1024) -> DataFrame:
    """Pieces of all documents (doc_id, piece, start, length, ids) with their ``sequence_id`` and ``offset`` in it."""
    spark = documents.sparkSession
    folder = new_run_dir(spark, "pieces")
    _pieces(documents, tokenizer_path, end_token, size).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    parts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row for each length
        counts[row["length"]] = row["n"]
    plan = spark.sparkContext.broadcast(plan_sequences(counts))  # bounded by the number of lengths
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    offsets = parts.select("part", "length", before.alias("before"))
    if parts.count() <= _BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    numbered = pieces.join(offsets, ["part", "length"])

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        sequence, offset = plan.value.places(lengths.to_numpy(), numbers.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    placed = numbered.withColumn("place", place(F.col("length"), F.col("nth") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences (sequence_id, ids), each piece's ids at its offset."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # a sequence's tokens at most
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["ids"])).alias("ids"))
