"""Benchmark items that leaked into training documents.

Word n-grams of the benchmark are the seeds. A document that holds one that is
rare in the corpus, measured against the other n-grams of its item, or as many
common ones as an edited copy must hold, is aligned with the item around them
(Smith-Waterman over words), which finds
exact, edited and paraphrased copies and gives each a score from 0 to 1: the
share of the best possible alignment.

The benchmark is worked through in blocks of bounded size, each against all
documents. Case and ASCII punctuation don't count. Null and empty texts, and
items with fewer words than a seed, have no leak; repeated items are reported
each under its own id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.text import folded_words, ragged, slices

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
#: Characters of benchmark text handled in one pass over the documents.
BLOCK_CHARS = 16_000_000
LEAKS = "array<struct<item_id:long,score:double,first_word:int,end_word:int>>"


class Seeds:
    """The seeds of one block of benchmark items, and the search for them."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        split = [folded_words(text or "") for _, text in items]
        self.index = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for words in split for w in words))}
        self.items = [np.array([self.index[w] for w in words], np.int64) for words in split]
        keys, owner, at = [], [], []
        for i, words in enumerate(self.items):
            own = self._keys(words)
            keys.append(own)
            owner.append(np.full(len(own), i))
            at.append(np.arange(len(own)))
        table = np.concatenate([np.empty((3, 0), np.int64), *(np.stack(x) for x in zip(keys, owner, at, strict=True))], axis=1)
        self.keys, self.owner, self.at = table[:, np.argsort(table[0], kind="stable")]
        self.rare = np.ones(len(self.keys), bool)
        self.grams = np.unique(self.keys)

    def _keys(self, words: np.ndarray) -> np.ndarray:
        """A key for each n-gram; 0 where one of its words isn't in the benchmark."""
        n = len(words) - SEED_WORDS + 1
        if n <= 0:
            return np.empty(0, np.int64)
        keys, known = np.zeros(n, np.int64), np.ones(n, bool)
        for j in range(SEED_WORDS):
            part = words[j : n + j]
            keys = keys * (len(self.index) + 1) + part if len(self.index) < 2_000_000 else (keys * 1_000_003) ^ part
            known &= part > 0
        return np.where(known, keys, 0)

    def weigh(self, documents: np.ndarray) -> None:
        """Rare are an item's n-grams in up to four times as many documents as the rarest quarter of those found at all."""
        df = documents[np.searchsorted(self.grams, self.keys)]
        there = df > 0
        self.keys, self.owner, self.at, df = self.keys[there], self.owner[there], self.at[there], df[there]
        order = np.lexsort((df, self.owner))
        items, first, count = np.unique(self.owner[order], return_index=True, return_counts=True)
        limit = np.zeros(len(self.items))
        limit[items] = 4 * df[order][first + (count - 1) // 4]
        self.rare = df <= limit[self.owner]
        self.grams = np.unique(self.keys)

    def search(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of all texts, the ends of the texts, places of n-grams found and their keys."""
        split = [folded_words(t) + [b""] * SEED_WORDS for t in texts]  # the blanks keep texts apart
        ends = np.cumsum([len(w) for w in split])
        words = np.fromiter(map(self.index.get, chain.from_iterable(split), repeat(0)), np.int64, int(ends[-1]))
        keys = self._keys(words)
        at = np.flatnonzero(keys)
        place = np.minimum(np.searchsorted(self.grams, keys[at]), max(0, len(self.grams) - 1))
        hit = self.grams[place] == keys[at] if len(self.grams) else np.zeros(len(at), bool)
        return words, ends, at[hit], keys[at[hit]]

    def leaks(self, texts: list[str], least: float) -> list[list[dict]]:
        out: list[list[dict]] = [[] for _ in texts]
        words, ends, at, keys = self.search(texts)
        if not len(at):
            return out
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        entry = ragged(low, high - low)
        place = np.repeat(at, high - low)
        item, doc = self.owner[entry], np.searchsorted(ends, place, side="right")
        starts = place - self.at[entry]  # where the item would start without any edit
        order = np.lexsort((starts, item, doc))
        item, doc, starts, rare = item[order], doc[order], starts[order], self.rare[entry][order]
        size = np.array([len(x) for x in self.items])
        first = np.concatenate([[True], (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (np.diff(starts) > size[item[1:]])])
        begin = np.flatnonzero(first)
        stop = np.concatenate([begin[1:], [len(starts)]]) - 1
        # A word changed or left out costs a match and a penalty, and breaks SEED_WORDS n-grams at most.
        edits = np.floor(size * MATCH * (1 - least) / (MATCH - max(MISMATCH, GAP)) + 1e-9)
        enough = np.logical_or.reduceat(rare, begin) | (stop - begin + 1 >= (size - SEED_WORDS + 1 - SEED_WORDS * edits)[item[begin]])
        begin, stop = begin[enough], stop[enough]
        item, doc, a, b = item[begin], doc[begin], starts[begin], starts[stop]
        floor = np.concatenate([[0], ends[:-1]])[doc]
        a = np.maximum(a - size[item] // 2, floor)
        b = np.minimum(b + size[item] + size[item] // 2, ends[doc] - SEED_WORDS)
        order = np.argsort(b - a, kind="stable")
        for some in np.array_split(order, max(1, int((b - a).sum()) // 100_000)):
            score, end = align([self.items[i] for i in item[some]], [words[x:y] for x, y in zip(a[some], b[some], strict=True)])
            for k, s, e in zip(some, score, end, strict=True):
                if s >= least:
                    at_end = int(a[k] - floor[k] + e)
                    out[doc[k]].append({
                        "item_id": self.ids[item[k]], "score": float(s),
                        "first_word": max(0, at_end - int(size[item[k]])), "end_word": at_end})
        return out


def align(items: list[np.ndarray], windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its window: share of the possible score, and its end."""
    if not items:
        return np.empty(0), np.empty(0, int)
    rows, wide = max(map(len, items)), max(map(len, windows))
    left, right = np.full((len(items), rows), -1), np.zeros((len(items), wide), np.int64)
    for i, (x, y) in enumerate(zip(items, windows, strict=True)):
        left[i, : len(x)], right[i, : len(y)] = x, y
    above = np.zeros((len(items), wide + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), int)
    slope = -GAP * np.arange(wide + 1, dtype=np.int32)
    for i in range(rows):
        now = np.zeros_like(above)
        now[:, 1:] = np.maximum(above[:, :-1] + np.where(right == left[:, i, None], MATCH, MISMATCH), above[:, 1:] + GAP)
        now = np.maximum.accumulate(np.maximum(now, 0) + slope, axis=1) - slope  # gaps along the window
        top = now.argmax(axis=1)
        value = now[np.arange(len(items)), top]
        better = value > best
        best[better], end[better] = value[better], top[better]
        above = now
    return best / (MATCH * np.array([max(1, len(x)) for x in items])), end


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for k in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == k).collect()]


def leaks_column(documents: DataFrame, benchmark: DataFrame, text: str = "text", least: float = 0.6) -> Column:
    """``LEAKS`` found in each text of ``documents`` with a score of ``least`` or more."""
    found = []
    for items in _blocks(benchmark):
        seeds = Seeds(items)
        if not len(seeds.grams):
            continue

        def count(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(seeds.grams), np.int64)
            for batch in batches:
                for part in slices(batch[0]):
                    _, ends, at, keys = seeds.search([t or "" for t in part.to_pylist()])
                    pairs = np.unique(np.searchsorted(ends, at, side="right") * len(total) + np.searchsorted(seeds.grams, keys))
                    total += np.bincount(pairs % len(total), minlength=len(total))
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["gram", "documents"])

        counted = documents.select(text).mapInArrow(count, "gram long, documents long").groupBy("gram").agg(F.sum("documents"))
        documents_with = np.zeros(len(seeds.grams), np.int64)
        for gram, n in counted.collect():  # a row for each n-gram of the block at most
            documents_with[gram] = n
        seeds.weigh(documents_with)
        found.append(_search(documents, seeds, least)(F.col(text)))
    return F.concat(*found) if found else F.array().cast(LEAKS)


def _search(documents: DataFrame, seeds: Seeds, least: float) -> Callable[[Column], Column]:
    shared = documents.sparkSession.sparkContext.broadcast(seeds)  # one block, bounded by BLOCK_CHARS
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int32()), ("end_word", pa.int32())]))

    @F.arrow_udf(LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([x for part in slices(texts) for x in shared.value.leaks([t or "" for t in part.to_pylist()], least)], kind)

    return search.asNondeterministic()


def leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """One row for each leaked item of each document, with the place of its alignment."""
    found = documents.select("doc_id", leaks_column(documents, benchmark, least=least).alias("leak"))
    return found.select("doc_id", F.inline("leak"))
