"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run is a stretch of words with smallest period p that no neighbouring word
extends. Every run holds a Lyndon root: a longest Lyndon word of p words under
some order of the words or under its reverse. The first phase of a grouping
suffix sorter gives these words for all positions at once, and the longest
common extensions of a root and its repeat give the run.

A run of at least 24 words and three periods also repeats each of its
nine-word sequences within itself. Stretches without such repeats hold none and
are passed over, which loses nothing.

Null and empty texts have no words and no runs. Memory grows with the longest
text of a task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewmart.llm.text import ragged, raw, slices, word_hashes

#: A run has at least so many words, and so many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: A run's word sequences of this length all occur twice in it.
_SEED = MIN_WORDS // MIN_PERIODS + 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position; 0 at separators.

    ``codes`` holds positive numbers, and 0 as a separator that no word spans.
    Positions are grouped by their code, and the groups are taken from the
    highest down. Each member looks for the nearest position before it that is
    not taken yet: that position's Lyndon word goes on with the group's word,
    once for every member that looks at it. Positions whose word grew leave
    their group for a new one right above it.
    """
    size = len(codes)
    order = np.argsort(codes, kind="stable")
    cuts = np.flatnonzero(np.diff(codes[order], prepend=-1))
    members = [part.tolist() for part in np.split(order, cuts[1:])]
    group = np.repeat(np.arange(len(cuts)), np.diff(cuts, append=size))[np.argsort(order)].tolist()
    live = [len(part) for part in members]
    length = [1] * len(members)
    below, above = [*range(-1, len(members) - 1)], [*range(1, len(members) + 1)]
    lowest = 0 if size and codes[order[0]] == 0 else -1
    left = list(range(size))  # itself while not taken, then a place further left
    result = [0] * size
    now = len(members) - 1
    while now > lowest:
        own, word = [i for i in members[now] if group[i] == now], length[now]
        for i in own:
            left[i] = i - 1
            result[i] = word
        grown: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and left[j] != j:
                left[i], i, j = left[j], j, left[j]
            if j >= 0 and group[j] != lowest:
                grown[j] = grown.get(j, 0) + 1
        moves = defaultdict(list)
        for j, times in grown.items():
            moves[times, group[j]].append(j)
        for times, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            moved = moves[times, old]
            if len(moved) == live[old]:
                length[old] += times * word
                continue
            new = len(members)
            for j in moved:
                group[j] = new
            live[old] -= len(moved)
            members.append(moved)
            live.append(len(moved))
            length.append(length[old] + times * word)
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        now = below[now]
    return np.array(result, np.int64)


class _Extensions:
    """Longest common extensions between places of a sequence, to the right and to the left.

    ``ranks[k]`` names the 2**k codes from each place on; equal names, equal codes.
    """

    def __init__(self, codes: np.ndarray, longest: int):
        self.ranks = [np.unique(codes, return_inverse=True)[1]]
        while 1 << len(self.ranks) <= longest:
            last, step = self.ranks[-1], 1 << (len(self.ranks) - 1)
            ahead = np.full(len(last), -1)
            ahead[: len(last) - step] = last[step:]
            self.ranks.append(np.unique(last * (len(last) + 1) + ahead + 1, return_inverse=True)[1])

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        done = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            inside = np.flatnonzero(b + done + (1 << k) <= len(self.ranks[0]))
            same = self.ranks[k][a[inside] + done[inside]] == self.ranks[k][b[inside] + done[inside]]
            done[inside[same]] += 1 << k
        return done

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Codes that agree before ``a`` and before ``b``, for a < b."""
        done = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            inside = np.flatnonzero(a - done >= 1 << k)
            back = done[inside] + (1 << k)
            same = self.ranks[k][a[inside] - back] == self.ranks[k][b[inside] - back]
            done[inside[same]] += 1 << k
        return done


def find_runs(codes: np.ndarray) -> np.ndarray:
    """Runs of a sequence as rows (start, length, period), in this order.

    ``codes`` begins and ends with the separator 0; no run spans a separator.
    """
    gaps = np.flatnonzero(codes == 0)
    apart = codes.astype(np.int64)
    apart[gaps] = -1 - np.arange(len(gaps))  # separators differ from one another
    reach = _Extensions(apart, int(np.diff(gaps).max(initial=1)))
    found = []
    for order in (codes, np.where(codes == 0, 0, codes.max(initial=0) + 1 - codes)):
        period = lyndon_lengths(order)
        at = np.flatnonzero((period > 0) & (np.arange(len(codes)) + period < len(codes)))
        period = period[at]
        before, after = reach.left(at, at + period), reach.right(at, at + period)
        found.append(np.stack([at - before, before + period + after, period], 1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2])]
    return np.unique(runs, axis=0)


def _stretches(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of the stretches that may hold a run.

    ``text`` numbers the text that each word belongs to.
    """
    starts = len(hashes) - _SEED + 1
    if starts < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    key = text[:starts].astype(np.uint64)
    for k in range(_SEED):
        key = (key ^ (key >> np.uint64(29))) * _MIX + hashes[k : k + starts]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    apart = np.where(same, np.diff(order), len(hashes))
    near = np.full(starts, len(hashes))  # words to the nearest place with the same sequence
    near[order[1:]] = apart
    near[order[:-1]] = np.minimum(near[order[:-1]], apart)
    marked = (near < len(hashes)) & (text[:starts] == text[_SEED - 1 :])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    first, count = edges[::2], edges[1::2] - edges[::2]
    if not len(first):
        return first, count
    words = count + _SEED - 1
    least = np.minimum.reduceat(near, first)  # unmarked places after a stretch are further apart
    keep = (words >= MIN_WORDS) & (least * MIN_PERIODS <= words)
    return first[keep], words[keep]


def text_runs(texts: list[bytes]) -> tuple[list[list[bytes]], list[np.ndarray]]:
    """Words of each text, and its runs as rows (start, length, period)."""
    words = [text.split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    every = list(chain.from_iterable(words))
    text = np.repeat(np.arange(len(words)), sizes)
    first, count = _stretches(word_hashes(every), text)
    runs = [np.empty((0, 3), np.int64)] * len(words)
    if not len(first):
        return words, runs
    # The stretches follow one another, with a separator before each and at the end.
    begins = np.cumsum(count + 1) - count
    codes = np.zeros(int(count.sum()) + len(count) + 1, np.int64)
    number: dict[bytes, int] = {}
    codes[ragged(begins, count)] = [number.setdefault(every[i], len(number) + 1) for i in ragged(first, count)]
    found = find_runs(codes)
    stretch = np.searchsorted(begins, found[:, 0], side="right") - 1
    place = first[stretch] + found[:, 0] - begins[stretch]
    owner = text[place]  # ascending, as the runs are
    found[:, 0] = place - (np.cumsum(sizes) - sizes)[owner]
    cuts = np.searchsorted(owner, np.arange(len(words) + 1))
    return words, [found[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats: of each run only the first period stays."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def runs_column(text: Column) -> Column:
    """Struct with the runs of a text, by start and period, and the text ``collapsed``.

    A run has the number of its first word, its length and its period in words.
    The collapsed text joins by single blanks the words that no run repeats.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in chain.from_iterable(map(slices, batches)):
            words, found = text_runs(raw(part))
            ends = pa.array(np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32))
            columns = np.concatenate(found).T
            lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(run)))
            kept = [b" ".join(collapse(w, f)) for w, f in zip(words, found, strict=True)]
            yield pa.StructArray.from_arrays([lists, pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return search.asNondeterministic()(text)
