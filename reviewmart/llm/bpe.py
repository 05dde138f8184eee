"""Byte-level BPE encoding and decoding of text columns.

A text is cut by the split pattern; every distinct piece of a chunk is
encoded once. Pieces of similar length share a padded matrix of token ids,
and in each step every row merges its leftmost pair of lowest rank, found in
a hashed table of mergeable pairs, and closes the gap. Rows without a
mergeable pair leave the matrix. A very long piece, such as a text without
blanks, is merged by itself: all places of its lowest pair at once.

Null and empty texts have no ids; ids decode to the exact bytes of the text.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm.text import ragged, slices

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.uint32(0xFFFFFFFF)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Cells of one padded matrix; more rows of a length go to further matrices.
_CELLS = 500_000
#: Bytes from which on a piece is merged by itself.
_LONG = 1_000

#: Characters whose pieces are held at once, and rows decoded at once; each such part is handed on by itself.
_CHARS = 1_500_000
_ROWS = 500


class Vocabulary:
    """Token ranks, with the hashed table of pairs that merge into a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        size = max(ranks.values()) + 1
        self.pad = np.uint32(size)
        self.tokens = [b""] * size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.uint32)
        keys, values = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    values.append(rank)
        #: Tokens that form a pair of lower rank than their own; their places can't be merged all at once.
        self.sinking = {side for key, rank in zip(keys, values, strict=True) for side in (key >> 32, key & 0xFFFFFFFF) if rank < side}
        self._fill(np.array(keys, np.uint64), np.array(values, np.uint32))

    def _fill(self, keys: np.ndarray, values: np.ndarray) -> None:
        bits = max(4, int(len(keys) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.slots = np.full(1 << bits, np.uint64(0xFFFFFFFFFFFFFFFF))
        self.merged = np.full(1 << bits, NONE)
        self.probes = 0
        left = np.arange(len(keys))
        while len(left):
            at = self._slot(keys[left], self.probes)
            free = np.flatnonzero(self.merged[at] == NONE)
            _, first = np.unique(at[free], return_index=True)
            taken = free[first]
            self.slots[at[taken]] = keys[left[taken]]
            self.merged[at[taken]] = values[left[taken]]
            left = np.delete(left, taken)
            self.probes += 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return (((keys * _MIX) >> self.shift).astype(np.int64) + probe) & self.mask

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into; NONE where there is none."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right
        at = self._slot(keys, 0)
        out = np.where(self.slots[at] == keys, self.merged[at], NONE)
        open_ = np.flatnonzero((out == NONE) & (self.merged[at] != NONE))
        flat, keys = out.reshape(-1), keys.reshape(-1)
        for probe in range(1, self.probes):
            if not len(open_):
                break
            at = self._slot(keys[open_], probe)
            hit = self.slots[at] == keys[open_]
            flat[open_[hit]] = self.merged[at[hit]]
            open_ = open_[~hit & (self.merged[at] != NONE)]
        return flat.reshape(out.shape)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, with each piece's start and length in it."""
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
        lengths = np.ones(len(pieces), np.int64)
        starts = np.zeros(len(pieces), np.int64)
        known = np.flatnonzero(whole >= 0)
        starts[known] = np.arange(len(known))
        out, filled = [whole[known].astype(np.uint32)], len(known)
        rest = np.flatnonzero(whole < 0)
        sizes = np.fromiter((len(pieces[i]) for i in rest), np.int64, len(rest))
        order = np.argsort(sizes, kind="stable")
        rest, sizes, at = rest[order], sizes[order], 0
        while at < len(rest):
            if sizes[at] >= _LONG:
                ids = self._merge_long(self.bytes[np.frombuffer(pieces[rest[at]], np.uint8)])
                out.append(ids)
                lengths[rest[at]], starts[rest[at]] = len(ids), filled
                filled, at = filled + len(ids), at + 1
                continue
            width = min(int(sizes[at]) * 5 // 4 + 1, _LONG - 1)
            stop = min(int(np.searchsorted(sizes, width, side="right")), at + max(1, _CELLS // width))
            rows, own = rest[at:stop], sizes[at:stop]
            inside = np.arange(int(own[-1])) < own[:, None]
            ids = np.full(inside.shape, self.pad)
            ids[inside] = self.bytes[np.frombuffer(b"".join([pieces[i] for i in rows]), np.uint8)]
            ids, own = self._merge(ids, own)
            out.append(ids)
            lengths[rows] = own
            starts[rows] = filled + np.cumsum(own) - own
            filled, at = filled + len(ids), stop
        return np.concatenate(out), starts, lengths

    def _merge(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        final, sizes, rows = ids.copy(), sizes.copy(), np.arange(len(ids))
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(rows) and ranks.shape[1]:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            more = best != NONE
            if not more.all():
                final[rows[~more], : ids.shape[1]] = ids[~more]
                rows, ids, ranks, at, best = rows[more], ids[more], ranks[more], at[more], best[more]
                if not len(rows):
                    break
            line, width = np.arange(len(rows)), ids.shape[1]
            ids[line, at] = best
            ids = ids[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            sizes[rows] -= 1
            for near in (at - 1, at):
                ok = np.flatnonzero((near >= 0) & (near < width - 2))
                pos = near[ok]
                ranks[ok, pos] = self.pair_ranks(ids[ok, pos], ids[ok, pos + 1])
        if len(rows):
            final[rows, : ids.shape[1]] = ids
        return final[np.arange(final.shape[1]) < sizes[:, None]], sizes

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Ids of one long piece. Tokens are chained, so that a merge costs the same however long the piece is."""
        end = len(ids)
        ids = np.append(ids, self.pad)  # stands before the first token and after the last
        before, after = np.arange(-1, end), np.arange(1, end + 2)
        ranks = np.full(end + 1, NONE)
        queue: list[int] = []
        places: dict[int, list[np.ndarray]] = {}

        def look(at: np.ndarray) -> None:
            at = at[(at >= 0) & (after[at] < end)]
            ranks[at] = self.pair_ranks(ids[at], ids[after[at]])
            at = at[ranks[at] != NONE]
            at = at[np.argsort(ranks[at], kind="stable")]
            found = ranks[at]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(at)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a < b:
                    rank = int(found[a])
                    if rank not in places:
                        heapq.heappush(queue, rank)
                    places.setdefault(rank, []).append(at[a:b])

        look(np.arange(end))
        while queue:
            rank = heapq.heappop(queue)
            at = np.unique(np.concatenate(places.pop(rank)))
            at = at[ranks[at] == rank]
            if not len(at):
                continue
            every = at
            # Of pairs that overlap, every second one from the left is merged.
            new = np.concatenate([[True], at[1:] != after[at[:-1]]])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(new, place, 0))) % 2 == 0]
            gone = after[at]
            if rank in self.sinking:  # merge up to the first place where a lower pair comes up
                token = np.full(len(at), rank, np.uint32)
                left = np.where(np.concatenate([[False], before[at[1:]] == gone[:-1]]), token, ids[before[at]])
                lower = np.minimum(self.pair_ranks(left, token), self.pair_ranks(token, ids[after[gone]])) < rank
                if lower.any():
                    stop = int(lower.argmax()) + 1
                    heapq.heappush(queue, rank)
                    places[rank] = [every[every > at[stop - 1]]]
                    at, gone = at[:stop], gone[:stop]
            ids[at], ranks[at], ranks[gone] = rank, NONE, NONE
            after[at] = after[gone]
            before[after[at]] = at
            ids[gone] = self.pad
            ranks[end] = NONE
            look(np.unique(np.concatenate([before[at], at])))
        return ids[ids != self.pad]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array and the number of ids of each text."""
        split = regex.compile(SPLIT_PATTERN).findall
        found = [split(text) for text in texts]
        index = {piece: i for i, piece in enumerate(dict.fromkeys(chain.from_iterable(found)))}
        flat, starts, lengths = self.encode_pieces([piece.encode() for piece in index])
        which = np.fromiter(map(index.__getitem__, chain.from_iterable(found)), np.int64)
        own = lengths[which]
        ends = np.concatenate([[0], np.cumsum(own)])
        cuts = np.concatenate([[0], np.cumsum([len(pieces) for pieces in found], dtype=np.int64)])
        return flat[ragged(starts[which], own)], np.diff(ends[cuts])


def load_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})


def default_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_column(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """``array<int>`` of the token ids of a text column."""
    shared = spark.sparkContext.broadcast(vocabulary)  # bounded by the vocabulary file

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in chain.from_iterable(slices(texts, _CHARS) for texts in batches):
            ids, counts = shared.value.encode([t or "" for t in part.to_pylist()])
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))

    return encode.asNondeterministic()(text)


def decode_column(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """``binary`` with the bytes that an ``array<int>`` of token ids stands for."""
    shared = spark.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = shared.value.__getitem__
        for lists in batches:
            for at in range(0, len(lists), _ROWS):
                part = lists.slice(at, _ROWS)
                yield pa.array([b"".join(map(token, row.values.to_numpy().tolist())) if row.is_valid else b"" for row in part], pa.binary())

    return decode.asNondeterministic()(ids)
