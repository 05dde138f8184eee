"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Characters of text handled at once inside a task; bounds its memory.
CHUNK_CHARS = 4_000_000


def slices(texts: pa.Array, limit: int = CHUNK_CHARS) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``limit`` bytes, one text at least."""
    if not len(texts):
        return
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield texts.slice(start, stop - start)
        start, done = stop, int(sizes[stop - 1])


def raw(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


_LETTERS = bytes(32 if b < 128 and not chr(b).isalpha() else b for b in range(256))
_LETTERS_DIGITS = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def folded_words(text: str, digits: bool = True) -> list[bytes]:
    """Lower-cased words of a text in UTF-8, cut at ASCII characters that are no letters (or digits)."""
    return text.lower().encode().translate(_LETTERS_DIGITS if digits else _LETTERS).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """XXH64 of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
