"""Corpus-wide look-ups by packed blocks.

Some operators ask a question about every word position of a corpus. A row
for each would be costly, so documents are dealt into blocks; a task packs
the distinct keys of its block into one sorted array for each bucket of the
key space, a bucket's task answers all blocks at once, and the answers meet
the documents of their block again. A key that a third of the corpus holds is
one entry for each block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text in a block, and so about the keys of a bucket times the length of a word.
BLOCK_CHARS = 8_000_000


def deal(documents: DataFrame, chars: int = BLOCK_CHARS, more: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """Documents (doc_id, text and the columns ``more``) with the number of their block, and the number of blocks."""
    total = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    count = int(total // chars) + 1
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(count)).cast("int")
    return documents.select("doc_id", "text", *more, block.alias("block")).repartition(count, "block"), count


def pack(values: np.ndarray) -> bytes:
    """Bytes of an array, most significant ones of all values together, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def bucket_cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's run begins in an array of sorted 64-bit keys, and the end."""
    first = [(b << 64) // buckets + (1 if (b << 64) % buckets else 0) for b in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(first, np.uint64)), [len(keys)]]).astype(np.int64)
