"""Secrets in texts: fixed rules, and a small character network for the rest.

Three rules find secrets for certain: a value assigned to a telling name, an
access key with its known prefix, a long run of hex digits. Other strings
that could be credentials are scored by a convolutional network over their
characters and those around them; what passes its threshold is reported as
``other``. The network is trained on labelled findings, its scores are
calibrated, and the threshold is the highest one that keeps the wanted recall
on findings held back from training.

Null and empty texts hold no secrets. Offsets count code points, end exclusive.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.text import slices

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that may be credentials of another form: long, with letters and digits.
OTHER = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "other")

#: Documents that findings for training are taken from at most, chosen by a hash of doc_id.
SAMPLE_ROWS = 20_000
BEFORE, INSIDE, AFTER = 24, 256, 12
_ALPHABET = string.ascii_letters + string.digits
_CODES = 97  # printable ASCII, and one code for all else


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the three rules find, by start, then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _LONG_HEX.finditer(text)]
    return sorted(found)


def other_candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Spans with letters and digits that may be credentials and touch no rule's finding."""
    out = []
    for m in OTHER.finditer(text):
        s = m[0]
        if any(c.isdigit() for c in s) and not s.isdigit() and not any(a < m.end() and m.start() < b for a, _, b in taken):
            out.append((m.start(), m.end()))
    return out


def encode(text: str, start: int, end: int) -> np.ndarray:
    """Character codes of a span and its surroundings, the span's own in a second range."""
    around = text[max(0, start - BEFORE) : end + AFTER].encode("utf-32-le")
    codes = np.frombuffer(around, np.uint32).astype(np.int64) - 32
    codes = np.where((codes >= 0) & (codes < _CODES - 1), codes, _CODES - 1) + 1
    own = min(start, BEFORE)
    codes[own : own + end - start] += _CODES
    return codes


@dataclass(frozen=True)
class CharNet:
    """One convolution over character codes, the maximum of each filter, a logistic layer."""

    table: np.ndarray  # (width, codes, filters); a one-hot convolution is a sum of look-ups
    bias: np.ndarray
    out: np.ndarray
    offset: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = len(self.table)
        steps = rows.shape[1] - width + 1
        maps = sum(self.table[k][rows[:, k : k + steps]] for k in range(width)) + self.bias
        at = maps.argmax(axis=1)
        return np.maximum(np.take_along_axis(maps, at[:, None], 1)[:, 0], 0), at

    def logits(self, codes: list[np.ndarray]) -> np.ndarray:
        """Raw score of each candidate; a long one is pooled over all its parts."""
        result = np.empty(len(codes))
        for i in range(0, len(codes), 256):
            some = codes[i : i + 256]
            parts = [(j, c[a : a + INSIDE + 8]) for j, c in enumerate(some) for a in range(0, max(1, len(c) - 8), INSIDE)]
            pooled, _ = self._pooled(pad([c for _, c in parts]))
            most = np.zeros((len(some), pooled.shape[1]))
            np.maximum.at(most, [j for j, _ in parts], pooled)
            result[i : i + 256] = most @ self.out + self.offset
        return result

    def probability(self, codes: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(codes) + self.shift, -30, 30)))


def pad(codes: list[np.ndarray]) -> np.ndarray:
    rows = np.zeros((len(codes), max(16, *map(len, codes))), np.int64)
    for row, c in zip(rows, codes, strict=True):
        row[: len(c)] = c
    return rows


def train(
    codes: list[np.ndarray], labels: np.ndarray, recall: float = 0.98, filters: int = 16, width: int = 5, epochs: int = 12, seed: int = 7
) -> CharNet | None:
    """Fit a network on labelled findings; None unless both labels occur ten times.

    Every fifth finding is held back: on those the scores are calibrated and
    the highest threshold is taken that still finds ``recall`` of the secrets.
    """
    if min(labels.sum(), len(labels) - labels.sum()) < 10:
        return None
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(codes))
    held, own = order[::5], np.delete(order, np.s_[::5])
    table = draw.normal(0, 0.1, (width, 2 * _CODES + 1, filters))
    bias, out, offset = np.zeros(filters), draw.normal(0, 0.3, filters), 0.0
    weight = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for epoch in range(epochs):
        rate = 0.3 / (1 + epoch)
        for some in np.array_split(draw.permutation(own), max(1, len(own) // 32)):
            rows = pad([codes[i][: INSIDE + BEFORE] for i in some])
            net = CharNet(table, bias, out, offset)
            pooled, at = net._pooled(rows)
            p = 1 / (1 + np.exp(-np.clip(pooled @ out + offset, -30, 30)))
            error = (p - labels[some]) * weight[some] / len(some)
            back = error[:, None] * out * (pooled > 0)
            out = out - rate * (pooled.T @ error)
            offset -= rate * error.sum()
            bias = bias - rate * back.sum(0)
            for k in range(width):
                np.add.at(table[k], (np.take_along_axis(rows, at + k, 1), np.arange(filters)), -rate * back)
    net = CharNet(table, bias, out, offset)
    scores, truth = net.logits([codes[i] for i in held]), labels[held]
    if truth.min() == truth.max():
        return None
    low, high = scores[truth == 0], scores[truth == 1]
    spread = np.sqrt((low.var() + high.var()) / 2) + 0.5  # two normal curves of one width give a logistic
    scale = (high.mean() - low.mean()) / spread**2
    shift = -scale * (high.mean() + low.mean()) / 2 + np.log(len(high) / len(low))
    net = CharNet(table, bias, out, offset, float(scale), float(shift))
    threshold = float(np.quantile(net.probability([codes[i] for i in held[truth == 1]]), 1 - recall, method="lower"))
    return CharNet(table, bias, out, offset, float(scale), float(shift), threshold)


def examples(text: str) -> list[tuple[np.ndarray, int]]:
    """Character codes of findings to train on, and 1 for a secret.

    A secret is the value that a rule found: as it stands, and once more by
    itself with its characters drawn anew from all letters and digits, so that
    neither the telling name nor the alphabet of the rules decides. Long words and numbers
    are the others, also joined to each other as in names of files and pages.
    Strings that mix letters and digits but match no rule may be secrets of
    another form, so they are no examples of either kind.
    """
    taken = rule_spans(text)
    named = {(m.start(), m.end()): m.start(2) for m in ASSIGN.finditer(text)}
    out = []
    for a, _, b in taken:
        value = text[named.get((a, b), a) : b]
        if len(value) >= 16 and any(c.isdigit() for c in value):
            draw = np.random.default_rng(zlib.crc32(value.encode()))
            other = "".join(_ALPHABET[i] for i in draw.integers(0, len(_ALPHABET), len(value)).tolist())
            out += [(encode(text, b - len(value), b), 1), (encode(other, 0, len(other)), 1)]
    plain = [m for m in OTHER.finditer(text) if not _mixed(m[0]) and not any(a < m.end() and m.start() < b for a, _, b in taken)]
    for i, m in enumerate(plain):
        number, word = str(zlib.crc32(m[0].encode()))[: 2 + m.end() % 8], m[0][: 4 + m.start() % 12]
        joined = ("-", "_", "/", "")[i % 4].join([word, number, m[0][-8:]] if m.start() % 2 else [word.title(), m[0][-8:].title(), number])
        out += [(encode(text, m.start(), m.end()), 0), (encode(joined, 0, len(joined)), 0)]
    return out


def _mixed(found: str) -> bool:
    return any(c.isdigit() for c in found) and any(c.isalpha() for c in found)


def labelled_findings(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Examples from at most about ``sample_rows`` documents: character codes of the first ``INSIDE`` characters, and label."""
    share = min(1.0, sample_rows / max(1, documents.count()))
    chosen = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(share * 1_000_003) + 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for text in batch[0].to_pylist() for e in examples(text or "")]
            codes, labels = [c[: INSIDE + BEFORE] for c, _ in found], [label for _, label in found]
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.list_(pa.int16())), pa.array(labels, pa.int32())], ["codes", "label"])

    return chosen.select("text").mapInArrow(find, "codes array<short>, label int")


def fit(documents: DataFrame, sample_rows: int = SAMPLE_ROWS, findings: int = 8_000) -> CharNet | None:
    """Train on at most ``findings`` labelled findings of each label."""
    found = labelled_findings(documents, sample_rows)
    rows = [r for label in (0, 1) for r in found.where(F.col("label") == label).orderBy(F.xxhash64("codes")).limit(findings).collect()]
    return train([np.array(r[0], np.int64) for r in rows], np.array([r[1] for r in rows], float))


def spans_column(text: Column, model: CharNet | None) -> Column:
    """``array<struct<kind, start, end>>`` of all secrets, by start, then kind."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            held = [t or "" for t in part.to_pylist()]
            found = [rule_spans(t) for t in held]
            if model is not None:
                open_ = [(i, a, b) for i, t in enumerate(held) for a, b in other_candidates(t, found[i])]
                chance = model.probability([encode(held[i], a, b) for i, a, b in open_])
                for (i, a, b), p in zip(open_, chance, strict=True):
                    if p >= model.threshold:
                        found[i].append((a, 3, b))
            out += [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)] for spans in found]
        return pa.array(out, kind)

    return scan.asNondeterministic()(text)
