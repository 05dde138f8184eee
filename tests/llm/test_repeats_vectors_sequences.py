"""Periodic runs, whitening and packing against brute force, on small rows with odd cases.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewmart.llm import packing, runs, whitening
from reviewmart.session import ship_package

TEXTS = "doc_id long, text string, ids int, part int, runs string, length long"


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def _periodic(words):
    """Every (start, length, period) by trying all periods at all places."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            smaller = any(all(words[i] == words[i + d] for i in range(at, at + length - d)) for d in range(1, q))
            if length >= max(24, 3 * q) and end > at and not smaller:
                found.append((at, length, q))
            at = end + 1
    return sorted(found)


def _collapsed(words, found):
    gone = {i for at, length, q in found for i in range(at + q, at + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_lyndon_lengths_match_their_definition():
    draw = random.Random(2)
    for _ in range(200):
        codes = [0, *(draw.randint(0 if draw.random() < 0.2 else 1, 3) for _ in range(draw.randint(0, 12))), 0]
        want = []
        for i, c in enumerate(codes):
            end = codes.index(0, i)
            words = [codes[i:b] for b in range(i + 1, end + 1)] if c else []
            want.append(max((len(w) for w in words if all(w < w[k:] for k in range(1, len(w)))), default=0))
        assert runs.lyndon_lengths(np.array(codes)).tolist() == want


def test_runs_match_brute_force(spark):
    draw = random.Random(4)
    texts = [None, "", " \t\n ", "one", "go " * 24, "go " * 23, "x" * 5000, "a b c d e f g h " * 3, "a b c d e f g h i " * 2 + "a b c d e f", "É z 🎉 " * 3000]
    for _ in range(60):
        words = []
        while len(words) < 120:
            unit = [draw.choice("abc") for _ in range(draw.randint(1, 16))]
            words += (unit * 9)[: draw.randint(1, 60)]
        texts.append(" ".join(words))
    documents = spark.createDataFrame([(i % 50, t, 1, 2, "r", 3) for i, t in enumerate(texts)], TEXTS).repartition(3)
    assert documents.where("false").select(runs.runs_column(F.col("text"))).count() == 0
    for row in documents.select("text", runs.runs_column(F.col("text")).alias("found")).collect():
        words = (row.text or "").split()
        want = _periodic(words) if len(words) < 1000 else [(0, 9000, 3)]
        assert [tuple(r) for r in row.found.runs] == want
        assert row.found.collapsed == _collapsed(words, want)


def test_whitening_matches_a_dense_solution(spark):
    draw = np.random.default_rng(6)
    mixed = (draw.standard_normal((300, 6)) @ draw.standard_normal((6, 6))).astype("float32").tolist()
    odd = [None, [], [float("nan")] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("inf")] * 6]
    rows = [*mixed, *mixed[:100], *[mixed[0]] * 200, *odd]
    vectors = spark.createDataFrame([(i, v, 0.5) for i, v in enumerate(rows)], "vec_id long, v array<float>, whitened double").repartition(4)
    model = whitening.fit(vectors, "v", 4)
    x = np.unique(np.floor(256 * np.array([*mixed, [0.0] * 6], "float64")), axis=0)
    assert model.count == len(x) and model.identity_error < 1e-9
    assert model.sums == tuple(x.sum(axis=0).astype(int).tolist())
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    got = {r.vec_id: r for r in whitening.whiten(vectors, "v", model).collect()}
    assert sorted(got) == [i for i, v in enumerate(rows) if v is not None and not any(c is None or not np.isfinite(c) for c in v)]
    for i in (0, 5, 299, 350):
        own = np.floor(256 * np.array(rows[i], "float64"))
        want = (own - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(got[i].whitened), np.abs(want), atol=1e-9)
        assert got[i].deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(own, x.sum(axis=0)))


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]] * 3, [[1e300, 0.0], [-1e300, 1.0], [0.5, 0.5]]])
def test_whitening_of_vectors_without_variance_or_bound(spark, rows):
    vectors = spark.createDataFrame([(v,) for v in rows], "v array<double>")
    model = whitening.fit(vectors, "v")
    found = whitening.whiten(vectors, "v", model).collect()
    assert len(found) == len([v for v in rows if v is not None])
    assert all(len(r.whitened) == len(model.explained) for r in found)


def test_packing_round_trip(spark):
    draw = random.Random(8)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "<|endoftext|> is ordinary text", "word " * 3000, "ü" * 700, " " * 600_000 + "x", *(" ".join(draw.choices("river stone light house".split(), k=draw.randint(1, 90))) for _ in range(400))]
    texts += [texts[9]] * 150
    documents = spark.createDataFrame([(i % 540, t, 1, 2, "r", 3) for i, t in enumerate(texts)], TEXTS).repartition(5)
    packed = packing.pack(documents, path, end_token=2, size=64)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want = sorted((i % 540, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in enumerate(texts))
    pieces = packed.collect()
    assert {p.length for p in pieces if p.piece} == {64} and all(p.length == len(p.ids) for p in pieces)
    unique = {i: ids for i, ids in want if i >= len(texts) - 540}
    for i, ids in unique.items():
        own = sorted((p.piece, p.start, p.ids) for p in pieces if p.doc_id == i)
        assert sum((p[2] for p in own), []) == ids
        assert [p[1] for p in own] == [sum(len(q[2]) for q in own[:k]) for k in range(len(own))]
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    tokens = sum(len(ids) for _, ids in want)
    assert tokens / 64 <= len(by_sequence) <= 1.02 * tokens / 64 + 1
    joined = packing.sequences(packed).collect()
    assert sum(len(r.ids) for r in joined) == tokens and len(joined) == len(by_sequence)
    assert packing.pack(documents.where("false"), path, 2, 64).count() == 0


def test_plans_hold_every_piece_once():
    draw = np.random.default_rng(1)
    for lengths in ([], [1024], [700] * 9, [300] * 10, draw.integers(1, 1025, 3000), draw.integers(1, 200, 2000), [1] * 5000):
        counts = np.bincount(np.array(lengths, int), minlength=1025)
        plan = packing.plan_sequences(counts)
        length = np.repeat(np.arange(1025), counts)
        number = np.concatenate([np.arange(n) for n in counts])
        sequence, offset = plan.places(length, number) if len(length) else (length, length)
        cells = np.zeros((plan.sequences, 1024), int)
        for s, o, n in zip(sequence, offset, length):
            cells[s, o : o + n] += 1
        used = cells.sum(axis=1)
        assert cells.max(initial=0) <= 1 and all(cells[s, :u].all() for s, u in enumerate(used)) and (used > 0).all()
        assert plan.sequences <= sum(n for n, _ in packing.best_fit(counts))
