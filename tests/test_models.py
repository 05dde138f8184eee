"""Graph, approximate, sampling, similarity and model jobs against brute force."""

from __future__ import annotations

import math
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewmart.functions.columns import WHITESPACE_RUN
from reviewmart.jobs import approx as approx_jobs
from reviewmart.operators import approx, graph, learn, similarity

WS = re.compile("[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0  -     　]+")


def _edges(folder):
    return duckdb.execute(
        f"SELECT DISTINCT user_id, parent_asin FROM '{folder}/review_feed.parquet' "
        "WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL"
    ).fetchall()


def test_components_of_a_long_chain(spark):
    chain = [(f"u{i}", f"p{i + j:04d}") for i in range(500) for j in (0, 1)] + [(None, "alone"), ("u0", None)]
    lines = spark.createDataFrame(chain, "user_id string, parent_asin string")
    got = {r.parent_asin: (r.component, r.component_products, r.component_users)
           for r in graph.reviewer_product_components(lines).collect()}
    assert got == {f"p{i:04d}": ("p0000", 501, 500) for i in range(501)} | {"alone": ("alone", 1, 0)}


def test_co_review_rank_matches_power_iteration(spark):
    # Made-up reviewers and products, with one very active reviewer.
    rng = random.Random(3)
    edges = {(f"u{u}", f"p{rng.randrange(25)}") for u in range(60) for _ in range(rng.randrange(1, 5))}
    edges |= {("heavy", f"p{i}") for i in range(20)}
    edges = sorted(edges)
    df = spark.createDataFrame(edges, "user_id string, parent_asin string")
    got = {r.parent_asin: r.rank for r in graph.co_review_rank(df).collect()}
    prods = sorted({p for _, p in edges})
    by_user = {}
    for u, p in edges:
        by_user.setdefault(u, set()).add(p)
    idx = {p: i for i, p in enumerate(prods)}
    w = np.zeros((len(prods), len(prods)))
    for ps in by_user.values():
        for a in ps:
            for b in ps:
                if a != b:
                    w[idx[a], idx[b]] += 1
    keep = [i for i in range(len(prods)) if w[i].sum() > 0]
    w = w[np.ix_(keep, keep)]
    n = len(keep)
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * r @ p
    want = {prods[keep[i]]: r[i] for i in range(n)}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-8) for k in want)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_near_duplicates_find_true_pairs(spark):
    # Made-up review texts: templates with small edits, plus unrelated texts.
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    texts = []
    for t in range(12):
        base = [rng.choice(vocab) for _ in range(40)]
        for v in range(4):
            words = list(base)
            words[rng.randrange(40)] = rng.choice(vocab)
            texts.append(" ".join(words))
    texts += [" ".join(rng.choice(vocab) for _ in range(30)) for _ in range(50)]
    texts += ["too short text", None, "Same Words Here In Caps", "same words here in caps"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")

    def sh(t):
        w = [x for x in WS.split(t.lower()) if x]
        return len(w), {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}

    distinct = sorted({t for t in texts if t is not None})
    sets = {t: sh(t)[1] for t in distinct if sh(t)[0] >= 5}
    true = {}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                true[(a, b)] = j
    got = {(r.text_a, r.text_b): r.similarity for r in similarity.near_duplicates(df).collect()}
    assert all(k in true and math.isclose(v, true[k]) for k, v in got.items())
    assert len(got) >= 0.9 * len(true) and len(true) > 10


def test_approx_distinct_reviewers(spark, sf001):
    exact = dict(duckdb.execute(
        f"SELECT parent_asin, count(DISTINCT user_id) FROM (SELECT DISTINCT * EXCLUDE (images, category, received_at) "
        f"FROM '{sf001}/review_feed.parquet') WHERE parent_asin IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.parent_asin: r.reviewers for r in approx_jobs.approx_distinct_reviewers_per_product_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert (got[k] == v) if v < 100 else abs(got[k] - v) <= 0.05 * v


def test_approx_distinct_on_a_large_group(spark):
    # Made-up reviewers: one product with many, two tiny ones.
    rows = [("big", f"u{i}") for i in range(30000)] + [("small", "a"), ("small", "a"), ("small", None), ("none", None)]
    df = spark.createDataFrame(rows, "parent_asin string, user_id string")
    got = {r.parent_asin: r.reviewers for r in approx.distinct_reviewers(df).collect()}
    assert got["small"] == 1 and got["none"] == 0 and abs(got["big"] - 30000) <= 1500


def test_quantile_ranks(spark):
    # Made-up vote counts for two departments and a missing one.
    rng = random.Random(5)
    values = [("a", rng.randrange(0, 1000)) for _ in range(5000)] + [("b", 7)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(values, "main_category string, helpful_vote long")
    got = {r.main_category: r for r in approx.approx_quantiles(df, "main_category", "helpful_vote").collect()}
    for cat in ("a", "b", None):
        vs = sorted(v for c, v in values if c == cat)
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[cat][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n
        assert got[cat].n == n


def test_top_words_thresholds(spark, sf001):
    lines = [r[0] for r in duckdb.execute(f"SELECT value FROM '{sf001}/text_lines.parquet'").fetchall()]
    counts = {}
    for line in lines:
        for w in line.split():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    got = {r.word: r.approx_count for r in approx_jobs.approx_top_words_job(spark, sf001).collect()}
    assert all(w in got for w, c in counts.items() if c >= 0.005 * total)
    assert all(counts[w] >= 0.0025 * total and abs(counts[w] - c) <= 0.0005 * total for w, c in got.items())


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = approx_jobs.sample_reviews_by_sentiment_job(spark, sf001, seed=9)
    b = approx_jobs.sample_reviews_by_sentiment_job(spark, sf001, seed=9)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    sizes = dict(duckdb.execute(
        f"SELECT CASE WHEN isnan(rating) THEN 'Neutral' WHEN rating >= 4 THEN 'Positive' WHEN rating <= 2 THEN 'Negative' "
        f"ELSE 'Neutral' END, count(*) FROM (SELECT DISTINCT * EXCLUDE (images, category, received_at) "
        f"FROM '{sf001}/review_feed.parquet') GROUP BY 1"
    ).fetchall())
    kept = {r[0]: r[1] for r in a.groupBy("sentiment").count().collect()}
    for label, n in sizes.items():
        assert abs(kept.get(label, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_co_review_rank_takes_few_steps_along_a_chain(spark):
    # Made-up reviewers who link twelve products in a row, where ranks spread slowly.
    rows = [(f"u{i}", f"p{j}") for i in range(11) for j in (i, i + 1)]
    ranks = {r.parent_asin: r.rank for r in graph.co_review_rank(spark.createDataFrame(rows, "user_id string, parent_asin string"), max_iterations=20).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-11)
    for i in range(12):
        flow = sum(ranks[f"p{j}"] / (1 if j in (0, 11) else 2) for j in (i - 1, i + 1) if 0 <= j < 12)
        assert ranks[f"p{i}"] == pytest.approx(0.15 / 12 + 0.85 * flow, abs=1e-11)


def _texts_read(spark, train) -> float:
    """How often ``train`` reads each text of 60 made-up reviews."""
    reads = spark.sparkContext.accumulator(0)

    def review(i):
        reads.add(1)
        text = f"{'good fine' if i % 3 else 'bad poor'} thing number {i % 7}"
        return str(i), "a", 5.0 if i % 3 else 1.0, None, 1_600_000_000_000 if i % 2 else 1_710_000_000_000, text

    rows = spark.createDataFrame(spark.sparkContext.parallelize(range(60), 2).map(review), "user_id string, asin string, rating double, title string, timestamp long, text string")
    assert train(rows).count() > 0
    return reads.value / 60


def test_topic_clusters_split_each_text_once(spark):
    assert _texts_read(spark, learn.topic_clusters) <= 2  # storing rows computes them twice


def test_sentiment_classifier_splits_each_text_once(spark):
    assert _texts_read(spark, learn.sentiment_classifier) <= 2  # storing rows computes them twice


def test_words_are_split_at_white_space_without_rewriting_texts(spark):
    codes = spark.range(1, 0x3002).select(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')").alias("c"))
    assert codes.where(F.col("c").rlike(f"^{learn.WORD_GAP}$") != F.col("c").rlike(f"^{WHITESPACE_RUN}$")).count() == 0
    rows = spark.createDataFrame([(1.0, " \t\u3000\x1c"), (1.0, ""), (1.0, None), (5.0, "\n ok"), (3.0, "ok")], "rating double, text string")
    examples = learn.sentiment_examples(rows.selectExpr("*", "'u' AS user_id", "'a' AS asin", "0L AS timestamp", "'t' AS title"))
    assert [(r.label, r.doc) for r in examples.collect()] == [(True, "t \n ok")]
    assert "regexp_replace" not in examples._jdf.queryExecution().toString()


def test_near_duplicates_do_not_sort_the_words_of_all_texts(spark):
    rows = [("one two three four five six seven eight",), ("One two three four five six seven eight",)]
    found = similarity.near_duplicates(spark.createDataFrame(rows, "text string"))
    assert [tuple(r) for r in found.collect()] == [(rows[1][0], rows[0][0], 1.0)]
    assert "Window" not in found._jdf.queryExecution().toString()
