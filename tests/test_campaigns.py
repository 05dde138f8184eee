"""Campaigns of copied reviews against a comparison of all pairs of texts."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from reviewmart.operators import campaigns
from reviewmart.schemas import REVIEW_SCHEMA


def _key(row):
    """Values of a row that compare equal where a distinct takes them for equal."""
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _campaigns(rows):
    """All pairs of texts that share a shingle, joined by union-find."""
    rows = [r for r in {_key(r): r for r in rows}.values() if r[2] is not None and len(r[2].split()) >= 5]
    sets, holders = {}, defaultdict(list)
    for text in {r[2] for r in rows}:
        words = text.lower().split()
        sets[text] = {tuple(words[i : i + 3]) for i in range(len(words) - 2)}
        for shingle in sets[text]:
            holders[shingle].append(text)
    parent = {text: text for text in sets}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for texts in holders.values():
        for i, a in enumerate(texts):
            for b in texts[:i]:
                if find(a) != find(b) and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
                    parent[find(a)] = find(b)
    groups = defaultdict(list)
    for r in rows:
        groups[find(r[2])].append(r)
    epoch, out = dt.datetime(1970, 1, 1), set()
    for own in groups.values():
        users, times = {r[5] for r in own} - {None}, [r[6] for r in own if r[6] is not None]
        ends = [epoch + dt.timedelta(milliseconds=t) for t in (min(times), max(times))] if times else [None, None]
        if len(users) >= 2:
            texts = {r[2] for r in own}
            out.add((min(texts, key=str.encode), len(texts), len(own), len(users), len({r[4] for r in own} - {None}), *ends))
    return out


def test_variants_of_one_popular_text_and_chains(spark, monkeypatch):
    # Made-up texts: most rows copy one text or change a word of it; a second text shares half of its words,
    # a third drifts step by step, so that its first and last forms are linked only through those between.
    monkeypatch.setattr(campaigns, "_FREQUENT", 4)
    draw = random.Random(3)
    popular, other = [f"w{i}" for i in range(30)], [f"w{i}" if i % 2 or i < 12 else f"v{i}" for i in range(30)]
    texts = [" ".join(popular)] * 150
    for base, count in ((popular, 150), (other, 40)):
        for _ in range(count):
            words = base.copy()
            for _ in range(draw.randint(1, 2)):
                words[draw.randrange(30)] = f"x{draw.randint(0, 40)}"
            texts.append(" ".join(words))
    drift = [f"d{i}" for i in range(40)]
    for i in range(0, 40, 2):
        drift[i] = f"e{i}"
        texts.append(" ".join(drift))
    texts += [None, "", "four words are few", "Five words are quite enough", "five words are quite ENOUGH", "a a a a a a a", "a a a a a"]
    rows = [(4.0, "t", t, "A", f"P{i % 7}", f"u{i % 50}" if i % 9 else None, i * 1000 if i % 11 else None, True, 1) for i, t in enumerate(texts)]
    reviews = spark.createDataFrame(rows + rows[:50], REVIEW_SCHEMA)
    want = _campaigns(rows)
    got = [tuple(r) for r in campaigns.copied_review_campaigns(reviews).collect()]
    assert len(got) == len(want) > 4 and set(got) == want
    assert campaigns.copied_review_campaigns(reviews.where("false")).count() == 0


def test_texts_of_the_same_few_phrases_are_not_compared(spark):
    # Made-up texts that draw from the same 1,500 shingles; only the last two are alike.
    draw = random.Random(5)
    texts = [draw.sample(range(1500), 38) for _ in range(600)]
    texts.append(texts[-1][1:] + [-1])
    rows = [(i, 1, t) for i, t in enumerate(texts)]
    shared = campaigns.with_shared_runs(spark.createDataFrame(rows, "text_id long, copies long, shingles array<long>"), 0.8)
    assert {599, 600} <= {r.text_id for r in shared.collect()}
    assert shared.count() < 60
