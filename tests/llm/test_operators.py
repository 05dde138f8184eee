"""Corpus operators against brute force, on small rows with odd cases.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from reviewmart.llm import bpe, decontaminate, exact, perplexity, repeats, secret_scan, shards, simhash, toxicity, warc
from reviewmart.session import ship_package

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block int, bucket int, key long"


def _sentence(draw, n):
    return " ".join(draw.choice("the of and river stone light house garden winter paper music bridge".split()) + draw.choice(["", "", "s", ".", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    texts = [_sentence(draw, draw.randint(1, 60)) for _ in range(60)]
    passage = _sentence(draw, 30)
    texts += [None, "", "", " \t\n", "one", "x" * 5000, "a b " * 4000, "É z 🎉 \x0b q", texts[0], texts[0], texts[1] + " and", passage, "so " + passage + " it", passage.upper()]
    return [*enumerate(texts), (3, texts[3]), (3, "another text of the same id"), (None, texts[0]), (None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    ship_package(spark)
    return spark.createDataFrame([(i, t, None, "s", 1, 7, 8, 9) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def _words(text):
    return (text or "").encode().split()


def _key(i):
    return math.inf if i is None else i


def test_repeats_match_brute_force(documents, nothing, rows):
    first = {}
    for i, t in sorted(rows, key=lambda r: _key(r[0])):
        w = _words(t)
        for a in range(len(w) - 12):
            first.setdefault(tuple(w[a : a + 13]), _key(i))
    want = []
    for i, t in rows:
        w = _words(t)
        gone = {x for a in range(len(w) - 12) if first[tuple(w[a : a + 13])] < _key(i) for x in range(a, a + 13)}
        want.append((i, len(w), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    got = repeats.remove_repeats(documents).collect()
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.n_words, r.kept)) for r in got)
    assert any(r.repeats for r in got)
    assert repeats.remove_repeats(nothing).count() == 0


def test_exact_duplicates_match_grouping(documents, nothing, rows):
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    want = [(i, max((x for x in groups[t or ""] if x is not None), default=None), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows]
    got = exact.duplicates(*exact.halves(documents)).collect()
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.keep_id, r.group_size, bytes(r.sha).hex())) for r in got)
    assert exact.duplicates(nothing, nothing).count() == 0
    assert exact.duplicates(documents, nothing).count() == exact.duplicates(nothing, documents).count() == len(rows)


def test_missing_ids_of_both_sides_are_grouped(spark, documents):
    """Made-up rows: equal texts with and without an id, in either half."""
    batch = spark.createDataFrame([(None, "same"), (None, "new"), (5, "other")], "doc_id long, text string")
    held = spark.createDataFrame([(7, "same"), (None, "other"), (None, "new"), (None, "old")], "doc_id long, text string")
    sha = {hashlib.sha256(t.encode()).digest(): t for t in ("same", "new", "other", "old")}
    found = {(r.doc_id, sha[bytes(r.sha)], r.keep_id, r.group_size) for r in exact.duplicates(batch, held).collect()}
    assert found == {(None, "same", 7, 2), (7, "same", 7, 2), (None, "new", None, 2), (5, "other", 5, 2), (None, "other", 5, 2), (None, "old", None, 1)}


def test_filter_never_loses_a_key():
    draw = np.random.default_rng(1)
    for n in (0, 1, 2, 50, 20_000):
        keys = np.unique(draw.integers(0, 2**63, n).astype(np.uint64))
        built = exact.build_filter(keys)
        assert exact.may_contain(keys, *built).all()
        assert exact.may_contain(draw.integers(0, 2**63, 20_000).astype(np.uint64), *built).mean() < 0.02
        assert len(built[3]) < 1.6 * n + 400


def test_near_duplicates_match_brute_force(documents, nothing, rows):
    prints = []
    for _, t in rows:
        w = [x.lower() for x in _words(t)]
        h = [xxhash.xxh64_intdigest(b" ".join(w[a : a + 3]), 42) for a in range(max(1, len(w) - 2))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    got = simhash.near_duplicates(documents).collect()
    assert sorted(repr((r.doc_id, r.print % 2**64, r.component_id)) for r in got) == sorted(repr((rows[i][0], prints[i], least[group[i]])) for i in range(len(rows)))
    assert simhash.near_duplicates(nothing).count() == 0


def test_pairs_of_a_large_group_are_complete():
    draw = np.random.default_rng(2)
    flips = np.uint64(1) << draw.integers(0, 40, (3000, 3)).astype(np.uint64)
    prints = np.unique(np.uint64(12345) ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    found = {(a, b) for x, y in simhash.near_pairs(prints, prints) for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    assert found == set(zip(prints[i].tolist(), prints[j].tolist(), strict=True))


def test_token_ids_equal_the_library_and_decode(spark, documents, nothing, rows):
    vocabulary = bpe.load_vocabulary(bpe.default_vocabulary_path())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    ids = documents.select("doc_id", "text", bpe.encode_column(spark, F.col("text"), vocabulary).alias("ids"))
    for r in ids.withColumn("back", bpe.decode_column(spark, F.col("ids"), vocabulary)).collect():
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()
    assert nothing.select(bpe.encode_column(spark, F.col("text"), vocabulary)).count() == 0


@pytest.mark.parametrize("letters", ["ab", "etaoinsrhldcu", "é中ñ🎉a", "a"])
def test_long_words_are_encoded_as_by_the_library(letters, monkeypatch):
    vocabulary = bpe.load_vocabulary(bpe.default_vocabulary_path())
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    draw = random.Random(3)
    word = "".join(draw.choices(letters, k=30_000))
    assert vocabulary.encode([word])[0].tolist() == library.encode_ordinary(word)
    monkeypatch.setattr(bpe, "_LONG", 2)  # every word takes the path of long ones
    words = ["".join(draw.choices(letters, k=draw.randint(2, 40))) for _ in range(200)]
    ids, counts = vocabulary.encode(words)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == library.encode_ordinary_batch(words)


def test_shards_are_minimax_and_whole(documents, nothing, rows):
    got = shards.assign_shards(documents, 5).collect()
    sizes, order = collections.Counter(), collections.Counter()
    for _, t in rows:
        order[hashlib.sha256((t or "").encode()).hexdigest()] += len((t or "").encode()) + 1
    for r in got:
        sizes[r.shard] += r["size"]

    def shards_for(capacity):
        used, left = 1, capacity
        for _, size in sorted(order.items()):
            if size > left:
                used, left = used + 1, capacity
            left -= size
        return used

    best = next(c for c in range(max(order.values()), sum(order.values()) + 1) if shards_for(c) <= 5)
    assert len(got) == len(rows) and max(sizes.values()) == best and set(sizes) <= set(range(5))
    for k in sizes:
        assert sorted(r.slot for r in got if r.shard == k) == list(range(sum(r.shard == k for r in got)))
    assert shards.assign_shards(nothing, 5).count() == 0


def test_shards_stay_even_beside_a_dominant_text(spark):
    draw = random.Random(12)
    texts = [_sentence(draw, 20) for _ in range(600)]
    total = sum(map(len, texts))
    table = spark.createDataFrame([*enumerate(texts), (600, "z" * (total // 2))], "doc_id long, text string")
    sizes = collections.Counter()
    for r in shards.assign_shards(table, 16).collect():
        sizes[r.shard] += r["size"]
    assert len(sizes) == 16
    # The dominant text has a shard of its own; one shard beside it may be cut short.
    _, *others = sorted(sizes.values(), reverse=True)
    assert others[0] <= 1.15 * total / 15 and others[-2] >= 0.8 * total / 15


def test_model_counts_and_gain_on_held_out_texts(documents, nothing, rows):
    scored = perplexity.score_documents(documents, F.col("doc_id") % 4 != 0).collect()
    tokens = [[*(x.lower() for x in _words(t)), b""] for _, t in rows]
    counts = collections.Counter(w for (i, _), ws in zip(rows, tokens, strict=True) if i is not None and i % 4 for w in ws)
    total, types = sum(counts.values()), len(counts)
    want = sorted((str(i), len(ws), sum(w in counts for w in ws), total, round(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in ws), 5)) for (i, _), ws in zip(rows, tokens, strict=True))
    assert want == sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in scored)
    held = [r for r in scored if r.doc_id is not None and r.doc_id % 4 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert perplexity.score_documents(nothing, F.lit(True)).count() == 0


def test_tables_follow_the_exact_posterior(monkeypatch):
    """One restaurant with one dish, a long chain: the mean number of tables from all seatings' weights."""
    monkeypatch.setattr(perplexity, "BURN_IN", 150)
    ways = {(1, 1): 1.0}
    for c in range(2, 9):
        for t in range(1, c + 1):
            ways[c, t] = ways.get((c - 1, t - 1), 0) + (c - 1 - 0.5 * t) * ways.get((c - 1, t), 0)
    weight = [ways[8, t] * math.prod((perplexity.STRENGTH + 0.5 * k) * 0.3 for k in range(t)) for t in range(1, 9)]
    want = sum(t * w for t, w in enumerate(weight, 1)) / sum(weight)
    n = 20_000
    tables, _ = perplexity.sample_tables(np.arange(n), np.full(n, 8), np.full(n, 0.3), 0.5, np.random.default_rng(3))
    assert abs(tables.mean() - want) < 0.03


def test_tables_of_frequent_words_follow_the_exact_posterior(monkeypatch):
    """One restaurant with one dish of 2,000 customers, and the growth of tables with customers."""
    monkeypatch.setattr(perplexity, "BURN_IN", 150)
    c, discount, chance = 2000, 0.5, 0.6
    t = np.arange(c + 1)
    ways = np.where(t == 1, 0.0, -np.inf)
    with np.errstate(divide="ignore"):
        for k in range(2, c + 1):
            ways = np.logaddexp(np.concatenate([[-np.inf], ways[:-1]]), np.log(np.maximum(k - 1 - discount * t, 0)) + ways)
    ways[1:] += np.cumsum(np.log((perplexity.STRENGTH + discount * t[:-1]) * chance))
    weight = np.exp(ways - ways.max())
    want, n = (weight * t).sum() / weight.sum(), 4000
    tables, _ = perplexity.sample_tables(np.arange(n), np.full(n, c), np.full(n, chance), discount, np.random.default_rng(3))
    assert abs(tables.mean() / want - 1) < 0.05
    # With very many customers, all tables but one are Poisson distributed around (parent's weight) / discount.
    counts, parent = np.array([100_000] + [1] * 20_000), np.array([0.02] + [1e-9] * 20_000)
    tables, total = perplexity.sample_tables(np.zeros(20_001, int), counts, parent, 0.7, np.random.default_rng(3))
    assert abs(tables[0] / (1 + (perplexity.STRENGTH + 0.7 * total[0]) * 0.02 / 0.7) - 1) < 0.08


def test_busy_contexts_keep_their_probabilities(spark, documents):
    """Gathered in parts or at once, a context's probabilities are the same and sum to 1."""
    draw = random.Random(2)
    followers = [f"w{int(draw.paretovariate(0.8))}" for _ in range(6000)]
    table = spark.createDataFrame([(i, "hub " + " hub ".join(followers[i : i + 20])) for i in range(0, 6000, 20)], "doc_id long, text string")
    whole, parts = ({r.doc_id: r.score for r in perplexity.score_documents(table, F.lit(True), n).collect()} for n in (10**9, 400))
    assert all(abs(whole[i] - parts[i]) < 0.05 * abs(whole[i]) for i in whole)  # seats are drawn anew

    def chances(wholes):
        words = np.arange(60, dtype=np.uint64)
        part = words % np.uint64(3) if wholes else np.uint64(0)
        keys = np.sort((np.uint64(5) + part << np.uint64(32)) | words)
        counts = (2000 // (1 + (keys & np.uint64(63)))).astype(np.uint32)
        parent = np.full(60, round(math.log10(60) * 4096), np.uint16)
        asked = perplexity._rows(1, 0, keys, counts, parent, np.full(60, 77, np.uint64) if wholes else None)
        gathered = perplexity._gather_parts(asked)
        seated = perplexity._seat_whole(gathered) if wholes else gathered.slice(0, 0)
        told = perplexity.unpack(perplexity._answer_pairs(asked, seated)["more"][0].as_py(), np.uint16)
        return 10 ** (told[np.argsort(keys & np.uint64(63))] / -4096)

    assert abs(chances(True).sum() - 1) < 0.002
    assert np.allclose(chances(True), chances(False), rtol=0.2)


def test_leaks_are_found_whole_and_edited(spark, documents, nothing):
    draw = random.Random(9)
    items = [(k, " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(30))) for k in range(4)]
    words = items[1][1].split()
    edited = " ".join(w if i % 9 else "changed" for i, w in enumerate(words))
    more = spark.createDataFrame([(900, "before " + items[0][1].upper() + ", after"), (901, edited), (902, " ".join(words[:5]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (7, None), (8, ""), (9, items[0][1])], "item_id long, text string")
    found = decontaminate.leaks(documents.select("doc_id", "text").union(more), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(900, 0), (900, 9), (901, 1)]
    assert {r.first_word for r in found if r.doc_id == 900} == {1}
    assert decontaminate.leaks(documents, benchmark.where("false")).count() == decontaminate.leaks(nothing, benchmark).count() == 0


@pytest.mark.parametrize("copies", [10, 1000])
@pytest.mark.parametrize("whole", [0, 1])
def test_repeated_edited_leaks_are_found(spark, documents, copies, whole):
    """An edited copy in many documents, also where a single whole copy makes its n-grams look common."""
    words = [f"word{i}" for i in range(38)]
    edited = " ".join(w if i % 7 != 3 else "changed" for i, w in enumerate(words))
    table = spark.createDataFrame([(i, edited) for i in range(copies)] + [(-1, " ".join(words))] * whole, "doc_id long, text string")
    found = decontaminate.leaks(table, spark.createDataFrame([(1, " ".join(words))], "item_id long, text string"))
    assert found.select("doc_id").distinct().count() == copies + whole


def test_segments_match_the_definition():
    draw = random.Random(4)
    for _ in range(200):
        scores = [draw.choice([-0.29371, -0.29371, -0.29371, 1.01379, 0.50713]) for _ in range(draw.randint(0, 14))]

        def split(a, b):
            """The best run, then the same on both sides of it; no two runs have equal sums of note."""
            runs = [(round(sum(scores[i:j]), 9), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            if not runs or max(runs)[0] <= 0:
                return []
            best = max(r[0] for r in runs)
            _, _, i, j = max((r for r in runs if r[0] == best), key=lambda r: (r[1], -r[2]))
            return split(a, i) + [best] + split(j, b)

        got = toxicity.maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0], 0.29371)
        assert sorted(round(s, 6) for *_, s in got) == sorted(round(s, 6) for s in split(0, len(scores)))


def test_toxic_texts_are_told_apart(spark, documents, nothing):
    draw = random.Random(6)
    texts = [_sentence(draw, 40) + (" you vile" + draw.choice(["ness", "ling", "st"]) + " " + _sentence(draw, 5) if i % 4 == 0 else "") for i in range(400)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(table, labels)
    scored = {r.doc_id: r.p for r in table.select("doc_id", toxicity.probability_column(F.col("text"), model).alias("p")).collect()}
    assert all((scored[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    odd = [r.p for r in documents.select(toxicity.probability_column(F.col("text"), model).alias("p")).collect()]
    assert all(0 <= p < 0.5 for p in odd)
    assert toxicity.fit(nothing, labels).probability("any text") < 0.5


def test_secret_rules_and_network(spark, documents, nothing):
    text = 'é PassWord: "hunter22" api_key=abc token = secret=xyz123 AKIA' + "Q" * 16 + " " + "0f" * 12 + " K"
    assert [(text[a:b], secret_scan.KINDS[k]) for a, k, b in secret_scan.rule_spans(text)] == [
        ('PassWord: "hunter22', "assign"), ("token = secret=xyz123", "assign"), ("AKIA" + "Q" * 16, "access"), ("0f" * 12, "hex")]
    draw = random.Random(8)
    good = ["".join(draw.choices("0123456789abcdef", k=32)) for _ in range(150)]
    plain = [_sentence(draw, 1) + "/page-" + str(draw.randint(10**9, 10**10)) + "-notes" for _ in range(150)]
    codes = [secret_scan.encode(f"see {s} now", 4, 4 + len(s)) for s in good + plain]
    labels = np.array([1.0] * 150 + [0.0] * 150)
    some = np.arange(300) % 3 > 0
    net = secret_scan.train([c for c, s in zip(codes, some, strict=True) if s], labels[some])
    found = net.probability([c for c, s in zip(codes, some, strict=True) if not s]) >= net.threshold
    assert (found == labels[~some]).mean() > 0.95
    assert all(r.s == [] for r in documents.select(secret_scan.spans_column(F.col("text"), None).alias("s")).collect())
    assert secret_scan.fit(nothing) is None


def test_network_finds_secrets_that_no_rule_matches(spark):
    """All credentials, file names and words are made up for the test."""
    draw = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"

    def long_word():
        return "".join(w for w in _sentence(draw, 5).replace(".", "").split())

    known = [f"{_sentence(draw, 8)} {long_word()} {draw.choice(['token = ', 'see '])}{''.join(draw.choices('0123456789abcdef', k=40))} {long_word()}" for _ in range(400)]
    secret = ["".join(draw.choices(letters, k=32)) for _ in range(100)]
    harmless = [f"{draw.choice(['winter', 'Garden'])}-{long_word()}-{draw.randint(1, 2030)}" for _ in range(100)]
    model = secret_scan.fit(spark.createDataFrame([*enumerate(known)], "doc_id long, text string"))
    asked = spark.createDataFrame([(i, f"we keep it at {s} for now") for i, s in enumerate(secret + harmless)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.s for r in asked.select("doc_id", secret_scan.spans_column(F.col("text"), model).alias("s")).collect() if r.s}
    assert sum(i < 100 for i in found) >= 85
    assert sum(i >= 100 for i in found) <= 5
    assert all(s[0].kind == "other" and (s[0].start, s[0].end) == (14, 46) for i, s in found.items() if i < 100 and len(s) == 1)


def test_archives_round_trip(spark, scratch):
    ship_package(spark)
    pages = [(i, f"https://Host{i % 3}.example/p?q={i % 5}", f"<p>é{i % 7}</p>") for i in range(40)] + [(50, None, None), (51, "no url\r\nX: 1", ""), (52, "http://[", "x" * 200_000)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int").repartition(4)
    index = warc.write_archives(table, f"{scratch}/warc").checkpoint()
    ordered = warc.merge_index(index, 3)
    entries = [tuple(r) for r in ordered.collect()]
    assert entries == sorted(entries, key=lambda e: e[:3]) and len(entries) == len(pages)
    last = {}
    for i, _, html in pages:
        last[html or ""] = max(i, last.get(html or "", 0))
    for r in warc.read_archives(ordered, f"{scratch}/warc").collect():
        html = next(h or "" for i, _, h in pages if i == r.page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), warc.payload_digest(html.encode()))
        assert (r.record_type, r.refers_to, r.html) == (("response", None, html) if last[html] == r.page_id else ("revisit", last[html], None))
    assert warc.merge_index(warc.write_archives(table.where("false"), f"{scratch}/none"), 2).count() == 0


def test_merge_of_many_runs():
    draw = random.Random(1)
    runs = [sorted((draw.choice("abc"), "t", draw.randint(0, 50)) for _ in range(draw.randint(0, 30))) for _ in range(13)]
    assert [*warc.merge_runs(runs)] == sorted(x for run in runs for x in run)
    assert [*warc.merge_runs([])] == []


def test_vocabulary_folder_is_set():
    assert os.path.exists(bpe.default_vocabulary_path())
