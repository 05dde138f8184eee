"""External stores, change sets, keywords and cohorts on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from compare import diff_rows
from reviewmart.operators import reviews as review_ops
from reviewmart.operators.changes import apply_changes, changes
from reviewmart.operators.text import product_keywords
from reviewmart.sources import external
from reviewmart.sources.tables import word_tallies

ROWS = "k string, n bigint, x double, tags array<string>"


def test_the_same_table_in_two_formats(spark, sf0001, scratch):
    tallies = word_tallies(spark, sf0001)
    for fmt in ("orc", "json"):
        options = {"path": f"{scratch}/{fmt}"}
        external.save_external_table(tallies, fmt, options)
        external.scan_external_table(spark, fmt, options, tallies.schema, "outside_tallies")
        assert diff_rows(spark.sql("SELECT * FROM outside_tallies").collect(), tallies.collect()) is None


def test_missing_tables_and_unknown_formats_are_errors(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        external.scan_external_table(spark, "parquet", {"path": f"{scratch}/nothing"}, "a int").count()
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND|Failed to find"):
        external.scan_external_table(spark, "no_such_format", {})


def test_publishing_replaces_or_fails(spark, scratch):
    first = spark.createDataFrame([("a", 1, math.nan, []), ("a", 1, math.nan, []), (None, None, 0.5, None)], ROWS)
    second = spark.createDataFrame([("b", 2, 1.0, ["t"])], ROWS)

    def place(name):
        return {"path": f"{scratch}/store/{name}"}

    assert external.publish_to_external_store({"d": first}, "orc", place).collect() == [("d", 3, 3, 0, 0)]
    with pytest.raises(Exception, match="ALREADY_EXISTS|already exists"):
        external.publish_to_external_store({"d": second}, "orc", place)
    assert diff_rows(spark.read.orc(f"{scratch}/store/d").collect(), first.collect()) is None
    assert external.publish_to_external_store({"d": second}, "orc", place, replace=True).collect() == [("d", 1, 1, 0, 0)]
    assert diff_rows(spark.read.orc(f"{scratch}/store/d").collect(), second.collect()) is None


def test_rows_that_did_not_arrive_are_counted(spark):
    sent = spark.createDataFrame([("a", 1, math.nan, [])] * 3 + [("b", None, None, None)], ROWS)
    stored = spark.createDataFrame([("a", 1, math.nan, []), ("a", 1, math.nan, None), ("b", None, None, None), ("b", None, None, None)], ROWS)
    assert external.compare_rows(sent, stored).collect() == [(4, 4, 2, 2)]
    assert external.compare_rows(sent.where("false"), stored.where("false")).collect() == [(0, 0, 0, 0)]


def test_changes_lead_from_one_state_to_the_next(spark):
    schema = "k string, n bigint, x double"
    before = spark.createDataFrame([("same", 1, 1.0), ("close", 1, 1.0), ("nan", 1, math.nan), ("null", None, None), ("gone", 1, 1.0), ("less", 5, 2.0), ("rated", 1, None)], schema)
    after = spark.createDataFrame([("same", 1, 1.0), ("close", 1, 1.0 + 1e-12), ("nan", 1, math.nan), ("null", None, None), ("less", 4, 2.0), ("rated", 1, math.nan), ("new", 1, None)], schema)
    found = changes(before, after, "k", {"n": "n_before"})
    assert {(r.k, r.change, r.n_before) for r in found.collect()} == {("gone", "removed", 1), ("less", "changed", 5), ("rated", "changed", 1), ("new", "added", None)}
    assert diff_rows(apply_changes(before, found, "k").collect(), after.collect()) is None


def test_keywords_with_ties_and_a_product_with_most_reviews(spark):
    texts = [("hot", f"w{i % 40} w{i % 7} the The") for i in range(2000)] + [(f"p{i}", f"only{i} the w{i}") for i in range(30)]
    texts += [("ties", " ".join(f"t{i}" for i in range(15))), ("empty", " "), ("none", None), (None, "no product"), ("plain", "the")]
    rows = spark.createDataFrame(texts, "parent_asin string, text string").repartition(8)
    counts, holders = defaultdict(Counter), defaultdict(set)
    for product, text in texts:
        for word in set((text or "").lower().split()) if product else ():
            counts[product][word] += 1
            holders[word].add(product)
    want = set()
    for product, words in counts.items():
        scores = {w: n * math.log(len(counts) / len(holders[w])) for w, n in words.items() if len(holders[w]) < len(counts)}
        least = sorted(scores.values())[-10:][:1]
        want |= {(product, w, words[w], len(holders[w])) for w, s in scores.items() if s >= least[0] * (1 - 1e-9)}
    found = product_keywords(rows)
    got = found.collect()
    assert {tuple(r)[:4] for r in got} == want and len(got) == len(want)
    assert all(math.isclose(r.score, r.reviews * math.log(len(counts) / r.products)) for r in got)
    # Tasks keep the best rows of each product before these meet.
    assert "WindowGroupLimit" in found._jdf.queryExecution().executedPlan().toString()


def test_cohorts(spark):
    day = 86_400_000
    lines = [("a", 0), ("a", 40 * day), ("a", 41 * day), ("a", 400 * day), ("b", 10 * day), ("c", 35 * day), ("c", 40 * day), (None, 0), ("d", None)]
    got = review_ops.cohort_retention(spark.createDataFrame(lines * 2, "user_id string, timestamp bigint")).collect()
    january, february = dt.date(1970, 1, 1), dt.date(1970, 2, 1)
    assert {tuple(r) for r in got} == {(january, 0, 2, 2, 1.0), (january, 1, 2, 1, 0.5), (january, 13, 2, 1, 0.5), (february, 0, 1, 1, 1.0)}


def test_rows_are_compared_by_their_digests(spark):
    sent = spark.sql("SELECT timestamp'2024-01-01 00:00:00.000001' AS t, -0.0D AS x, array('a', null) AS a UNION ALL SELECT null, double('NaN'), array()")
    stored = spark.sql("SELECT timestamp'2024-01-01 00:00:00.000002' AS T, 0.0D AS X, array('a', null) AS A UNION ALL SELECT null, double('NaN'), array()")
    report = external.compare_rows(sent, stored)
    assert report.collect() == [(2, 2, 1, 1)]
    assert external.compare_rows(sent, sent).collect() == [(2, 2, 0, 0)]
    assert "hashpartitioning(digest" in report._jdf.queryExecution().toString()
