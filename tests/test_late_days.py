"""Landing days that arrive late or in bulk, and repeated refreshes."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from reviewmart.operators import marts
from reviewmart.plans import incremental as inc
from reviewmart.plans import refresh
from reviewmart.schemas import PRODUCT_SCHEMA, REVIEW_SCHEMA


def _reviews(spark, rows):
    """Made-up reviews: (product, user, rating, landing day)."""
    base = spark.createDataFrame([(p, u, float(r), dt.datetime(2024, 1, d)) for p, u, r, d in rows],
                                 "parent_asin string, user_id string, rating double, received_at timestamp")
    return base.select(*[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA], "received_at")


def _products(spark, rows):
    base = spark.createDataFrame([(p, float(c), dt.datetime(2024, 1, d)) for p, c, d in rows], "parent_asin string, price double, received_at timestamp")
    return base.select(*[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PRODUCT_SCHEMA], "received_at")


ROWS = [("a", f"u{d}", 5, d) for d in range(1, 11)] + [("a", "u3", 5, 9), ("b", "u1", 1, 2)]


def test_appended_store_after_catch_up_and_late_day(spark, scratch):
    for days in (range(1, 3), [*range(1, 3), *range(4, 9)], [*range(1, 3), *range(4, 11)], range(1, 11)):
        landed = _reviews(spark, [r for r in ROWS if r[3] in days])
        out = inc.dedup_append(spark, f"{scratch}/store", landed).collect()
    assert sorted((r.parent_asin, r.user_id, r.first_landed.day) for r in out) == sorted((p, u, d) for p, u, _, d in ROWS if (u, d) != ("u3", 9))


def test_summary_after_late_day_equals_rebuild(spark, scratch):
    products = [("a", 1, 1), ("b", 2, 2), ("a", 3, 6)]
    for days in ((1, 2), (1, 2, 9, 10), (1, 2, 3, 4, 5, 6, 9, 10)):
        reviews, listed = _reviews(spark, [r for r in ROWS if r[3] in days]), _products(spark, [p for p in products if p[2] in days])
        got = {r.parent_asin: r.total_reviews for r in inc.incremental_product_summary(spark, f"{scratch}/s", reviews, listed).collect()}
        distinct = {(p, u) for p, u, _, d in ROWS if d in days}
        lines = {p: sum(q == p and d in days for q, _, d in products) for p in "ab"}
        assert got == {p: lines[p] * sum(q == p for q, _ in distinct) for p in "ab"}


def test_every_landing_day_has_its_own_state(spark, scratch):
    """After a catch-up of all days in one run, the summary of each day equals a rebuild from what had landed."""
    products = [("a", 1, 1), ("b", 2, 2), ("a", 3, 6), ("a", 1, 7)]
    inc.incremental_product_summary(spark, f"{scratch}/s", _reviews(spark, ROWS), _products(spark, products))
    for day in (1, 2, 5, 6, 10):
        got = {r.parent_asin: r.total_reviews for r in inc.product_summary_as_of(spark, f"{scratch}/s", dt.date(2024, 1, day)).collect()}
        seen = {(p, u) for p, u, _, d in ROWS if d <= day}
        listed = {(p, c) for p, c, d in products if d <= day}
        want = {p: sum(q == p for q, _ in listed) * sum(q == p for q, _ in seen) for p in "ab"}
        assert got == {p: n for p, n in want.items() if n}


def test_history_and_snapshot_day_by_day(spark, scratch):
    """Deliveries merged out of order give what one pass over all lines gives."""
    rows = [("a", 1, 1), ("a", 2, 3), ("a", 1, 4), ("b", 5, 2), ("a", 3, 2)]
    for days in ((1, 3), (1, 3, 4), (1, 2, 3, 4), (1, 2, 3, 4)):
        lines = _products(spark, [r for r in rows if r[2] in days])
        versions = inc.product_history(spark, f"{scratch}/h", lines).collect()
        latest = inc.latest_product_snapshot(spark, f"{scratch}/l", lines).collect()
    assert sorted((r.parent_asin, r.version_no, r.price, r.valid_from.day, r.is_current) for r in versions) == [
        ("a", 1, 1.0, 1, False), ("a", 2, 3.0, 2, False), ("a", 3, 2.0, 3, True), ("b", 1, 5.0, 2, True)]
    assert sorted((r.parent_asin, r.price, r.received_at.day, r.lines) for r in latest) == [("a", 1.0, 4, 4), ("b", 5.0, 2, 1)]


def test_no_landed_lines(spark, scratch):
    reviews, products = _reviews(spark, ROWS), _products(spark, [("a", 1, 1)])
    for _ in range(2):
        assert inc.incremental_product_summary(spark, f"{scratch}/e", reviews.limit(0), products.limit(0)).count() == 0
    assert inc.incremental_product_summary(spark, f"{scratch}/e", reviews, products).first().total_reviews == 10


def test_summary_sums_up_before_the_join(spark):
    """One product with most reviews and two listing versions, one of them repeated."""
    reviews = spark.createDataFrame(
        [("hot", 5.0, 2, True)] * 1 + [("hot", 1.0, 3, False), ("hot", None, None, None), ("cold", 4.0, None, True), (None, 5.0, 1, True), ("unlisted", 5.0, 1, True)],
        "parent_asin string, user_rating double, helpful_vote long, verified_purchase boolean")
    products = spark.createDataFrame([("hot", 1.0), ("hot", 2.0), ("hot", 2.0), ("cold", 1.0), ("unreviewed", 1.0), (None, 1.0)], "parent_asin string, price double")
    got = {tuple(r) for r in marts.product_summary_of_feeds(reviews, products).collect()}
    assert got == {("hot", 6, 3.0, 10, 2, 2, 2), ("cold", 1, 4.0, None, 1, 1, 0)}


_REFRESH = """
import sys
from reviewmart.plans.refresh import full_refresh
from reviewmart.session import build_session
spark = build_session(master="local[2]", conf={"spark.sql.shuffle.partitions": "2", "spark.sql.warehouse.dir": sys.argv[1] + "/catalog"})
reviews, products = (spark.read.parquet(f"{sys.argv[1]}/{n}") for n in ("reviews", "products"))
report = full_refresh(spark, reviews, products, sys.argv[1] + "/out", "marts")
print("TOTALS", sorted((r.category, spark.table(f"marts.{r.category.replace('0', '0')}_product_summary").first().total_reviews) for r in report.select("category").distinct().collect()))
"""


def test_refresh_again_in_a_new_process(spark, scratch):
    """Categories 1 and 01 stay apart, and a second process replaces the tables of the first."""
    reviews, products = _reviews(spark, [("a", "u", 5, 1)]).drop("received_at"), _products(spark, [("a", 1, 1)]).drop("received_at")
    for name, frame in (("reviews", reviews), ("products", products)):
        frame.crossJoin(spark.createDataFrame([("1",), ("01",)], "category string")).write.parquet(f"{scratch}/{name}")
    for _ in range(2):
        env = os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(refresh.__file__)) + "/..:" + os.environ.get("PYTHONPATH", "")}
        ran = subprocess.run([sys.executable, "-c", _REFRESH, scratch], env=env, cwd=scratch, capture_output=True, text=True, timeout=300)
        assert "TOTALS [('01', 1), ('1', 1)]" in ran.stdout, ran.stderr[-3000:]


def test_good_and_bad_lines_are_parted(spark, scratch):
    """Made-up feed lines: each is in the quarantine or among the parsed rows, blank ones in neither."""
    lines = spark.createDataFrame([
        (1, "review", "c", '{"rating":5,"user_id":"u"}'), (2, "review", "c", '{"rating":"5"}'), (3, "review", "c", "{"), (4, "review", "c", " "),
        (5, "meta", "c", '{"price":2.5}'), (6, "meta", "c", '{"features":1}')], "line_id long, feed string, category string, value string")
    refresh.quarantine_lines(lines, scratch)
    bad = {(r.line_id, r.reason) for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert bad == {(2, "mismatch"), (3, "malformed"), (6, "mismatch")}
    assert [(r.line_id, r.rating) for r in spark.read.parquet(f"{scratch}/review").collect()] == [(1, 5.0)]
    assert [(r.line_id, r.price) for r in spark.read.parquet(f"{scratch}/meta").collect()] == [(5, 2.5)]
