"""Star schema, text search and complaint alerts: results, repeated loads and restarts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import diff_rows, duck_rows
from reviewmart.jobs import duckdb_sql as sql
from reviewmart.jobs import refresh, streaming
from reviewmart.plans import search, star
from reviewmart.sources.tables import product_feed, review_feed
from reviewmart.streaming import alerts


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


def test_star_schema_has_every_review_once(spark, folder):
    found = refresh.review_star_schema_job(spark, folder).cache()
    assert diff_rows(found.drop("product_key", "reviewer_key").collect(), duck_rows(sql.REVIEW_STAR_SCHEMA_SQL, folder)[1]) is None
    for key, name in (("product_key", "parent_asin"), ("reviewer_key", "user_id")):
        pairs = found.select(key, name).distinct()
        assert found.where(F.col(key).isNull()).count() == 0
        assert pairs.count() == pairs.select(key).distinct().count() == pairs.select(name).distinct().count()


def test_later_loads_keep_keys_and_add_only_what_is_new(spark, odd, scratch):
    reviews, listings = review_feed(spark, odd), product_feed(spark, odd, ("received_at",))
    half = F.pmod(F.xxhash64("user_id", "timestamp"), F.lit(2)) == 0
    star.load(spark, reviews.where(half), listings.where("price > 10"), scratch)
    tables = ("products", "reviewers", "facts")
    first = {name: star.read(spark, scratch, name).collect() for name in tables}
    star.load(spark, reviews, listings, scratch)
    second = {name: star.read(spark, scratch, name).collect() for name in tables}
    for name, key in (("products", "parent_asin"), ("reviewers", "user_id")):
        keys = {r[key]: r[0] for r in second[name]}
        assert len(keys) == len(second[name]) > len(first[name])
        assert all(keys[r[key]] == r[0] for r in first[name])
    facts = star.described_facts(*[star.read(spark, scratch, name) for name in ("facts", "products", "reviewers")])
    assert diff_rows(facts.drop("product_key", "reviewer_key").collect(), duck_rows(sql.REVIEW_STAR_SCHEMA_SQL, odd)[1]) is None
    star.load(spark, reviews, listings, scratch)
    for name in tables:
        assert diff_rows(star.read(spark, scratch, name).collect(), second[name]) is None


def test_products_carry_the_listing_that_landed_last(spark, odd, scratch):
    listings = product_feed(spark, odd, ("received_at",))
    star.load(spark, review_feed(spark, odd), listings, scratch)
    latest = "SELECT parent_asin, max(received_at) FROM product_feed WHERE parent_asin IS NOT NULL GROUP BY ALL"
    found = star.read(spark, scratch, "products").where("listed").select("parent_asin", "received_at")
    assert diff_rows(found.collect(), duck_rows(latest, odd)[1]) is None


def test_search_matches_the_statement(spark, folder):
    assert diff_rows(refresh.review_search_job(spark, folder).collect(), duck_rows(sql.REVIEW_SEARCH_SQL, folder)[1]) is None


def test_reviews_are_added_to_the_index(spark, sf0001, scratch):
    reviews = review_feed(spark, sf0001)
    search.add_reviews(spark, reviews.where("rating > 3"), scratch)
    for _ in range(2):  # the second time adds nothing
        search.add_reviews(spark, reviews, scratch)
        found = search.search(spark, scratch, ["leaked pump", "itchy rash", "gentle crème"]).collect()
        assert diff_rows(found, duck_rows(sql.REVIEW_SEARCH_SQL, sf0001)[1]) is None
    assert search.search(spark, scratch, ["zzzz", " ?! "]).count() == 0


def test_postings_take_little_room(spark, scratch):
    # Made-up texts of 40 words each.
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", i), F.lit(500)))), " ")
    reviews = spark.range(3000).select(F.lit(5.0).alias("rating"), F.lit("t").alias("title"), text.alias("text"), *[
        F.col("id").cast(kind).alias(name) for name, kind in (("asin", "string"), ("parent_asin", "string"), ("user_id", "string"), ("timestamp", "long"))
    ], F.lit(True).alias("verified_purchase"), F.lit(0).alias("helpful_vote"))
    search.add_reviews(spark, reviews, scratch)
    stored = sum(file.stat().st_size for file in Path(scratch, "postings").rglob("*.parquet"))
    assert stored < 16 * spark.read.parquet(f"{scratch}/postings").count()


def test_search_in_an_empty_index(spark, sf0001, scratch):
    search.add_reviews(spark, review_feed(spark, sf0001).where("false"), scratch)
    assert search.search(spark, scratch, ["leaked pump"]).count() == 0


def test_alerts_match_the_statement(spark, folder):
    assert diff_rows(streaming.streaming_complaint_alerts_job(spark, folder).collect(), duck_rows(sql.STREAMING_COMPLAINT_ALERTS_SQL, folder)[1]) is None


def test_alerts_are_withdrawn_and_survive_restarts(spark, scratch):
    """Made-up lines of one product: three complaints, a restart, a repeated line, then praise that outweighs them."""
    columns = "parent_asin string, user_id string, timestamp long, rating double"
    day = 86_400_000

    def land(number, rows):
        spark.createDataFrame([("P", user, when * day, rating) for user, when, rating in rows], columns).coalesce(1).write.parquet(f"{scratch}/in/{number}")
        alerts.watch_complaints(spark, f"{scratch}/in/*", f"{scratch}/state", files_per_batch=1)
        return {(r.window_start.toordinal() - 719163, r.reviewers, r.complainers) for r in alerts.current_alerts(spark, f"{scratch}/state").collect()}

    assert land(0, [("a", 10, 1.0), ("b", 10, 2.0)]) == set()
    assert land(1, [("c", 12, 1.0), ("a", 10, 1.0)]) == {(d, 3, 3) for d in range(6, 11)}
    assert land(2, [("a", 10, 1.0), ("c", 12, 5.0)]) == {(d, 3, 3) for d in range(6, 11)}
    assert land(3, [(u, 4, 5.0) for u in "defg"]) == {(d, 3, 3) for d in range(6, 11)}
    assert land(4, [(u, 16, 5.0) for u in "defg"]) == {(d, 3, 3) for d in range(6, 10)}
    changes = {(r.change, r["count"]) for r in alerts.alert_changes(spark, f"{scratch}/state").groupBy("change").count().collect()}
    assert changes == {("raised", 5), ("withdrawn", 1)}
