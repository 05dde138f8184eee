"""Erasing reviewers: rebuilt marts, no older copies, later loads, stopped runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from reviewmart.operators import clean, marts
from reviewmart.plans import deliveries, erasure
from reviewmart.sources.tables import product_feed, review_feed
from reviewmart.sources.versions import VersionedDatasets


def _same_as_rebuilt(stored, reviews, products):
    reviews, products = clean.clean_reviews(reviews), clean.clean_products(products)
    want = {
        "reviews": reviews, "products": products, "review_product": clean.review_product(reviews, products),
        "product_summary": marts.product_summary_of_feeds(reviews, products),
        "reviews_over_time": marts.reviews_over_time_of_feeds(reviews, products),
    }
    for name, rows in want.items():
        assert diff_rows(stored.read(name).select(rows.columns).collect(), rows.collect()) is None, name


@pytest.fixture()
def feeds(spark, sf0001):
    return review_feed(spark, sf0001), product_feed(spark, sf0001)


def _stop(*_):
    raise OSError("stopped for the test")


@pytest.mark.parametrize("step", ["stage", "publish", "clear"])
def test_erasing_after_a_stopped_run(spark, feeds, scratch, monkeypatch, step):
    reviews, products = feeds
    erasure.load(spark, scratch, reviews, products)
    users = reviews.where("user_id is not null").groupBy("user_id").count().orderBy("user_id").limit(40).select("user_id")
    gone = {r.user_id for r in users.collect()}
    left = reviews.where(F.col("user_id").isNull() | ~F.col("user_id").isin(*gone))
    with monkeypatch.context() as patch:
        real = VersionedDatasets.stage
        # The run stops with half of the datasets written, before they count, or before older ones are emptied.
        patch.setattr(VersionedDatasets, step, _stop if step != "stage" else lambda self, name, rows: _stop() if name == "review_product" else real(self, name, rows))
        if step == "clear":
            patch.setattr(erasure, "open_datasets", lambda spark, root: VersionedDatasets(spark, root, erasure.DATASETS))
        with pytest.raises(OSError, match="stopped"):
            erasure.erase_reviewers(spark, scratch, users)
    erasure.erase_reviewers(spark, scratch, users)
    _same_as_rebuilt(erasure.open_datasets(spark, scratch), left, products)
    # No file below the folder holds a row of these reviewers any more.
    for name in ("reviews", "review_product"):
        assert spark.read.parquet(f"{scratch}/{name}").where(F.col("user_id").isin(*gone)).count() == 0
    # The same feeds, loaded again, do not bring them back.
    _same_as_rebuilt(erasure.load(spark, scratch, reviews, products), left, products)


def test_erasing_nobody_or_everybody(spark, feeds, scratch):
    reviews, products = feeds
    erasure.load(spark, scratch, reviews, products)
    nobody = erasure.erase_reviewers(spark, scratch, spark.createDataFrame([(None,), ("nobody",)], "user_id string"))
    assert all(r.rows_before == r.rows_after and r.rows_reduced == 0 for r in nobody.collect())
    erasure.erase_reviewers(spark, scratch, reviews.select("user_id"))
    _same_as_rebuilt(erasure.open_datasets(spark, scratch), reviews.where("user_id is null"), products)


def test_nothing_stored(spark, scratch):
    with pytest.raises(ValueError, match="nothing has been stored"):
        erasure.erase_reviewers(spark, scratch, spark.createDataFrame([("a",)], "user_id string"))


def test_withdrawn_deliveries_can_be_corrected(spark, sf0001, scratch):
    reviews, products = review_feed(spark, sf0001, ("received_at",)), product_feed(spark, sf0001)
    days = [r[0] for r in reviews.groupBy(F.to_date("received_at").alias("day")).count().orderBy(F.desc("count"), "day").limit(5).collect()]
    faulty = F.to_date("received_at").isin(days)
    deliveries.load_deliveries(spark, scratch, reviews.where(~faulty), products)
    deliveries.load_deliveries(spark, scratch, reviews.where(faulty), products)
    assert deliveries.withdraw_deliveries(spark, scratch, days).count() > 0
    assert deliveries.withdraw_deliveries(spark, scratch, days).count() == 0
    _same_as_rebuilt(deliveries.open_deliveries(spark, scratch), reviews.where(~faulty), products)
    _same_as_rebuilt(deliveries.load_deliveries(spark, scratch, reviews.where(faulty), products), reviews, products)
