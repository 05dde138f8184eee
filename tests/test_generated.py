"""Generated small feeds (with nulls, NaN, repeats and key variants) against
a plain-Python statement of the product summary and the daily volume."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import diff_rows
from reviewmart.operators import clean, marts
from reviewmart.operators.staging import staged_rows, stg_reviews

REVIEW_SCHEMA = (
    "rating double, title string, text string, asin string, parent_asin string, user_id string, "
    "timestamp long, verified_purchase boolean, helpful_vote long"
)
PRODUCT_SCHEMA = (
    "average_rating double, description array<string>, features array<string>, main_category string, "
    "parent_asin string, price double, rating_number long, store string, title string"
)

# Made-up values, with the kinds of trouble the feeds carry.
ratings = st.sampled_from([None, float("nan"), 1.0, 2.0, 2.5, 3.0, 4.0, 5.0, 0.0, -0.0, 6.0])
keys = st.sampled_from([None, "P1", "P2", "p1", " P1"])
reviews = st.lists(
    st.tuples(
        ratings,
        st.sampled_from([None, "t", "T"]),
        st.sampled_from([None, "", "x", "x y"]),
        st.sampled_from([None, "A1", "A2"]),
        keys,
        st.sampled_from([None, "u1", "u2"]),
        st.sampled_from([None, -1, 0, 86_399_999, 86_400_000, 1_704_067_199_999]),
        st.sampled_from([None, True, False]),
        st.sampled_from([None, 0, 3]),
    ),
    max_size=14,
)
products = st.lists(
    st.tuples(
        st.sampled_from([None, 4.5]),
        st.sampled_from([None, [], ["a", "b"], ["b", "a"]]),
        st.sampled_from([None, [None], ["f"]]),
        st.sampled_from([None, "Dept"]),
        keys,
        st.sampled_from([None, 3.5, 0.0]),
        st.sampled_from([None, 10]),
        st.sampled_from(["s", "S "]),
        st.sampled_from(["Soap", None]),
    ),
    max_size=6,
)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, list):
        return tuple(v)
    return v


def _distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault(tuple(_norm(v) for v in r), r)
    return list(seen.values())


def _summary(review_rows, product_rows):
    rs = _distinct(review_rows)
    ps = _distinct(product_rows)
    out = {}
    for r in rs:
        for p in ps:
            if r[4] is None or r[4] != p[4]:
                continue
            e = out.setdefault(r[4], [])
            e.append(r)
    rows, days = [], {}
    for key, rr in out.items():
        rated = [r[0] for r in rr if r[0] is not None]
        avg = (float("nan") if any(math.isnan(x) for x in rated) else sum(rated) / len(rated)) if rated else None
        votes = [r[8] for r in rr if r[8] is not None]
        rows.append((
            key,
            len(rr),
            avg,
            sum(votes) if votes else None,
            sum(1 for r in rr if r[7] is True),
            sum(1 for r in rr if r[0] is not None and not math.isnan(r[0]) and r[0] >= 4),
            sum(1 for r in rr if r[0] is not None and not math.isnan(r[0]) and r[0] <= 2),
        ))
        for r in rr:
            day = None if r[6] is None else dt.date(1970, 1, 1) + dt.timedelta(days=r[6] // 86_400_000)
            days[day] = days.get(day, 0) + 1
    return rows, list(days.items())


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(reviews, products)
def test_generated_feeds(spark, review_rows, product_rows):
    r = spark.createDataFrame(review_rows, REVIEW_SCHEMA)
    p = spark.createDataFrame(product_rows, PRODUCT_SCHEMA)
    wide = clean.review_product(clean.clean_reviews(r), clean.clean_products(p))
    assert wide.count() == clean.review_product_literal(clean.clean_reviews(r), clean.clean_products(p)).count()
    rows = staged_rows(wide)
    want_summary, want_days = _summary(review_rows, product_rows)
    assert diff_rows(marts.product_summary(rows).collect(), want_summary) is None
    assert diff_rows(marts.daily_counts(rows).collect(), want_days) is None
    numbered = stg_reviews(wide, "2024-01-01", partitions=3)
    per_item = {}
    for row in numbered.select("asin", "review_id").collect():
        per_item.setdefault(row.asin, []).append(row.review_id)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_item.values())
