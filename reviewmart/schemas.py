"""Declared schemas of the raw feeds and column orders of derived tables.

Only the declared fields are read from the feeds; anything else on a line
(review images, listing details, arrival metadata) is ignored by the
cleaning jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine declared review fields, in feed order.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("asin", T.StringType(), True),
        T.StructField("parent_asin", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("verified_purchase", T.BooleanType(), True),
        T.StructField("helpful_vote", T.LongType(), True),
    ]
)

# The nine declared product-listing fields, in feed order.
PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("average_rating", T.DoubleType(), True),
        T.StructField("description", T.ArrayType(T.StringType(), True), True),
        T.StructField("features", T.ArrayType(T.StringType(), True), True),
        T.StructField("main_category", T.StringType(), True),
        T.StructField("parent_asin", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("rating_number", T.LongType(), True),
        T.StructField("store", T.StringType(), True),
        T.StructField("title", T.StringType(), True),
    ]
)

REVIEW_FIELDS = [f.name for f in REVIEW_SCHEMA.fields]
PRODUCT_FIELDS = [f.name for f in PRODUCT_SCHEMA.fields]

# Renames applied when a feed is cleaned.
REVIEW_RENAMES = {"rating": "user_rating", "title": "review_title", "text": "review_text"}
PRODUCT_RENAMES = {
    "description": "item_description",
    "features": "item_features",
    "title": "item_title",
}

CLEAN_REVIEW_COLUMNS = [REVIEW_RENAMES.get(c, c) for c in REVIEW_FIELDS]
CLEAN_PRODUCT_COLUMNS = [PRODUCT_RENAMES.get(c, c) for c in PRODUCT_FIELDS]

# The wide review-product table: the nine review columns, then the product
# columns without the join key.
REVIEW_PRODUCT_COLUMNS = CLEAN_REVIEW_COLUMNS + [
    c for c in CLEAN_PRODUCT_COLUMNS if c != "parent_asin"
]

# Staging view columns, in order.
STAGING_COLUMNS = [
    "user_rating",
    "review_title",
    "review_text",
    "asin",
    "parent_asin",
    "user_id",
    "review_date",
    "is_verified_purchase",
    "helpful_vote",
    "average_rating",
    "main_category",
    "price",
    "rating_number",
    "store",
    "item_title",
    "review_id",
    "sentiment",
    "etl_loaded_date",
]

# Tie-breakers after the review time when numbering an item's reviews, so
# that the numbering is repeatable; rows still tied look the same in staging.
REVIEW_ORDER_COLUMNS = [
    "timestamp",
    "user_id",
    "user_rating",
    "review_title",
    "review_text",
    "parent_asin",
    "verified_purchase",
    "helpful_vote",
    "average_rating",
    "main_category",
    "price",
    "rating_number",
    "store",
    "item_title",
]
