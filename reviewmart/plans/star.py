"""A lasting star schema of the feeds: review facts, products and reviewers.

Products and reviewers are members with a numeric key that they keep for good.
Each table has a member with the key 0 for a missing identifier, so the keys of
a fact are never null. A load adds members and facts that are not stored yet,
told by identifier and by a digest of the nine review fields; loading the same
lines again changes nothing. Reviewers and facts grow by a part with each load.
Products are few and are written anew, each with its latest listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.functions.columns import epoch_millis_to_day
from reviewmart.operators.history import latest_product_snapshot
from reviewmart.schemas import PRODUCT_FIELDS, PRODUCT_SCHEMA
from reviewmart.sources.parts import GrowingDatasets, row_digest

_LISTING = [c for c in PRODUCT_FIELDS if c != "parent_asin"] + ["received_at"]
_LISTING_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PRODUCT_SCHEMA if f.name != "parent_asin")
SCHEMAS = {
    "products": f"product_key long, parent_asin string, listed boolean, {_LISTING_DDL}, received_at timestamp_ntz",
    "reviewers": "reviewer_key long, user_id string",
    "facts": "digest binary, product_key long, reviewer_key long, review_date date, asin string, rating double, "
             "helpful_vote long, verified_purchase boolean",
}


def _new_members(known: DataFrame, found: DataFrame, key: str, name: str) -> DataFrame:
    """Identifiers of ``found`` that have no key yet, with one; at first also the member for a missing identifier."""
    last = known.agg(F.max(key)).first()[0]
    new = found.where(F.col(name).isNotNull()).select(name).distinct().join(known, name, "left_anti")
    keyed = new.select((F.monotonically_increasing_id() + F.lit((last or 0) + 1)).alias(key), name)
    return keyed if last is not None else keyed.unionByName(known.sparkSession.createDataFrame([(0, None)], f"{key} long, {name} string"))


def load(spark: SparkSession, reviews: DataFrame, listings: DataFrame, root: str) -> None:
    """Add review and listing lines (the nine fields of each, listings with ``received_at``) to the tables below ``root``."""
    store = GrowingDatasets(spark, root, SCHEMAS)
    current = store.read("products").where(F.col("load") == store.finished)
    lines = current.where("listed").select("parent_asin", *_LISTING).unionByName(
        listings.select("parent_asin", *_LISTING[:-1], F.col("received_at").cast("timestamp_ntz").alias("received_at")))
    latest = latest_product_snapshot(lines).drop("lines").withColumn("listed", F.lit(True))
    keys = current.select("product_key", "parent_asin")
    keys = keys.unionByName(_new_members(keys, reviews.select("parent_asin").union(listings.select("parent_asin")), "product_key", "parent_asin"))
    products = keys.join(latest, "parent_asin", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    store.write("products", products.select("product_key", "parent_asin", "listed", *_LISTING))
    store.write("reviewers", _new_members(store.read("reviewers").drop("load"), reviews, "reviewer_key", "user_id"))

    # Texts stay behind; only their digest travels.
    rows = reviews.select(
        row_digest().alias("digest"), "parent_asin", "user_id", epoch_millis_to_day("timestamp").alias("review_date"),
        "asin", "rating", "helpful_vote", "verified_purchase")
    new = rows.dropDuplicates(["digest"]).join(store.read("facts").select("digest"), "digest", "left_anti")
    stored = store.read("products", with_current=True).where(F.col("load") == store.finished + 1)
    keyed = new.join(stored.select("parent_asin", "product_key"), "parent_asin", "left").join(
        store.read("reviewers", with_current=True).drop("load"), "user_id", "left")
    store.write("facts", keyed.select(
        "digest", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("product_key", "reviewer_key")],
        "review_date", "asin", "rating", "helpful_vote", "verified_purchase"))
    store.finish()


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``products``, ``reviewers`` or ``facts`` as of the last finished load."""
    store = GrowingDatasets(spark, root, SCHEMAS)
    rows = store.read(name)
    return (rows.where(F.col("load") == store.finished) if name == "products" else rows).drop("load", "digest")


def publish(spark: SparkSession, root: str, database: str) -> None:
    """Name the tables in the catalog as views of ``database``; repeat it after a load to show its rows."""
    last = GrowingDatasets(spark, root, SCHEMAS).finished
    for name, schema in SCHEMAS.items():
        columns = ", ".join(part.split()[0] for part in schema.split(", ") if not part.startswith("digest"))
        loads = f"load = {last}" if name == "products" else f"load <= {last}"
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM parquet.`{root}/{name}` WHERE {loads}")


def described_facts(facts: DataFrame, products: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Every fact with the identifiers its keys stand for, and whether its product is listed."""
    return facts.join(products.select("product_key", "parent_asin", "listed"), "product_key").join(reviewers, "reviewer_key").select(
        "product_key", "reviewer_key", "parent_asin", "user_id", "listed", "review_date", "asin", "rating", "helpful_vote", "verified_purchase")
