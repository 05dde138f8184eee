"""Campaigns of copied reviews: connected groups of almost identical texts.

Texts are compared by the Jaccard index of their sets of three-word shingles,
exactly and without forming all pairs:

* texts with the same words in lower case are one text with a number of copies;
* a text's shingles are put in a ring by their hashes, and each with the ones
  after it is a run. Similar texts have many whole runs in common, as a shingle
  that only one of them holds breaks few. Texts that merely use the same common
  phrases hardly share a run, so most texts drop out before any comparison;
* two texts can only have enough runs in common if the first few runs of each,
  by one order of all runs, have one in common (prefix filter); the order puts
  frequent runs last;
* each text is compared with the most copied text that shares such a run with
  it. The copies and variants of a popular text are then one group, and only
  texts that are not in a run's largest group meet its other texts.

Shingles and runs are compared by 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.columns import epoch_millis_to_timestamp, split_words
from reviewmart.operators.components import connected_components
from reviewmart.operators.text import lower_case
from reviewmart.schemas import REVIEW_FIELDS
from reviewmart.session import checkpoint_root

#: Texts with a run from which on it counts as frequent.
_FREQUENT = 50
_SLACK = 1e-9


def _shingles(words: Column) -> Column:
    """Hashes of all three consecutive words; ``words`` has three at least."""
    places = F.sequence(F.lit(1), F.size(words) - 2)
    return F.array_distinct(F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in (-1, 0, 1)])))


def _runs(shingles: Column, length: int) -> Column:
    """Hashes of each shingle with those after it, ``length`` in all, in a ring in the order of the array."""
    after = [lambda i, k=k: F.get(shingles, (i + k) % F.size(shingles)) for k in range(1, length)]
    return F.transform(shingles, lambda s, i: F.xxhash64(s, *[at(i) for at in after]))


def with_shared_runs(texts: DataFrame, threshold: float) -> DataFrame:
    """Those of ``texts`` (text_id, copies, shingles) that have enough runs in common with others to be similar to one.

    Adds size, the number of shingles, and prefix, the runs of which similar texts share one at least.

    A text of n shingles and a similar one have t shingles in common, and d that only one of them holds. In a ring of
    the t shingles each of the d breaks at most length - 1 runs, so t - (length - 1) * d runs are left in both. With the
    least t and the largest d that ``threshold`` allows, these are n * (1 - length * (1 - threshold)) or more.
    """
    length = next(k for k in (3, 2, 1) if k * (1 - threshold) < 1 - _SLACK)
    texts = texts.withColumns({"shingles": F.array_sort("shingles"), "size": F.size("shingles")})
    held = texts.select("text_id", F.explode(_runs(F.col("shingles"), length)).alias("run"))
    holders = held.groupBy("run").agg(F.count("*").alias("n")).where("n > 1")
    rank = F.struct(F.when(F.col("n") >= _FREQUENT, F.col("n")).otherwise(0).alias("n"), "run")
    shared = held.join(holders, "run").groupBy("text_id").agg(F.array_sort(F.collect_list(rank)).alias("runs"))
    needed = F.ceil(F.col("size") * (1 - length * (1 - threshold)) - _SLACK).cast("int")
    enough = texts.join(shared, "text_id").where(F.size("runs") >= needed)
    return enough.withColumn("prefix", F.slice("runs", F.lit(1), F.size("runs") - needed + 1)["run"]).drop("runs")


def similar_texts(texts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Links between texts (text_id, copies, shingles) that connect all pairs with a Jaccard index of ``threshold`` or more.

    Columns a and b. Two such texts are linked directly or through others. ``texts`` is read several times.
    """
    checkpoint_root(texts.sparkSession)
    texts = with_shared_runs(texts, threshold).checkpoint()
    prefix = texts.select("text_id", "copies", "size", F.explode("prefix").alias("run"))

    def similar(pairs: DataFrame) -> DataFrame:
        close = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * threshold - _SLACK
        pairs = pairs.where(close).select("a", "b").distinct()
        for side in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("text_id").alias(side), F.col("shingles").alias(f"of_{side}")), side)
        shared = F.size(F.array_intersect("of_a", "of_b"))
        return pairs.where(shared / (F.size("of_a") + F.size("of_b") - shared) >= threshold).select("a", "b")

    most = prefix.groupBy("run").agg(F.max(F.struct("copies", "size", "text_id")).alias("most"), F.count("*").alias("n")).where("n > 1")
    near_most = prefix.join(most, "run").where(F.col("text_id") != F.col("most.text_id"))
    links = similar(near_most.select(
        F.col("text_id").alias("a"), F.col("most.text_id").alias("b"), F.col("size").alias("size_a"), F.col("most.size").alias("size_b"))).checkpoint()
    groups = connected_components(links).withColumnRenamed("node", "text_id")
    grouped = prefix.join(groups, "text_id", "left").select("run", "text_id", "size", F.coalesce("component", "text_id").alias("group"))
    counts = grouped.groupBy("run", "group").agg(F.count("*").alias("n"))
    largest = counts.groupBy("run").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    grouped = grouped.join(largest, "run")
    a, b = (grouped.select("run", "largest", *[F.col(c).alias(f"{c}_{side}") for c in ("text_id", "size", "group")]) for side in "ab")
    other = a.where(F.col("group_a") != F.col("largest")).join(b.drop("largest"), "run").where(
        (F.col("group_a") != F.col("group_b")) & ((F.col("group_b") == F.col("largest")) | (F.col("text_id_a") < F.col("text_id_b"))))
    return links.union(similar(other.withColumnsRenamed({"text_id_a": "a", "text_id_b": "b"})))


def copied_review_campaigns(reviews: DataFrame, threshold: float = 0.8, min_words: int = 5) -> DataFrame:
    """Connected groups of reviews with almost the same text, posted by two reviewers or more.

    Repeated review lines count once; reviews without a text or with fewer than
    ``min_words`` words belong to no campaign.
    """
    words = split_words(lower_case("text"))
    rows = reviews.select(*REVIEW_FIELDS).distinct().withColumn("words", words).where(F.size("words") >= min_words)
    rows = rows.withColumn("digest", F.unhex(F.sha2(F.array_join("words", " "), 256))).drop("words")
    checkpoint_root(reviews.sparkSession)
    texts = rows.groupBy("digest").agg(F.count("*").alias("copies"), F.first("text").alias("text")).withColumn("words", words)
    texts = texts.select("digest", F.monotonically_increasing_id().alias("text_id"), "copies", _shingles(F.col("words")).alias("shingles")).checkpoint()
    links = similar_texts(texts.drop("digest"), threshold)
    groups = connected_components(links).withColumnRenamed("node", "text_id")
    # A text that was posted once and is like no other belongs to no campaign.
    repeated = texts.drop("shingles").join(groups, "text_id", "left").where("component IS NOT NULL OR copies > 1")
    campaign = F.coalesce("component", "text_id").alias("campaign")
    found = rows.join(repeated, "digest").groupBy(campaign).agg(
        F.min("text").alias("first_text"), F.count_distinct("text").alias("texts"), F.count("*").alias("reviews"),
        F.count_distinct("user_id").alias("reviewers"), F.count_distinct("parent_asin").alias("products"),
        epoch_millis_to_timestamp(F.min("timestamp")).alias("first_review"), epoch_millis_to_timestamp(F.max("timestamp")).alias("last_review"))
    return found.where("reviewers >= 2").drop("campaign")
