"""A stored word index over review texts, and ranked search in it.

The index holds one posting for each word and distinct text. Postings lie in
the order of their words, so a search reads only the row groups that may hold
the words it asks for, and a word that most texts hold is spread over many
files. Landed reviews are added without rebuilding what is stored. A posting
names its text by the load that added it and a number within that load, which
take far less room than a digest.

Words are runs of Unicode letters and decimal digits in lower case. Texts that
are null or have no word are not indexed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart.operators.text import lower_case
from reviewmart.sources.parts import GrowingDatasets, row_digest

SCHEMAS = {
    "texts": "text_id binary, number long, text string",
    "reviews": "digest binary, text_id binary",
    "postings": "word string, number long, times int, length int",
    "totals": "texts long, words long",
}
#: How soon further occurrences of a word stop counting, and how much a text's length weighs.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _words(column: str) -> Column:
    return F.regexp_extract_all(lower_case(column), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def _postings(texts: DataFrame) -> DataFrame:
    """Each word of each text (number, words) with how often the text holds it; a text has one word at least."""
    texts = texts.select("number", F.array_sort("words").alias("words"))
    first = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1)))
    texts = texts.withColumns({"first": first, "length": F.size("words")})
    counted = F.transform("first", lambda i, k: F.struct(
        F.get("words", i).alias("word"), (F.coalesce(F.get("first", k + 1), "length") - i).alias("times")))
    return texts.select("number", "length", F.explode(counted).alias("held")).select("held.word", "number", "held.times", "length")


def add_reviews(spark: SparkSession, reviews: DataFrame, root: str) -> None:
    """Add reviews (the nine fields) to the index below ``root``; those that it holds already change nothing."""
    store = GrowingDatasets(spark, root, SCHEMAS)
    rows = reviews.where(F.col("text").isNotNull()).withColumns({"digest": row_digest(), "text_id": F.unhex(F.sha2("text", 256))})
    new = rows.select("digest", "text_id").dropDuplicates(["digest"]).join(store.read("reviews").select("digest"), "digest", "left_anti")
    store.write("reviews", new)
    texts = rows.select("text_id", "text").dropDuplicates(["text_id"]).join(store.read("texts").select("text_id"), "text_id", "left_anti")
    store.write("texts", texts.where(F.size(_words("text")) > 0).select("text_id", F.monotonically_increasing_id().alias("number"), "text"))

    added = store.read("texts", with_current=True).where(F.col("load") == store.finished + 1).select("number", _words("text").alias("words"))
    store.write("postings", _postings(added).repartitionByRange("word", "number").sortWithinPartitions("word", "number"))
    store.write("totals", added.agg(F.count("*").alias("texts"), F.coalesce(F.sum(F.size("words")), F.lit(0)).alias("words")))
    store.finish()


def search(spark: SparkSession, root: str, phrases: list[str], k: int = 10) -> DataFrame:
    """For each phrase the ``k`` texts with the highest BM25 scores, and those that equal the last of them.

    Returns phrase, text, reviews (distinct reviews with that text) and score.
    """
    store = GrowingDatasets(spark, root, SCHEMAS)
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select(
        "phrase", F.explode(F.array_distinct(_words("phrase"))).alias("word"))
    wanted = [r.word for r in asked.select("word").distinct().collect()]  # a few words for each phrase
    texts, words = store.read("totals").agg(F.sum("texts"), F.sum("words")).first()
    mean = (words or 0) / (texts or 1)

    held = store.read("postings").where(F.col("word").isin(wanted))
    spread = held.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log1p((F.lit(texts or 0) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    dampened = F.col("times") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean))
    scored = held.join(asked.join(spread, "word"), "word").groupBy("phrase", "load", "number").agg(
        F.sum(rarity * (SATURATION + 1) * F.col("times") / dampened).alias("score"))

    # Spark keeps k texts of a phrase in each task before it brings them together.
    place = F.row_number().over(Window.partitionBy("phrase").orderBy(F.desc("score")))
    last = scored.withColumn("place", place).where(F.col("place") <= k).groupBy("phrase").agg(F.min("score").alias("last"))
    best = scored.join(last, "phrase").where(F.col("score") >= F.col("last") * (1 - 1e-9)).drop("last")
    found = store.read("texts").join(best, ["load", "number"]).select("phrase", "text_id", "text", "score")
    counts = store.read("reviews").join(found.select("text_id"), "text_id", "left_semi").groupBy("text_id").agg(F.count("*").alias("reviews"))
    return found.join(counts, "text_id").select("phrase", "text", "reviews", "score")
