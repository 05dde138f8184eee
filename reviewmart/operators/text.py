"""Word statistics over text lines and review texts.

Tokens are maximal runs of non-white-space characters (the white-space set
of ``functions.columns.WHITESPACE_RUN``); case, punctuation and every other
character are kept unless a job lower-cases. Splitting and exploding are
built-in generators, and counting is a grouped aggregation with map-side
combining, so a very frequent word costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions.columns import rating_sentiment, split_words


def tokenize_whitespace(lines: DataFrame, id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """One row per token: ``(line_id, position, token)``, positions from 1."""
    exploded = lines.select(
        F.col(id_col).alias(id_col),
        F.posexplode(split_words(text_col)).alias("pos", "token"),
    )
    return exploded.select(id_col, (F.col("pos") + 1).cast("long").alias("position"), "token")


def lower_case(text_col: str) -> Column:
    """The text in lower case, each character by itself."""
    # These two have a full lower case that depends on context or is two characters long.
    return F.lower(F.translate(F.col(text_col), "İΣ", "iσ"))


def words(df: DataFrame, text_col: str, lower: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of ``text_col`` (optionally lower-cased)."""
    text = lower_case(text_col) if lower else F.col(text_col)
    return df.select(*keep, F.explode(split_words(text)).alias("word"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``(word, count)`` over all lines; case kept."""
    return words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def sum_word_counts(tallies: DataFrame) -> DataFrame:
    """Roll partial ``(word, word_count)`` tallies up to one total per word."""
    return tallies.groupBy("word").agg(F.sum("word_count").cast("long").alias("word_count"))


def review_text_word_count(reviews: DataFrame, text_col: str = "text") -> DataFrame:
    """Lower-cased word frequencies over review texts."""
    return (
        words(reviews.where(F.col(text_col).isNotNull()), text_col, lower=True)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count_by_sentiment(reviews: DataFrame, text_col: str = "text", rating_col: str = "rating") -> DataFrame:
    """Lower-cased word frequencies per star-based sentiment label."""
    labelled = reviews.where(F.col(text_col).isNotNull()).withColumn(
        "sentiment", rating_sentiment(rating_col)
    )
    return (
        words(labelled, text_col, lower=True, keep=("sentiment",))
        .groupBy("sentiment", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def product_keywords(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` words that set its reviews apart from those of other products.

    A word's score is the number of the product's reviews that hold it times
    the natural logarithm of all products over those with a review that holds
    it. Words with the same score as the last one are returned too.
    """
    rows = reviews.where(F.col("parent_asin").isNotNull()).select("parent_asin", F.array_distinct(split_words(lower_case("text"))).alias("words"))
    total = rows.where(F.size("words") > 0).agg(F.count_distinct("parent_asin")).first()[0]
    counts = rows.select("parent_asin", F.explode("words").alias("word")).groupBy("parent_asin", "word").agg(F.count("*").alias("reviews"))
    products = counts.groupBy("word").agg(F.count("*").alias("products")).where(F.col("products") < total)
    scored = counts.join(products, "word").withColumn("score", F.col("reviews") * F.ln(F.lit(total) / F.col("products")))
    # Spark keeps k rows of a product in each task before it brings them together.
    place = F.row_number().over(Window.partitionBy("parent_asin").orderBy(F.desc("score"), "word"))
    last = scored.withColumn("place", place).where(F.col("place") <= k).groupBy("parent_asin").agg(F.min("score").alias("last"))
    return scored.join(last, "parent_asin").where(F.col("score") >= F.col("last") * (1 - 1e-9)).select("parent_asin", "word", "reviews", "products", "score")
