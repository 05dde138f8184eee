"""Models trained with Spark ML on review text and star ratings."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.columns import WHITESPACE_CLASS, epoch_millis_to_day
from reviewmart.session import checkpoint_root

#: White space between words. Letters fail the two wide ranges, so they are not compared with each white character.
WORD_GAP = f"[\\x00-\\x20\\x7F-\\x{{3000}}&&[{WHITESPACE_CLASS}]]+"


def with_word_counts(rows: DataFrame, input_col: str, num_features: int) -> DataFrame:
    """``rows`` with hashed word counts ``tf`` in place of the text.

    They are stored, as training reads them many times: texts are split once.
    """
    checkpoint_root(rows.sparkSession)
    for stage in (
        RegexTokenizer(inputCol=input_col, outputCol="tokens", pattern=WORD_GAP, toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="words", caseSensitive=True),  # both are in lower case
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
    ):
        rows = stage.transform(rows)
    return rows.drop(input_col, "tokens", "words").checkpoint()


def sentiment_examples(reviews: DataFrame) -> DataFrame:
    """Reviews rated exactly 1, 2, 4 or 5 with some non-white text; label is
    true for 4 and 5; ``is_test`` marks reviews written in UTC year 2024."""
    written = F.col("text").rlike(f"[^{WHITESPACE_CLASS}]")  # looks no further than the first such character
    rows = reviews.where(F.col("rating").isin(1.0, 2.0, 4.0, 5.0) & written)
    return rows.select(
        "user_id",
        "asin",
        "timestamp",
        (F.col("rating") >= 4).alias("label"),
        F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")), F.col("text")).alias("doc"),
        (F.year(epoch_millis_to_day("timestamp")) == 2024).alias("is_test"),
    )


def sentiment_classifier(reviews: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Train a TF-IDF logistic regression on the training reviews (title and
    text only) and score the held-out 2024 reviews.

    Classes are weighted by their inverse frequency, so the model optimises
    balanced accuracy rather than the majority class.
    """
    ex = with_word_counts(sentiment_examples(reviews), "doc", num_features).withColumn("y", F.col("label").cast("double"))
    train = ex.where(~F.coalesce(F.col("is_test"), F.lit(False)))
    test = ex.where(F.coalesce(F.col("is_test"), F.lit(False)))
    counts = {r["y"]: r["n"] for r in train.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values()) or 1
    weight = F.when(F.col("y") == 1.0, F.lit(total / (2.0 * max(counts.get(1.0, 1), 1)))).otherwise(
        F.lit(total / (2.0 * max(counts.get(0.0, 1), 1)))
    )
    lr = LogisticRegression(featuresCol="features", labelCol="y", weightCol="w", regParam=0.01, maxIter=50)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    model = Pipeline(stages=[idf, lr]).fit(train.withColumn("w", weight))
    scored = model.transform(test)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "user_id", "asin", "timestamp", "label", (p >= 0.5).alias("predicted"), p.alias("probability")
    )


def topic_clusters(reviews: DataFrame, k: int = 8, num_features: int = 1 << 16, seed: int = 7) -> DataFrame:
    """Group review texts into ``k`` topics with k-means over unit-length
    TF-IDF vectors (cosine geometry) and label each review with its topic."""
    rows = with_word_counts(reviews.where(F.col("text").isNotNull()).select("user_id", "asin", "timestamp", "text"), "text", num_features)
    stages = [
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        Normalizer(inputCol="features", outputCol="unit"),
        KMeans(featuresCol="unit", predictionCol="topic", k=k, seed=seed, maxIter=30),
    ]
    model = Pipeline(stages=stages).fit(rows)
    return model.transform(rows).select("user_id", "asin", "timestamp", F.col("topic").cast("int"))
