"""Near-duplicate review texts by MinHash locality-sensitive hashing.

Each distinct text becomes the set of its lower-cased word triples
(shingles). ``num_hashes`` seeded 64-bit hashes give a MinHash signature,
cut into bands of ``rows_per_band`` values; two texts become candidates when
some band is equal, which for Jaccard similarity J happens with probability
1 - (1 - J^r)^b (above 0.98 at J = 0.8 for the defaults). Candidates are
verified with the exact Jaccard index of their shingle sets, so every output
pair is a true pair with its exact similarity.

Shingles are compared by 64-bit hashes. For the signatures they are rows, so
every hash is evaluated once per shingle inside a grouped aggregation;
bucketing is one equi-join on (band, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.columns import split_words
from reviewmart.session import checkpoint_root


def text_key(c: str = "text") -> F.Column:
    """A compact key for a text: its SHA-256 digest (32 bytes)."""
    return F.unhex(F.sha2(F.col(c), 256))


def shingle_sets(texts: DataFrame, min_words: int) -> DataFrame:
    """``tid`` and ``sh``, the set of 64-bit hashes of each three consecutive
    lower-cased words, for texts (tid, text) of at least ``min_words`` words."""
    words = texts.select("tid", split_words(F.lower(F.col("text"))).alias("words")).where(F.size("words") >= max(min_words, 3))
    triple = F.transform(F.sequence(F.lit(1), F.size("words") - 2), lambda i: F.xxhash64(*[F.get("words", i + k) for k in (-1, 0, 1)]))
    return words.select("tid", F.array_distinct(triple).alias("sh"))


def near_duplicates(
    texts: DataFrame,
    threshold: float = 0.8,
    num_hashes: int = 60,
    rows_per_band: int = 5,
    min_words: int = 5,
) -> DataFrame:
    """Pairs (text_a < text_b) of distinct texts with shingle Jaccard >= threshold."""
    distinct_texts = (
        texts.where(F.col("text").isNotNull()).select("text").distinct().select(text_key().alias("tid"), "text")
    )
    checkpoint_root(texts.sparkSession)
    sets = shingle_sets(distinct_texts, min_words).checkpoint()  # read for the signatures and by both sides of the comparison
    sig = sets.select("tid", F.explode("sh").alias("g")).groupBy("tid").agg(
        *[F.min(F.xxhash64(F.lit(k), F.col("g"))).alias(f"h{k}") for k in range(num_hashes)]
    )
    bands = num_hashes // rows_per_band
    band_keys = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(*[F.col(f"h{b * rows_per_band + i}") for i in range(rows_per_band)]).alias("bucket"),
            )
            for b in range(bands)
        ]
    )
    keyed = sig.select("tid", F.explode(band_keys).alias("k")).select("tid", "k.band", "k.bucket")
    a = keyed.alias("a")
    b = keyed.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .where(F.col("a.tid") < F.col("b.tid"))
        .select(F.col("a.tid").alias("tid_a"), F.col("b.tid").alias("tid_b"))
        .distinct()
    )
    with_a = candidates.join(sets.withColumnRenamed("tid", "tid_a").withColumnRenamed("sh", "sh_a"), "tid_a")
    with_b = with_a.join(sets.withColumnRenamed("tid", "tid_b").withColumnRenamed("sh", "sh_b"), "tid_b")
    inter = F.size(F.array_intersect("sh_a", "sh_b"))
    union = F.size(F.array_union("sh_a", "sh_b"))
    similar = with_b.select("tid_a", "tid_b", (inter / union).alias("similarity")).where(
        F.col("similarity") >= F.lit(threshold)
    )
    names = distinct_texts.select("tid", "text")
    named = similar.join(names.withColumnRenamed("tid", "tid_a").withColumnRenamed("text", "t1"), "tid_a").join(
        names.withColumnRenamed("tid", "tid_b").withColumnRenamed("text", "t2"), "tid_b"
    )
    return named.select(
        F.least("t1", "t2").alias("text_a"), F.greatest("t1", "t2").alias("text_b"), "similarity"
    )
