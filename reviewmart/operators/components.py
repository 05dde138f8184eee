"""Connected components of a graph given as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.session import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node id that each node is connected to: columns node, component.

    Alternates two steps that keep the components and turn them into stars:
    every node's larger neighbours, then its smaller ones, are linked to its
    smallest neighbour. The number of rounds grows with the logarithm of the
    longest path. Each round is checkpointed. Rows with a null id and loops
    link nothing; nodes occur in the result only if they have a link.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v")
    links = links.distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        links = small.select("e.*").where("u <> v").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v"), F.col("v")).distinct())
