"""Graph jobs over the reviewer-product bipartite graph.

Both algorithms iterate DataFrame aggregations over the distinct
(user, product) edges and never materialise product-product pairs, whose
number grows with the square of a busy reviewer's products. Each iteration
is checkpointed to the session's reliable checkpoint folder, which cuts the
lineage so that a lost executor costs one iteration, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.components import connected_components
from reviewmart.session import checkpoint_root


def review_edges(lines: DataFrame) -> DataFrame:
    """Distinct (user_id, parent_asin) pairs with both set."""
    return (
        lines.where(F.col("user_id").isNotNull() & F.col("parent_asin").isNotNull())
        .select("user_id", "parent_asin")
        .distinct()
    )


def reviewer_product_components(lines: DataFrame) -> DataFrame:
    """Components of the graph of reviewers and the products they reviewed.

    One row per non-null product: component (its smallest product),
    component_products and component_users. A product whose reviews name no
    user is a component of its own.
    """
    edges = review_edges(lines).select(F.concat(F.lit("p"), "parent_asin").alias("a"), F.concat(F.lit("u"), "user_id").alias("b"))
    nodes = connected_components(edges)  # "p" sorts before "u", so a component is named by a product
    sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("node").startswith("p")).alias("component_products"), F.count_if(F.col("node").startswith("u")).alias("component_users"))
    linked = nodes.where(F.col("node").startswith("p")).join(sizes, "component").select(
        F.substring("node", 2, 2**31 - 1).alias("parent_asin"), F.substring("component", 2, 2**31 - 1).alias("component"), "component_products", "component_users")
    products = lines.where(F.col("parent_asin").isNotNull()).select("parent_asin").distinct()
    return products.join(linked, "parent_asin", "left").select(
        "parent_asin", F.coalesce("component", "parent_asin").alias("component"),
        F.coalesce("component_products", F.lit(1)).cast("long").alias("component_products"),
        F.coalesce("component_users", F.lit(0)).cast("long").alias("component_users"))


def co_review_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, max_iterations: int = 300) -> DataFrame:
    """PageRank of products in the graph where w(a, b) counts the users who
    reviewed both a and b (a != b).

    With d_u the number of products user u reviewed, the out-weight of a is
    W(a) = sum over its users of (d_u - 1). Nodes are the products with W > 0.
    As w is symmetric, the shares x(a) = rank(a) / W(a) solve a symmetric
    system, W(b) x(b) - damping * sum over a of w(a, b) x(a) = (1 - damping) / N,
    which conjugate gradients solve in few steps. The sum is, over the users u
    of b, S_u - x(b), where S_u sums x over u's products, so a step costs two
    aggregations of the edges whatever the users' activity. The edges are kept
    by product and by user, so that only these sums are exchanged.
    The ranks' errors add up to less than ``tolerance``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    users = edges.groupBy("user_id").agg(F.count("*").alias("d_u")).where("d_u > 1").withColumn("u", F.monotonically_increasing_id()).checkpoint()
    weighted = edges.join(users, "user_id")
    products = weighted.groupBy("parent_asin").agg(F.sum(F.col("d_u") - 1).cast("double").alias("w"), F.count("*").alias("users"))
    products = products.withColumn("p", F.monotonically_increasing_id()).checkpoint()
    n, total = products.agg(F.count("*"), F.sum("w")).first()
    if n == 0:
        return products.select("parent_asin", F.lit(0.0).alias("rank"))
    links = weighted.join(products.select("parent_asin", "p"), "parent_asin").select("p", "u").checkpoint()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_product, by_user = (links.repartition(parts, side).persist() for side in ("p", "u"))

    # Ranks in proportion to W are close, and exact without damping. ``rest`` is what each equation still lacks.
    start = F.lit((1 - damping) / n) - F.lit((1 - damping) / total) * F.col("w")
    state = products.select("p", "w", "users", F.lit(1.0 / total).alias("x"), start.alias("rest"), (start / F.col("w")).alias("way"))
    lacking, square = state.agg(F.sum(F.abs("rest")), F.sum(F.col("rest") * F.col("rest") / F.col("w"))).first()
    for _ in range(max_iterations):
        if lacking < tolerance * (1 - damping):
            break
        sums = by_product.join(state.select("p", "way"), "p").groupBy("u").agg(F.sum("way").alias("s"))
        inflow = by_user.join(sums, "u").groupBy("p").agg(F.sum("s").alias("s"))
        change = F.col("w") * F.col("way") - damping * (F.col("s") - F.col("users") * F.col("way"))
        state = state.join(inflow, "p").withColumn("change", change).drop("s").checkpoint()
        far = square / state.agg(F.sum(F.col("way") * F.col("change"))).first()[0]
        state = state.withColumns({"x": F.col("x") + far * F.col("way"), "rest": F.col("rest") - far * F.col("change")}).drop("change")
        before = square
        lacking, square = state.agg(F.sum(F.abs("rest")), F.sum(F.col("rest") * F.col("rest") / F.col("w"))).first()
        state = state.withColumn("way", F.col("rest") / F.col("w") + square / before * F.col("way"))
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} steps")
    by_product.unpersist()
    by_user.unpersist()
    return products.select("parent_asin", "p").join(state, "p").select("parent_asin", (F.col("x") * F.col("w")).alias("rank"))
