"""Products ranked by their place in the network of products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.order_skus import pair_counts
from tillroll.session import work_dir


def product_network_rank(items: DataFrame, products: DataFrame, damping: float = 0.85, exactness: float = 1e-12) -> DataFrame:
    """Weighted PageRank of all products: product_id, partners, score; the scores add up to 1.

    Two products are linked by the number of orders that hold both, and a product
    passes its score on to its partners in proportion. ``partners`` counts them. What
    products without partners hold goes to all products alike.

    Links weigh the same in both directions, so the scores solve a symmetric system
    of equations, and conjugate gradients reach them in a few rounds. Each round is
    one join of the links with one number per product. It ends when the remaining
    error is ``exactness`` of the first one.
    """
    work_dir(items.sparkSession)
    products = products.select("product_id").distinct()
    known = items.select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("sku")).join(
        products.withColumnRenamed("product_id", "sku"), "sku")
    pairs = pair_counts(known).checkpoint()
    links = pairs.select(F.explode(F.array(F.struct(F.col("sku_a").alias("product_id"), F.col("sku_b").alias("partner"), "orders"),
                                           F.struct(F.col("sku_b").alias("product_id"), F.col("sku_a").alias("partner"), "orders"))).alias("l")).select("l.*")
    linked = links.groupBy("product_id").agg(F.count(F.lit(1)).alias("partners"), F.sum("orders").alias("orders")).checkpoint()
    n, connected = products.count(), linked.count()
    # A product without partners has this score; every other one has it and what its partners pass on.
    base = (1 - damping) / (n - damping * (n - connected)) if n else 0.0

    # With y = score / sqrt(orders), the equations are y - damping * S y = base / sqrt(orders), and S is symmetric.
    weight = linked.select(F.col("product_id").alias("partner"), F.col("orders").alias("all_orders"))
    links = (links.join(weight, "partner").join(linked.select("product_id", F.col("orders").alias("own_orders")), "product_id")
             .select("product_id", "partner", (F.col("orders") / F.sqrt(F.col("all_orders") * F.col("own_orders").cast("double"))).alias("s")).checkpoint())
    start = F.lit(base) / F.sqrt("orders")
    state = linked.select("product_id", F.lit(0.0).alias("y"), start.alias("error"), start.alias("step"))
    first = None
    while connected:
        passed = links.join(state.select(F.col("product_id").alias("partner"), "step"), "partner").groupBy("product_id").agg(F.sum(F.col("s") * F.col("step")).alias("passed"))
        state = state.join(passed, "product_id").withColumn("change", F.col("step") - damping * F.col("passed")).checkpoint()
        dot = lambda a, b: F.sum(F.col(a) * F.col(b))
        ee, sc, ec, cc = state.agg(dot("error", "error"), dot("step", "change"), dot("error", "change"), dot("change", "change")).first()
        first = first or ee
        if ee <= exactness ** 2 * first or not sc:
            break
        along = ee / sc
        left = max(0.0, ee - 2 * along * ec + along ** 2 * cc)
        error = F.col("error") - along * F.col("change")
        state = state.select("product_id", (F.col("y") + along * F.col("step")).alias("y"), error.alias("error"),
                             (error + left / ee * F.col("step")).alias("step"))
    scores = linked.join(state.select("product_id", "y"), "product_id").select("product_id", "partners", (F.col("y") * F.sqrt("orders")).alias("score"))
    return products.join(scores, "product_id", "left").select(
        "product_id", F.coalesce("partners", F.lit(0).cast("long")).alias("partners"), F.coalesce("score", F.lit(base)).alias("score"))
