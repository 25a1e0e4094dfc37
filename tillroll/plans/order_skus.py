"""Order-to-SKU list jobs: explode, regroup, invert, counts and co-purchase pairs.

Input lines look like ``1042 sku7:sku311``. A line is split at single spaces:
field 0 is the order id text, field 1 the SKU list and further fields are
ignored. The list is split at ``:`` the way a JVM ``String.split`` does
(trailing empty tokens dropped, inner empty tokens kept). A line without
field 1 (only an id, or blank) is malformed and goes to quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import split_drop_trailing_empty, split_keep_empty
from tillroll.operators.lists import sorted_joined, text_prefix


@dataclass
class Parsed:
    """Result of a parsing job: the good rows and the quarantined lines (``value``, ``reason``)."""
    rows: DataFrame
    quarantine: DataFrame


def _split_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    parts = split_keep_empty(F.col(value), " ")
    return lines.select(F.col(value).alias("value"), F.get(parts, 0).alias("order_id"),
                        F.get(parts, 1).alias("_skus"))


def explode_order_skus(lines: DataFrame, value: str = "value") -> Parsed:
    """One ``(order_id, sku)`` row per listed SKU token, both as written."""
    split = _split_lines(lines, value)
    rows = (split.where(F.col("_skus").isNotNull())
            .select("order_id", F.explode(split_drop_trailing_empty(F.col("_skus"), ":")).alias("sku")))
    quarantine = (split.where(F.col("_skus").isNull())
                  .select("value", F.lit("no SKU list after the order id").alias("reason")))
    return Parsed(rows, quarantine)


def explode_order_skus_tagged(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per SKU token of a well-formed line and one row per malformed line, in one pass.

    Columns ``order_id``, ``sku``, ``value`` and ``reason`` (null on SKU rows);
    see :func:`tillroll.sinks.files.write_rows_and_quarantine`.
    """
    split = _split_lines(lines, value)
    malformed = F.col("_skus").isNull()
    tokens = F.when(malformed, F.array(F.lit(None).cast("string"))).otherwise(
        split_drop_trailing_empty(F.col("_skus"), ":"))
    return split.select("order_id", F.explode(tokens).alias("sku"), "value",
                        F.when(malformed, F.lit("no SKU list after the order id")).alias("reason"))


def regroup_order_skus(pairs: DataFrame) -> DataFrame:
    """One ``<order id> <sku>:<sku>...`` line per order, SKUs sorted, lines sorted by order id as text."""
    lists = sorted_joined(pairs, "order_id", "sku", ":", "skus", bucket=text_prefix("sku", 6))
    return (lists.orderBy("order_id")
            .select(F.concat(F.col("order_id"), F.lit(" "), F.col("skus")).alias("value")))


def invert_order_skus(pairs: DataFrame) -> DataFrame:
    """Inverted index: one ``<sku> <order id>:<order id>...`` line per SKU, sorted by SKU.

    A popular SKU lists a large share of all orders; its ids are sorted in
    buckets of a common prefix in parallel (see :mod:`tillroll.operators.lists`).
    """
    lists = sorted_joined(pairs, "sku", "order_id", ":", "orders", bucket=text_prefix("order_id", 3))
    return (lists.orderBy("sku")
            .select(F.concat(F.col("sku"), F.lit(" "), F.col("orders")).alias("value")))


def listed_skus(pairs: DataFrame) -> DataFrame:
    """Pairs with a non-empty SKU."""
    return pairs.where(F.col("sku") != "")


def sku_order_counts(pairs: DataFrame) -> DataFrame:
    """Per non-empty SKU: listings (tokens, repeats counted) and distinct orders listing it."""
    return (listed_skus(pairs).groupBy("sku")
            .agg(F.count(F.lit(1)).alias("listings"), F.countDistinct("order_id").alias("orders")))


def sku_pair_counts(pairs: DataFrame, split_above: int = 2000) -> DataFrame:
    """Per unordered pair of different SKUs bought together: the number of orders holding both."""
    return pair_counts(listed_skus(pairs), split_above)


def pair_counts(pairs: DataFrame, split_above: int = 2000) -> DataFrame:
    """:func:`sku_pair_counts` for any ``order_id`` and ``sku``, numbers included.

    Each order's SKU set is made distinct and joined with itself on the order
    id with ``sku_a < sku_b``; the work is proportional to the pairs that exist.
    An order whose set holds more than ``split_above`` SKUs is split: its SKUs
    are hashed into ``b = ceil(size / split_above)`` buckets, each side is
    repeated once per bucket of the other, and every pair of buckets is joined
    on its own key, so one join key holds about ``split_above`` SKUs per side.
    Ordinary orders have one bucket and are not repeated; both sides of the
    single self-join come from the same shuffle.
    """
    sets = pairs.select("order_id", "sku").distinct()
    sizes = sets.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(int(split_above)))).cast("int")
    sided = (sets.join(sizes, "order_id")
             .select("order_id", "sku", buckets.alias("_buckets"))
             .select("order_id", "sku", F.pmod(F.xxhash64("sku"), F.col("_buckets")).cast("int").alias("_own"),
                     F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_other")))
    a = sided.select("order_id", F.col("sku").alias("sku_a"), F.col("_own").alias("_bucket_a"),
                     F.col("_other").alias("_bucket_b"))
    b = sided.select("order_id", F.col("sku").alias("sku_b"), F.col("_own").alias("_bucket_b"),
                     F.col("_other").alias("_bucket_a"))
    return (a.join(b, ["order_id", "_bucket_a", "_bucket_b"]).where(F.col("sku_a") < F.col("sku_b"))
            .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders")))


def top_skus(pairs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most listed non-empty SKUs with their listing counts (ties by SKU text).

    Counts are exact: a partial count per task, one shuffle of at most one row
    per SKU and task, then a bounded top-n, so it is as cheap as a sketch.
    """
    return (listed_skus(pairs).groupBy("sku").agg(F.count(F.lit(1)).alias("listings"))
            .orderBy(F.desc("listings"), F.asc("sku")).limit(int(n))
            .select("sku", F.col("listings").cast("double").alias("approx_listings")))
