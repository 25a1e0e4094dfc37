"""Mix sources to target weights by balanced sampling with the cube method.

Every document of a source gets the same rate, its source's target size over
its size. The whole part of the rate is taken as full repeats; the fraction is
an inclusion probability. The cube method turns the probabilities into 0 or 1
while it keeps two totals of the source in balance: documents and words.

The flight runs in blocks of documents of one source, so a source of any size
spreads over many tasks. A block leaves at most two documents undecided; these
meet in the next level's blocks, until each source has one block. There the last
fractions are settled by chance, and a few choices changed to meet the total.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Target size of each source, from one row (source, source_size) per source.

    Sources, ordered by code point with null last, take the weights in turn
    and share the total size by weight. No target is above ``most`` times its
    source's size: the excess goes to the other sources by weight, which leaves
    every source at ``min(most * size, level * weight)`` for one common level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]),
                     ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    room = F.col("source_size") * most
    rows = sizes.select("source", "source_size", w.alias("w")).withColumn("fills_at", room / F.col("w"))
    filled_before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    total = Window.partitionBy()
    level = ((F.sum("source_size").over(total) - F.coalesce(F.sum(room).over(filled_before), F.lit(0.0)))
             / F.sum("w").over(rest))
    # Sources fill up in this order. The level rises as long as they do and falls from then on: its peak is the common one.
    return rows.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("source_size") * most, F.max("level").over(total) * F.col("w")).alias("target"))


def _flight(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities along the null space of the two totals until at most two are fractional."""
    p = p.copy()
    draws = rng.random(len(p) + 3)
    active: list[int] = []
    for i in range(len(p)):
        if not 0.0 < p[i] < 1.0:
            continue
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = active
        # u keeps the document total (sum u = 0) and the word total (sum u * size = 0).
        u = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(u):
            u = (1.0, -1.0, 0.0)
        up = min(((1 - p[k]) if x > 0 else p[k]) / abs(x) for k, x in zip(active, u) if x)
        down = min((p[k] if x > 0 else (1 - p[k])) / abs(x) for k, x in zip(active, u) if x)
        step = up if draws[i] * (up + down) < down else -down
        for k, x in zip(active, u):
            q = p[k] + step * x
            p[k] = 0.0 if q < 1e-9 else 1.0 if q > 1 - 1e-9 else q
        active = [k for k in active if 0.0 < p[k] < 1.0]
    return p


def _land(p: np.ndarray, before: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Settle the last fractions by their own probability, then change single choices while the word total gets nearer."""
    p = np.where((p > 0) & (p < 1), rng.random(len(p)) < p, p).astype(float)
    free = (before > 0) & (before < 1)
    over = float(p @ size - before @ size)
    for _ in range(20):
        after = np.where(free, np.abs(over - np.where(p > 0, size, -size)), np.inf)
        i = int(after.argmin())
        if not after[i] < abs(over):
            break
        over -= size[i] if p[i] else -size[i]
        p[i] = 1 - p[i]
    return p


def _decide(last: bool, seed: int):
    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "size"]).reset_index(drop=True)
        rng = np.random.default_rng([seed, len(rows), int(rows["key"].iloc[0]) & 0x7FFFFFFFFFFFFFFF])
        before, size = rows["p"].to_numpy(float), rows["size"].to_numpy(float)
        p = _flight(before, size, rng)
        return rows.assign(p=_land(p, before, size, rng) if last else p)

    return decide


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = 3, block: int = BLOCK,
                seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, size (words of the text, null: 0), source, source_size,
    target (of its source) and taken (size times the repeats chosen, at most
    ``most``). Documents without words are taken 0 times. Rows that repeat a
    doc_id are separate documents. An empty table gives an empty result. The
    same rows always give the same choice.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = sized.checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    counts = sources.select(F.col("source").alias("s"), "n")
    plan = targets.join(counts, F.col("source").eqNullSafe(F.col("s"))).select(
        F.struct("source").alias("sid"), "source_size", "target", "n").checkpoint()
    largest = plan.agg(F.max("n")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    rows = sized.withColumn("sid", F.struct("source")).join(plan, "sid").select(
        "doc_id", "source", "size", "source_size", "target", "n",
        F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("p"), F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    settled, blocks = [], -(-largest // block)
    undecided = rows.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("n") / block)))
    while True:
        last = blocks <= 1
        decided = undecided.groupBy("source", F.expr("pmod(key, blocks)").alias("part")).applyInPandas(
            _decide(last, seed), undecided.schema).checkpoint()
        if last:
            settled.append(decided)
            break
        fractional = (F.col("p") > 0) & (F.col("p") < 1)
        settled.append(decided.where(~fractional))
        # Each block passed on two documents at most.
        undecided = decided.where(fractional).withColumn("blocks", F.greatest(F.lit(1), F.ceil(2 * F.col("blocks") / block)))
        blocks = -(-2 * blocks // block)
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "size", "source", "source_size", "target",
                      ((F.col("whole") + F.col("p").cast("long")) * F.col("size")).cast("long").alias("taken"))
