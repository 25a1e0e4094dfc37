"""Accounts and shop customers that are probably one person, though no common id links them.

Names, address and place are compared, and each agreement counts by how much it
tells: how often it occurs between the same person's records, against how often
chance brings it about (Fellegi-Sunter). Chance is measured on pairs picked at
random. How the same person's records agree is learned from the candidates by
expectation maximisation, so no labelled pairs are needed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import bounded_broadcast
from tillroll.session import work_dir

FIELDS = ["first_name", "last_name", "address", "city", "state", "zipcode"]
COMPARED = ["first_name", "last_name", "address", "place"]
# Levels of agreement. 0: one side is null, which speaks neither for nor against.
UNKNOWN, DIFFERENT, NEAR, EQUAL = range(4)
# Random pairs that show how often strangers agree.
CHANCE_PAIRS = 200_000


def people(df: DataFrame, id_column: str, columns: Sequence[str]) -> DataFrame:
    """``id`` and ``FIELDS`` of every row, from the given columns in this order; case and outer white space are dropped."""
    return df.select(F.col(id_column).alias("id"), *(
        F.nullif(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), F.lit("")).alias(f) for f, c in zip(FIELDS, columns)))


def blocks() -> list[list[Column]]:
    """What two records must share to be compared: one of these combinations.

    An error in one field leaves one of them intact, also if the house number or the
    street is wrong.
    """
    number, street = F.regexp_extract("address", r"\d+", 0), F.regexp_replace("address", r"[\d\s]+", "")
    return [[F.col("address"), F.col("last_name")], [F.col("address"), F.col("first_name")], [F.col("address"), F.col("zipcode")],
            [F.col("first_name"), F.col("last_name"), number], [F.col("first_name"), F.col("last_name"), street]]


def _key(name: str, parts: Sequence[Column]) -> Column:
    """A hash of the parts; null if one is missing."""
    return F.when(reduce(Column.__and__, (p.isNotNull() for p in parts)), F.xxhash64(F.lit(name), *parts))


def agreement(a: str, b: str) -> list[Column]:
    """Levels of agreement of two records, for each of ``COMPARED``."""
    def text(field: str) -> Column:
        x, y = F.col(f"{a}.{field}"), F.col(f"{b}.{field}")
        # One error, and one more in long texts.
        near = F.when(F.length(x) < 12, F.levenshtein(x, y, 1)).otherwise(F.levenshtein(x, y, 2)) >= 0
        return F.when(x.isNull() | y.isNull(), UNKNOWN).when(x == y, EQUAL).when(near, NEAR).otherwise(DIFFERENT)

    zips, cities = (F.col(f"{a}.{f}") == F.col(f"{b}.{f}") for f in ("zipcode", "city"))
    place = F.when(zips, EQUAL).when(cities, NEAR).when(zips.isNull() & cities.isNull(), UNKNOWN).otherwise(DIFFERENT)
    return [*(text(f).alias(f) for f in COMPARED[:3]), place.alias("place")]


def candidates(a: DataFrame, b: DataFrame, crowded: int) -> DataFrame:
    """Pairs of records that share a block, once each: a_id, b_id and their agreement.

    A block with more than ``crowded`` pairs is split by city, by postcode and by state
    and street; its pairs need to agree on one of these too.
    """
    def keyed(df: DataFrame) -> DataFrame:
        finer = [[F.col("city")], [F.col("zipcode")], [F.col("state"), F.regexp_replace("address", r"\d+", "")]]
        block = [F.struct(_key(f"{i}", parts).alias("key"), F.array(*(_key(f"{i}.{j}", [*parts, *more]) for j, more in enumerate(finer))).alias("finer"))
                 for i, parts in enumerate(blocks())]
        return df.select(F.struct("*").alias("person"), F.explode(F.array(*block)).alias("block")).select(
            "person", "block.key", "block.finer").where(F.col("key").isNotNull())

    left, right = keyed(a), keyed(b)
    size = lambda df, n: df.groupBy("key").agg(F.count(F.lit(1)).alias(n))
    large = bounded_broadcast(size(left, "n").join(size(right, "m"), "key").where(F.col("n") * F.col("m") > crowded).select("key", F.lit(True).alias("large")).checkpoint())
    final = lambda df, side: df.join(large, "key", "left").select(
        F.col("person").alias(side), F.explode(F.when(F.col("large"), F.col("finer")).otherwise(F.array("key"))).alias("key")).where(F.col("key").isNotNull())
    return final(left, "a").join(final(right, "b"), "key").select(F.col("a.id").alias("a_id"), F.col("b.id").alias("b_id"), *agreement("a", "b")).distinct()


def chance_agreement(a: DataFrame, b: DataFrame, n_a: int, n_b: int) -> list[dict[int, float]]:
    """How often each level occurs between two records picked at random, per compared field."""
    times = max(1, round(CHANCE_PAIRS / n_a))
    place = lambda *c: F.pmod(F.xxhash64(*c), F.lit(n_b))
    some = a.where(F.pmod(F.xxhash64("id", F.lit("chance")), F.lit(n_a)) < CHANCE_PAIRS)
    some = some.select(F.struct("*").alias("a"), F.explode(F.sequence(F.lit(1), F.lit(times))).alias("time"))
    pairs = some.withColumn("at", place("a.id", "time")).join(b.select(F.struct("*").alias("b"), place("id").alias("at")), "at")
    counts = pairs.groupBy(*agreement("a", "b")).count().collect()  # one row a pattern
    return [_shares(counts, f, 0.5) for f in COMPARED]


def _shares(counts, field: str, spare: float) -> dict[int, float]:
    seen = Counter({level: spare for level in (DIFFERENT, NEAR, EQUAL)})
    for row in counts:
        if row[field] != UNKNOWN:
            seen[row[field]] += row["count"]
    return {level: n / seen.total() for level, n in seen.items()}


def match_probabilities(patterns: dict[tuple, int], chance: Sequence[dict[int, float]], all_pairs: int) -> dict[tuple, float]:
    """Probability that a pair is one person, for each pattern of agreement among the candidates."""
    same = [{DIFFERENT: 0.02, NEAR: 0.08, EQUAL: 0.9} for _ in chance]
    share, found = 0.1 * sum(patterns.values()) / all_pairs, {}
    for _ in range(200):
        before = found
        ratio = lambda p: prod(s[level] / c[level] for s, c, level in zip(same, chance, p) if level != UNKNOWN)
        found = {p: 1 / (1 + (1 - share) / (share * ratio(p))) for p in patterns}
        weights = [{"count": found[p] * n, **dict(zip(COMPARED, p))} for p, n in patterns.items()]
        same = [_shares(weights, f, 0.01) for f in COMPARED]
        share = min(0.5, max(1e-3, sum(w["count"] for w in weights)) / all_pairs)
        if before and max(abs(found[p] - before[p]) for p in found) < 1e-9:
            break
    return found


def same_person_candidates(accounts: DataFrame, customers: DataFrame, above: float = 0.5, crowded: int = 1_000_000) -> DataFrame:
    """Pairs of an account and a customer that are one person with a probability over ``above``: account_id, customer_id, probability."""
    spark = accounts.sparkSession
    work_dir(spark)
    a = people(accounts, "account_id", FIELDS)
    b = people(customers, "customer_id", ["customer_fname", "customer_lname", "customer_street", "customer_city", "customer_state", "customer_zipcode"])
    n_a, n_b = a.count(), b.count()
    pairs = candidates(a, b, crowded).checkpoint()
    patterns = {tuple(r[f] for f in COMPARED): r["count"] for r in pairs.groupBy(*COMPARED).count().collect()}
    result = "account_id long, customer_id long, probability double"
    if not patterns:
        return spark.createDataFrame([], result)
    found = match_probabilities(patterns, chance_agreement(a, b, n_a, n_b), n_a * n_b)
    likely = spark.createDataFrame([(*p, x) for p, x in found.items() if x > above], ", ".join(f"{f} int" for f in COMPARED) + ", probability double")
    return pairs.join(F.broadcast(likely), COMPARED).select(F.col("a_id").alias("account_id"), F.col("b_id").alias("customer_id"), "probability")


def share_found(found: DataFrame, known: DataFrame) -> DataFrame:
    """How many of the ``known`` pairs of account_id and customer_id are among those found: known, found, share."""
    ids = ["account_id", "customer_id"]
    hits = known.select(*ids).distinct().join(found.select(*ids, F.lit(1).alias("hit")), ids, "left")
    return hits.agg(F.count(F.lit(1)).alias("known"), F.count("hit").alias("found")).withColumn("share", F.try_divide("found", "known"))
