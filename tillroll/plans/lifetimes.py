"""How long accounts stay open, with accounts that are still open counted for as long as they were seen."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def account_lifetimes(accounts: DataFrame) -> DataFrame:
    """Share of accounts still open after each month of life, per state (Kaplan-Meier estimate).

    An account's age is counted in calendar months, up to the month it was closed
    or, if it is open, to the latest month in which any account was created or
    closed. Accounts closed before they were created are left out. One row per state
    as stored and month of life up to the state's oldest account: state,
    month_of_life, at_risk (accounts of at least that age), closed (of them, those
    closed at that age) and share_open.
    """
    month = lambda c: F.year(c) * 12 + F.month(c)
    counts = accounts.groupBy("state", month("created_at").alias("opened"), month("closed_at").alias("ended")).agg(F.count(F.lit(1)).alias("n"))
    latest = counts.agg(F.max(F.greatest("opened", "ended"))).first()[0]
    ages = (counts.select("state", (F.coalesce("ended", F.lit(latest)) - F.col("opened")).cast("int").alias("month_of_life"), "n",
                          F.when(F.col("ended").isNotNull(), F.col("n")).otherwise(0).alias("closed"))
            .where("month_of_life >= 0"))
    # Months in which no account left are rows too.
    every = ages.groupBy("state").agg(F.max("month_of_life").alias("last")).select(
        "state", F.explode(F.sequence(F.lit(0), "last")).alias("month_of_life"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("closed"))
    life = Window.partitionBy("state").orderBy("month_of_life")  # one row a month
    return (ages.unionByName(every).groupBy("state", "month_of_life").agg(F.sum("n").alias("n"), F.sum("closed").alias("closed"))
            .withColumn("at_risk", F.sum("n").over(life.rowsBetween(0, Window.unboundedFollowing)))
            .select("state", "month_of_life", "at_risk", "closed",
                    F.product(1 - F.col("closed") / F.col("at_risk")).over(life.rowsBetween(Window.unboundedPreceding, 0)).alias("share_open")))


def chi_square_tail(x: float, degrees: int) -> float:
    """Chance that a chi-square value of so many degrees of freedom is at least ``x``."""
    if x <= 0 or degrees < 1:
        return 1.0
    half, a = x / 2, degrees % 2 / 2
    chance = math.erfc(math.sqrt(half)) if a else 0.0
    while a < degrees / 2:
        chance += math.exp(a * math.log(half) - half - math.lgamma(a + 1))
        a += 1
    return min(1.0, chance)


def lifetimes_differ(lifetimes: DataFrame) -> DataFrame:
    """Log-rank test of the states in ``lifetimes``: chi_square, degrees_of_freedom, p_value.

    A small p_value means that the states' accounts hardly close at one common rate.
    The table has one row per state and month, so the test itself runs on the Spark driver.
    """
    rows = lifetimes.select("state", "month_of_life", "at_risk", "closed").collect()
    states = {s: i for i, s in enumerate({r["state"] for r in rows})}
    at_risk, closed = np.zeros((2, max((r["month_of_life"] + 1 for r in rows), default=0), len(states)))
    for r in rows:
        at_risk[r["month_of_life"], states[r["state"]]] = r["at_risk"]
        closed[r["month_of_life"], states[r["state"]]] = r["closed"]
    total, ended = at_risk.sum(1), closed.sum(1)
    share = at_risk / np.maximum(total, 1)[:, None]
    expected = (share * ended[:, None]).sum(0)
    spread = ended * (total - ended) / np.maximum(total - 1, 1)
    variance = np.diag(spread @ share) - (share * spread[:, None]).T @ share
    off = closed.sum(0) - expected
    degrees = max(0, int((expected > 0).sum()) - 1)
    chi_square = float(off @ np.linalg.pinv(variance, hermitian=True) @ off) if degrees else 0.0
    return lifetimes.sparkSession.createDataFrame([(chi_square, degrees, chi_square_tail(chi_square, degrees))],
                                                  "chi_square double, degrees_of_freedom int, p_value double")
