"""Account exports: one state, every state to its own folder, and a per-state summary."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll import schemas
from tillroll.functions.money import cents, exact_sum
from tillroll.functions.text import plain_path_segment
from tillroll.sinks.files import publish_partitions, write_files

ACCOUNT_COLUMNS = schemas.ACCOUNTS.fieldNames()


class BadStateError(ValueError):
    """The state cannot name exactly one folder."""


def check_state(state: str | None) -> str:
    """Return ``state`` if it is one plain path segment, else raise :class:`BadStateError`."""
    if (not state or "/" in state or "\\" in state or state in (".", "..") or state != state.strip()
            or any(ord(ch) < 32 for ch in state)):
        raise BadStateError(f"state {state!r} is not one plain path segment")
    return state


def accounts_in_state(accounts: DataFrame, state: str) -> DataFrame:
    """Accounts whose state equals ``state`` exactly (case and spaces matter, null never matches)."""
    return accounts.where(F.col("state") == F.lit(state)).select(*ACCOUNT_COLUMNS)


def export_accounts_in_state(accounts: DataFrame, base: str, state: str) -> str:
    """Write the state's accounts as Parquet to ``<base>/<state>``, replacing only that folder."""
    out = f"{base.rstrip('/')}/{check_state(state)}"
    write_files(accounts_in_state(accounts, state), out, "parquet", "snappy")
    return out


def accounts_state_summary(accounts: DataFrame) -> DataFrame:
    """Accounts, open accounts and exact total balance (half up to cents, null if none) per state."""
    return (accounts.groupBy("state")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.count(F.when(F.col("closed_at").isNull(), F.lit(1))).alias("open_accounts"),
                 exact_sum("balance").alias("_total"))
            .select("state", "accounts", "open_accounts", cents(F.col("_total")).alias("total_balance")))


def export_accounts_by_state(accounts: DataFrame, base: str, staging: str, quarantine: str) -> list[str]:
    """Write every state's accounts to its own folder ``<base>/<state>``, replacing each.

    All accounts are written once, below ``staging``, partitioned by the folder
    they belong to; the finished folders then move into place, and those they
    replace are set aside. Accounts whose state cannot name a folder go to
    ``quarantine``. Returns the folders written.
    """
    spark = accounts.sparkSession
    folder = F.when(F.coalesce(plain_path_segment(F.col("state")), F.lit(False)), F.col("state"))
    # Few files per state, also where many tasks hold its accounts; a large state has several.
    dealt = accounts.select(*ACCOUNT_COLUMNS).withColumn("_folder", folder).hint("rebalance", "_folder")
    run = write_files(dealt, f"{staging.rstrip('/')}/{uuid.uuid4().hex[:12]}", "parquet", "snappy", partition_by=["_folder"])
    staged_schema = StructType(schemas.ACCOUNTS.fields + [StructField("_folder", StringType(), True)])
    staged = spark.read.schema(staged_schema).parquet(run)
    write_files(staged.where(F.col("_folder").isNull()).select(*ACCOUNT_COLUMNS), quarantine, "parquet", "snappy")
    return publish_partitions(accounts, run, "_folder", base)


def read_exported_states(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The union of exported state folders read back, all eleven columns."""
    if not folders:
        return spark.createDataFrame([], schemas.ACCOUNTS)
    # Paths are patterns to the reader; a state such as ``C*`` names one folder.
    exact = [re.sub(r"([*?{}\[\]\\])", r"\\\1", f) for f in folders]
    return spark.read.schema(schemas.ACCOUNTS).parquet(*exact).select(*ACCOUNT_COLUMNS)


def accounts_active_by_month(accounts: DataFrame) -> DataFrame:
    """Accounts opened, closed and active in every month between the first and last such event.

    An account is active from the month it was created up to the month before
    it was closed. Each account becomes at most two changes, which are summed
    per month before anything is put in order.
    """
    month = lambda c: F.trunc(c, "month")
    opened, closed = month("created_at"), month("closed_at")
    lasted = F.coalesce(closed > opened, F.lit(False)) | closed.isNull()
    change = lambda at, o, c, a: F.struct(at.alias("at"), F.lit(o).alias("opened"), F.lit(c).alias("closed"), a.cast("int").alias("change"))
    per_month = (accounts.select(F.explode(F.array(
        change(opened, 1, 0, F.when(lasted, 1).otherwise(0)),
        change(closed, 0, 1, F.when(closed > opened, -1).otherwise(0)))).alias("e"))
        .select("e.*").where(F.col("at").isNotNull())
        .groupBy("at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.sum("change").alias("change")))
    months = per_month.agg(F.min("at").alias("a"), F.max("at").alias("b")).where(F.col("a").isNotNull()).select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("at"))
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    return months.join(per_month, "at", "left").select(
        F.date_format("at", "yyyy-MM").alias("month"), F.coalesce("opened", F.lit(0)).alias("opened"),
        F.coalesce("closed", F.lit(0)).alias("closed"), F.sum(F.coalesce("change", F.lit(0))).over(so_far).alias("active"))
