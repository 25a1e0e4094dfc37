"""Device log jobs: parsing, brand lookup and per-device / per-model statistics.

See :mod:`tillroll.functions.devicelog` for the line format. Two parse levels
exist: the *device* level needs three fields (model and device id), the
*typed* level needs exactly fourteen fields that all convert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import millis_of, minute_number
from tillroll.functions.devicelog import (FIELDS, METRICS, NOT_FOUND, model_code,
                                          short_line_reason, typed_columns, typed_reason, with_fields)
from tillroll.operators import bounded_broadcast
from tillroll.plans.order_skus import Parsed


def parse_device_log(lines: DataFrame, value: str = "value") -> Parsed:
    """Raw line, device id and model of every line with at least three fields."""
    parsed = with_fields(lines, value).withColumn("_reason", short_line_reason(F.col("_fields")))
    rows = parsed.where(F.col("_reason").isNull()).select(
        F.col(value).alias("value"), F.get("_fields", 2).alias("device_id"), F.get("_fields", 1).alias("model"))
    quarantine = parsed.where(F.col("_reason").isNotNull()).select(
        F.col(value).alias("value"), F.col("_reason").alias("reason"))
    return Parsed(rows, quarantine)


def parse_device_log_tagged(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line once: ``value``, ``device_id``, ``model`` and ``reason`` (null for a well-formed line)."""
    fields = F.col("_fields")
    return with_fields(lines, value).select(F.col(value).alias("value"), F.get(fields, 2).alias("device_id"),
                        F.get(fields, 1).alias("model"), short_line_reason(fields).alias("reason"))


def lookup_brands_tagged(lines: DataFrame, model_brands: DataFrame) -> DataFrame:
    """Every line once with its brand lookup (``device_id``, ``model``, ``model_code``, ``brand``),
    the raw ``value`` and ``reason`` (null for a well-formed line)."""
    tagged = with_model_code(parse_device_log_tagged(lines))
    return (tagged.join(brand_table(model_brands), "model_code", "left")
            .select("device_id", "model", "model_code", F.coalesce(F.col("brand"), F.lit(NOT_FOUND)).alias("brand"),
                    "value", "reason"))


def device_ids(lines: DataFrame) -> Parsed:
    parsed = parse_device_log(lines)
    return Parsed(parsed.rows.select("device_id"), parsed.quarantine)


def search_device_log(lines: DataFrame, needle: str = "4000") -> Parsed:
    """Device id and model of every line whose raw text contains ``needle`` anywhere (case-sensitive)."""
    parsed = parse_device_log(lines.where(F.col("value").contains(needle)))
    return Parsed(parsed.rows.select("device_id", "model"), parsed.quarantine)


def search_device_log_tagged(lines: DataFrame, needle: str = "4000") -> DataFrame:
    """Matching lines once each: ``device_id``, ``model``, ``value`` and ``reason`` (null when well-formed)."""
    return parse_device_log_tagged(lines.where(F.col("value").contains(needle)))


def device_log_typed(lines: DataFrame, value: str = "value") -> Parsed:
    """The fourteen typed fields of every well-formed line; everything else to quarantine with a reason."""
    parsed = with_fields(lines, value).withColumn("_reason", typed_reason(F.col("_fields")))
    rows = parsed.where(F.col("_reason").isNull()).select(*typed_columns(F.col("_fields")))
    quarantine = parsed.where(F.col("_reason").isNotNull()).select(
        F.col(value).alias("value"), F.col("_reason").alias("reason"))
    return Parsed(rows, quarantine)


def device_log_typed_tagged(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line once: the fourteen typed fields, the raw ``value`` and ``reason`` (null when well-formed)."""
    parsed = with_fields(lines, value)
    return parsed.select(*typed_columns(F.col("_fields")), F.col(value).alias("value"),
                         typed_reason(F.col("_fields")).alias("reason"))


def brand_table(model_brands: DataFrame) -> DataFrame:
    """One brand per model code, measured and broadcast when small (it is a fixed lookup table)."""
    unique = model_brands.groupBy("model_code").agg(F.array_min(F.collect_set("brand")).alias("brand"))
    return bounded_broadcast(unique)


def with_model_code(rows: DataFrame) -> DataFrame:
    return rows.withColumn("model_code", model_code(F.col("model")))


def lookup_brands(parsed_rows: DataFrame, model_brands: DataFrame) -> DataFrame:
    """Attach the brand of the exactly equal model code, else ``Record not found``."""
    coded = with_model_code(parsed_rows)
    return (coded.join(brand_table(model_brands), "model_code", "left")
            .select("device_id", "model", "model_code",
                    F.coalesce(F.col("brand"), F.lit(NOT_FOUND)).alias("brand")))


def model_codes(model_brands: DataFrame) -> DataFrame:
    return model_brands.select("model_code")


def distinct_brands(model_brands: DataFrame) -> DataFrame:
    return model_brands.select("brand").distinct()


def device_brand_counts(parsed_rows: DataFrame, model_brands: DataFrame) -> DataFrame:
    return (lookup_brands(parsed_rows, model_brands).groupBy("brand")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("device_id").alias("devices")))


def unknown_model_codes(parsed_rows: DataFrame, model_brands: DataFrame) -> DataFrame:
    """Model codes of the log with no exactly equal code in the lookup table (null is one code)."""
    known = brand_table(model_brands).select("model_code")
    return (with_model_code(parsed_rows).join(known, "model_code", "left_anti")
            .groupBy("model_code")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("device_id").alias("devices")))


def device_daily_active(typed: DataFrame) -> DataFrame:
    return (typed.groupBy(F.to_date("logged_at").alias("day"), "model")
            .agg(F.countDistinct("device_id").alias("devices"), F.count(F.lit(1)).alias("lines")))


def device_metric_stats(typed: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("lines"), F.min("metric_1").alias("min_metric_1"),
            F.max("metric_1").alias("max_metric_1")]
    aggs += [F.avg(m).alias(f"avg_{m}") for m in METRICS]
    return typed.groupBy("model").agg(*aggs)


def device_last_seen(typed: DataFrame) -> DataFrame:
    """First and last log time, line count and the model at the last time, per device.

    All aggregates combine inside each task before the shuffle, so a device
    that writes a large share of all lines ships one row per task. The model
    at the last time (greatest text among ties) is the maximum of
    ``(logged_at, model)``, which Spark computes with a sort-based aggregate.
    """
    latest = F.max(F.struct("logged_at", "model"))
    return (typed.groupBy("device_id")
            .agg(F.min("logged_at").alias("first_seen"), latest.alias("_latest"),
                 F.count(F.lit(1)).alias("lines"))
            .select("device_id", "first_seen", F.col("_latest.logged_at").alias("last_seen"), "lines",
                    F.col("_latest.model").alias("last_model")))


def device_sessions(typed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each device: runs of log lines with no gap longer than ``gap_minutes``.

    One row per session: device_id, session_start, session_end (first and
    last log time), lines, and duration_seconds. A new session starts when a
    line comes more than ``gap_minutes`` after the device's previous line.

    Lines are first reduced to one row per device and minute (first time, last
    time, count) with hash aggregates that combine inside each task. No gap
    longer than a minute fits inside a minute, so session breaks are found
    exactly between consecutive minutes; the per-device window then holds at
    most one row per calendar minute, however many lines a device writes.
    """
    if gap_minutes < 1:
        raise ValueError("gap_minutes must be at least 1")
    minutes = (typed.groupBy("device_id", minute_number(F.col("logged_at")).alias("_minute"))
               .agg(F.min("logged_at").alias("_first"), F.max("logged_at").alias("_last"),
                    F.count(F.lit(1)).alias("_lines")))
    order = Window.partitionBy("device_id").orderBy("_minute")
    gap_ms = F.lit(int(gap_minutes) * 60_000)
    previous_last = F.lag(millis_of(F.col("_last"))).over(order)
    starts = F.when(previous_last.isNull(), F.lit(1)).when(
        millis_of(F.col("_first")) - previous_last > gap_ms, F.lit(1)).otherwise(F.lit(0))
    numbered = (minutes.withColumn("_start", starts)
                .withColumn("_session", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("device_id", "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_lines").alias("lines"))
            .select("device_id", "session_start", "session_end", "lines",
                    F.floor((millis_of(F.col("session_end")) - millis_of(F.col("session_start"))) / 1000)
                    .cast("long").alias("duration_seconds")))


def device_model_changes(typed: DataFrame) -> DataFrame:
    """Every change of a device's model between consecutive log lines.

    Lines of a device are ordered by log time, then model text (so lines of
    the same second have a fixed order). One row per line whose model differs
    from the previous line's: device_id, changed_at (that line's time),
    from_model and to_model.

    Changes inside a minute are found with a window over one device and
    minute; changes across minutes compare each minute's first model with the
    previous minute's last model, in a window that holds at most one row per
    calendar minute of a device, however many lines the device writes.
    """
    lines = typed.select("device_id", "logged_at", "model", minute_number(F.col("logged_at")).alias("_minute"))
    in_minute = Window.partitionBy("device_id", "_minute").orderBy("logged_at", "model")
    whole_minute = in_minute.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = lines.select(
        "device_id", "_minute", "logged_at", "model",
        F.lag("model").over(in_minute).alias("_previous"),
        F.first("model").over(whole_minute).alias("_first_model"),
        F.last("model").over(whole_minute).alias("_last_model"),
        F.min("logged_at").over(whole_minute).alias("_first_at"))
    inside = (marked.where(F.col("_previous").isNotNull() & (F.col("_previous") != F.col("model")))
              .select("device_id", F.col("logged_at").alias("changed_at"), F.col("_previous").alias("from_model"),
                      F.col("model").alias("to_model")))
    minutes = marked.select("device_id", "_minute", "_first_at", "_first_model", "_last_model").distinct()
    across_minutes = Window.partitionBy("device_id").orderBy("_minute")
    across = (minutes.withColumn("_before", F.lag("_last_model").over(across_minutes))
              .where(F.col("_before").isNotNull() & (F.col("_before") != F.col("_first_model")))
              .select("device_id", F.col("_first_at").alias("changed_at"), F.col("_before").alias("from_model"),
                      F.col("_first_model").alias("to_model")))
    return inside.unionByName(across)


def approx_devices_per_model(parsed_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct device ids per model (about ``rsd`` relative error)."""
    return (parsed_rows.groupBy("model")
            .agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("approx_devices")))


__all__ = ["FIELDS", "parse_device_log", "device_ids", "search_device_log", "device_log_typed",
           "lookup_brands", "model_codes", "distinct_brands", "device_brand_counts",
           "unknown_model_codes", "device_daily_active", "device_metric_stats", "device_last_seen",
           "device_sessions", "device_model_changes", "approx_devices_per_model"]
