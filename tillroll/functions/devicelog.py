"""Parsing of device log lines.

A line holds fourteen comma-separated fields, for example::

    2014-02-03:04:05:06, Corvid C2X, 5f0c2a9e-..., 12, 7, 44, 3, 90, 1, TRUE, enabled, disabled, 41.250000, -3.700000

Some lines are wrapped in one pair of double quotes. Parsing removes that pair,
splits at commas and trims spaces from every field. Field 1 is the model and
field 2 the device id, so a line needs at least three fields to name a device;
the fully typed form needs exactly fourteen fields that all convert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import split_keep_empty, strip_enclosing_quotes

# Names of the fourteen fields, in line order.
FIELDS = [
    "logged_at", "model", "device_id",
    "metric_1", "metric_2", "metric_3", "metric_4", "metric_5", "metric_6",
    "flag", "status_1", "status_2", "latitude", "longitude",
]
METRICS = [f"metric_{i}" for i in range(1, 7)]
TYPED_COLUMNS = FIELDS

# Brand given to a model code the lookup table does not know.
NOT_FOUND = "Record not found"


def log_fields(value: Column) -> Column:
    """Trimmed comma-separated fields of a line, after removing enclosing quotes."""
    return F.transform(split_keep_empty(strip_enclosing_quotes(value), ","), lambda f: F.trim(f))


def model_code(model: Column) -> Column:
    """The part of ``model`` after its first space, as is; null when there is no space."""
    pos = F.instr(model, " ")
    return F.when(pos > 0, model.substr(pos + 1, F.length(model)))


def with_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_fields`` (the parsed fields) to a DataFrame of raw lines.

    The one-element explode keeps the optimizer from copying the split into
    every later use of a field, so each line is split once.
    """
    return lines.select("*", F.explode(F.array(log_fields(F.col(value)))).alias("_fields"))


def device_columns(fields: Column) -> list[Column]:
    return [F.get(fields, 2).alias("device_id"), F.get(fields, 1).alias("model")]


def short_line_reason(fields: Column) -> Column:
    """Why a line cannot name a device (null when it can)."""
    return F.when(F.size(fields) < 3, F.concat(F.lit("fewer than 3 fields: "), F.size(fields).cast("string")))


def logged_at_of(text: Column) -> Column:
    """``yyyy-MM-dd:HH:mm:ss`` text as a ``timestamp_ntz``; null unless it has exactly that shape and is valid."""
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2}:\d{2}:\d{2}:\d{2}$")
    return F.when(shaped, F.concat(text.substr(1, 10), F.lit(" "), text.substr(12, 8)).try_cast("timestamp_ntz"))


def _decimal(text: Column) -> Column:
    """A plain decimal number; null for any other spelling a cast would take, such as ``NaN``, ``1d`` or ``0x1p3``."""
    return F.when(text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), text.try_cast("double"))


def _flag(text: Column) -> Column:
    lowered = F.lower(text)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def typed_values(fields: Column) -> dict[str, Column]:
    """The fourteen typed values of a parsed line, by name (null where a field does not convert)."""
    values = {
        "logged_at": logged_at_of(F.get(fields, 0)),
        "model": F.get(fields, 1),
        "device_id": F.get(fields, 2),
    }
    for i, name in enumerate(METRICS):
        values[name] = F.get(fields, 3 + i).try_cast("int")
    values["flag"] = _flag(F.get(fields, 9))
    values["status_1"] = F.get(fields, 10)
    values["status_2"] = F.get(fields, 11)
    values["latitude"] = _decimal(F.get(fields, 12))
    values["longitude"] = _decimal(F.get(fields, 13))
    return values


def typed_columns(fields: Column) -> list[Column]:
    values = typed_values(fields)
    return [values[name].alias(name) for name in FIELDS]


def typed_reason(fields: Column) -> Column:
    """Why a parsed line is not a well-formed fourteen-field record (null when it is)."""
    values = typed_values(fields)
    reason = F.when(F.size(fields) != 14,
                    F.concat(F.lit("expected 14 fields, got "), F.size(fields).cast("string")))
    for name in FIELDS:
        reason = reason.when(values[name].isNull(), F.lit(f"bad {name}"))
    return reason
