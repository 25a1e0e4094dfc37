"""Devices that fall silent, reported while their log arrives.

Of each device Spark keeps only its runs: stretches of time without a silence. A
line within a run changes nothing; any other one extends a run, joins two or starts
one, so lines may come in any order. A timer in log time reports a device that
writes no more. Each micro-batch stores what it changed, and a replay after a
failure replaces just that; a change is an alert as it now stands, or its withdrawal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tillroll.functions.dates import millis_of
from tillroll.plans.devices import device_log_typed
from tillroll.sinks.files import write_files
from tillroll.streaming.ingest import _line_stream, _trigger

CHANGES = "device_id string, silent_since long, back_at long, withdrawn boolean"
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def runs_of(lines: pd.DataFrame, silence: int) -> pd.DataFrame:
    """Merge the runs of each device (device_id, start, end) that lie less than ``silence`` apart."""
    lines = lines.sort_values(["device_id", "start"], ignore_index=True)
    end = lines.groupby("device_id")["end"].cummax()
    new = (lines["device_id"] != lines["device_id"].shift()) | (lines["start"] - end.shift() >= silence)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(lines)) - 1 if len(first) else first
    return pd.DataFrame({"device_id": lines["device_id"].to_numpy()[first], "start": lines["start"].to_numpy()[first], "end": end.to_numpy()[last]})


def joined(runs: list[tuple[int, int]], silence: int) -> tuple[list[int], list[int]]:
    """The same for the sorted (start, end) of one device: starts and ends. Most devices have few, for which a data frame is slow."""
    starts, ends = [], []
    for start, end in runs:
        if ends and start - ends[-1] < silence:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


class SilenceWatch(StatefulProcessor):
    """Keeps the runs of one device and reports each change of its alerts. Times are milliseconds."""

    def __init__(self, silence: int) -> None:
        self.silence = silence

    def init(self, handle) -> None:
        self.handle = handle
        # ``reported``: end of the last run, once the device is reported as still silent.
        self.state = handle.getValueState("runs", "starts array<long>, ends array<long>, reported long")

    def _alerts(self, starts: list[int], ends: list[int], reported: int | None) -> dict[int, int | None]:
        alerts: dict[int, int | None] = dict(zip(ends, starts[1:]))
        if reported is not None:
            alerts[reported] = None
        return alerts

    def _changes(self, device: str, before: dict, after: dict) -> pd.DataFrame:
        rows = [(device, since, back, False) for since, back in after.items() if since not in before or before[since] != back]
        rows += [(device, since, None, True) for since in before if since not in after]
        return pd.DataFrame(rows, columns=["device_id", "silent_since", "back_at", "withdrawn"]).astype({"back_at": "Int64"})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        starts, ends, reported = self.state.get() or ([], [], None)
        new = [run for part in rows for run in zip(part["start"].tolist(), part["end"].tolist())]
        new_starts, new_ends = joined(sorted([*zip(starts, ends), *new]), self.silence)
        if new_starts == list(starts) and new_ends == list(ends):
            return
        still = reported if reported == new_ends[-1] else None
        if not len(ends) or ends[-1] != new_ends[-1]:
            if len(ends):
                self.handle.deleteTimer(self._due(ends[-1]))
            self.handle.registerTimer(self._due(new_ends[-1]))
        self.state.update((new_starts, new_ends, still))
        before, after = self._alerts(starts, ends, reported), self._alerts(new_starts, new_ends, still)
        if before != after:
            yield self._changes(key[0], before, after)

    def _due(self, end: int) -> int:
        return end + self.silence - 1  # log times are whole seconds, so this timer runs out exactly when the silence is long enough

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        starts, ends, _ = self.state.get()
        if expiredTimerInfo.getExpiryTimeInMs() == self._due(ends[-1]):
            self.state.update((starts, ends, ends[-1]))
            yield self._changes(key[0], {}, {ends[-1]: None})

    def close(self) -> None:
        pass


def start_silence_alerts(spark: SparkSession, source_dir: str, alerts_dir: str, checkpoint_dir: str, silence_days: int = 7,
                         available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Follow device log files and keep ``alerts_dir`` up to date; read it with :func:`read_silence_alerts`.

    A device is silent once the log has moved on by ``silence_days`` past its latest
    line. Malformed lines are ignored. State is kept in RocksDB.
    """
    silence = silence_days * 86_400_000
    lines = device_log_typed(_line_stream(spark, source_dir, None)).rows.select("device_id", millis_of(F.col("logged_at")).alias("at"))

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield runs_of(pd.DataFrame({"device_id": batch["device_id"], "start": batch["at"], "end": batch["at"]}), silence)

    # The watermark only moves the timers. Its column ends here, so late lines are not dropped.
    runs = (lines.withColumn("clock", F.timestamp_millis("at")).withWatermark("clock", "0 seconds")
            .mapInPandas(merged, "device_id string, start long, end long"))
    changes = runs.groupBy("device_id").transformWithStateInPandas(SilenceWatch(silence), CHANGES, "Update", "EventTime")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_files(batch.withColumn("alert_at", F.col("silent_since") + silence), f"{alerts_dir}/batch={batch_id}", "parquet", "snappy")

    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        writer = changes.writeStream.queryName("silence_alerts").outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
        return _trigger(writer, available_now, interval).start()
    finally:
        spark.conf.set(_STORE, before)


def read_silence_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All silences as they stand now: device_id, silent_since, alert_at and back_at (null while the device is silent)."""
    schema = f"{CHANGES}, alert_at long, batch long"
    try:
        changes = spark.read.schema(schema).parquet(alerts_dir)
    except AnalysisException:
        changes = spark.createDataFrame([], schema)
    time = lambda c: (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col(c) / 1000)).alias(c)
    latest = changes.groupBy("device_id", "silent_since").agg(F.max_by(F.struct("alert_at", "back_at", "withdrawn"), "batch").alias("now"))
    return latest.where(~F.col("now.withdrawn")).select("device_id", "silent_since", "now.*").select("device_id", time("silent_since"), time("alert_at"), time("back_at"))
