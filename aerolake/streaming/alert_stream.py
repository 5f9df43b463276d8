"""Maintain alert states as metric samples arrive on a stream, late ones included.

Every alert and series has its own state in the query's checkpoint: its samples by
grid day (days counted from the grid's start) and, for each day, what the day before
hands over, which is the counter's last value and the start of a run of true
conditions that is still open.  A batch reads its own samples and the days that they
can change; a day whose samples and handed-over values stay the same is not evaluated again.

Each evaluated day is written as one row with a revision number, and the newest
revision of a day counts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

US = 1_000_000
DAY_US = 86400 * US
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# ``states`` has a code (0 inactive, 1 pending, 2 firing) for each evaluation from ``first_us`` on.
DAY_STATES = "alert string, series string, day long, revision long, first_us long, states array<int>"
DAY_RECORD = "times binary, values binary, before double, open_k long, revision long"
NO_DAY = (b"", b"", float("nan"), -1, 0)

_COMPARE = {">": np.greater, ">=": np.greater_equal, "<": np.less, "<=": np.less_equal, "==": np.equal}


def _samples(record: tuple) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(record[0], np.int64), np.frombuffer(record[1], np.float64)


def _increases(values: np.ndarray, before: float) -> np.ndarray:
    """What a counter grew by at each sample; after a reset its whole value, and 0 at its first sample."""
    previous = np.concatenate([[before], values[:-1]])
    return np.where(np.isnan(previous), 0.0, np.where(values < previous, values, values - previous))


def _window_sums(x: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sums of ``x[first:end]``, each added up by itself so that no rounding carries over."""
    sums = np.add.reduceat(np.append(x, 0.0), np.column_stack([first, end]).ravel())[::2]
    return np.where(first < end, sums, 0.0)


class AlertDays(StatefulProcessor):
    """Evaluates one alert for one series, day by day. Times are microseconds since the grid's start."""

    def __init__(self, start_us: int, end_us: int, step_s: int, lookback_s: int):
        self.start_us, self.step, self.lookback = start_us, step_s * US, lookback_s * US
        self.last_k = (end_us - start_us) // self.step
        self.last_day = self.last_k * self.step // DAY_US

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", "day long", DAY_RECORD)

    def close(self) -> None:
        pass

    def _day(self, day: int) -> tuple:
        return tuple(self.days.getValue((day,))) if self.days.containsKey((day,)) else NO_DAY

    def _add(self, samples: pd.DataFrame) -> set[int]:
        """Store samples; returns the days that have new ones. Of equal times the first that came stays."""
        samples = samples.dropna(subset=["ts_us", "value"])
        times = samples["ts_us"].to_numpy(np.int64) - self.start_us
        values = samples["value"].to_numpy(np.float64)
        # All that lies before the grid counts as one day.
        day_of = np.maximum(times // DAY_US, -1)
        changed = set()
        for day in np.unique(day_of).tolist():
            record = self._day(day)
            old_times, old_values = _samples(record)
            merged, first = np.unique(np.concatenate([old_times, times[day_of == day]]), return_index=True)
            if len(merged) > len(old_times):
                both = np.concatenate([old_values, values[day_of == day]])
                self.days.updateValue((day,), (merged.tobytes(), both[first].tobytes(), *record[2:]))
                changed.add(day)
        return changed

    def _conditions(self, day: int, k: np.ndarray, rule, reach_days: int) -> np.ndarray:
        records = [self._day(d) for d in range(max(day - reach_days, -1), day + 1)]
        own = [_samples(r) for r in records]
        times = np.concatenate([t for t, _ in own])
        at = k * self.step
        end = np.searchsorted(times, at, "right")
        if rule.kind == "rate" and rule.range_s > 0:
            grown = np.concatenate([_increases(v, r[2]) if len(v) else v for (_, v), r in zip(own, records)])
            first = np.searchsorted(times, at - int(rule.range_s) * US, "right")
            x = _window_sums(grown, first, end) / float(rule.range_s)
        elif rule.kind in ("age", "gauge") and len(times):
            last = np.maximum(end - 1, 0)
            fresh = (end > 0) & (at - times[last] < self.lookback)
            x = np.where(fresh, np.concatenate([v for _, v in own])[last], np.nan)
            if rule.kind == "age":
                x = (at + self.start_us) / US - x
        else:
            x = np.full(len(k), np.nan)
        if rule.op not in _COMPARE or pd.isna(rule.threshold):
            return np.zeros(len(k), bool)
        return _COMPARE[rule.op](x, rule.threshold) & ~np.isnan(x)

    def _revised(self, changed: set[int], rule) -> Iterator[tuple]:
        """Evaluate the changed days and those after them that this changes, in order."""
        reach = max(self.lookback, 0 if pd.isna(rule.range_s) else int(rule.range_s) * US)
        reach_days = -(-reach // DAY_US)
        waiting = sorted(changed, reverse=True)
        day = until = -2
        while waiting or day <= until:
            if day > until:
                day = until = waiting[-1]
            if day > self.last_day:
                return
            if waiting and waiting[-1] == day:
                waiting.pop()
                until = max(until, day + reach_days)
            record = self._day(day)
            k = np.arange(max(-(-day * DAY_US // self.step), 0),
                          min(-(-(day + 1) * DAY_US // self.step), self.last_k + 1))
            open_k = record[3]
            if len(k):
                true = self._conditions(day, k, rule, reach_days)
                starts = true & ~np.concatenate([[open_k >= 0], true[:-1]])
                since = np.maximum.accumulate(np.where(starts, k, open_k))
                states = np.where(true, np.where((k - since) * self.step >= rule.hold_s * US, 2, 1), 0)
                open_k = int(since[-1]) if true[-1] else -1
                self.days.updateValue((day,), (*record[:4], record[4] + 1))
                yield day, record[4] + 1, self.start_us + int(k[0]) * self.step, states.tolist()
            values = _samples(record)[1]
            before = float(values[-1]) if len(values) else record[2]
            after = self._day(day + 1)
            if not np.array_equal(before, after[2], equal_nan=True):
                until = max(until, day + 1 + reach_days)
            if open_k != after[3]:
                until = max(until, day + 1)
            if day < self.last_day:
                self.days.updateValue((day + 1,), (*after[:2], before, open_k, after[4]))
            day += 1

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        changed = set() if self.days.exists() else set(range(self.last_day + 1))
        for samples in rows:
            if len(samples):
                rule = next(samples.itertuples())
                changed |= self._add(samples)
        out = [(*key, *row) for row in self._revised(changed, rule)]
        yield pd.DataFrame(out, columns=["alert", "series", "day", "revision", "first_us", "states"])


# The processor is shipped to the Python workers by value, so executors need only pandas and numpy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def maintain_alert_states(spark: SparkSession, samples: DataFrame, rules: DataFrame, bounds: DataFrame,
                          checkpoint: str, states_path: str, step_s: int = 60, lookback_s: int = 300) -> None:
    """Process every sample that has arrived since the checkpoint and write the days whose states change.

    ``bounds`` is the one row of the evaluation grid's start and end, the same in every
    run.  Samples after its end are left out.  Without samples nothing is written.
    """
    start, end = bounds.select(F.unix_micros("start_ts"), F.unix_micros("end_ts")).first()
    if start is None:
        start, end = 0, -1
    rule = rules.select("alert", "metric", "kind", "range_s", "op", F.col("threshold").cast("double"), "hold_s")
    rows = samples.select("metric", "series", F.unix_micros("ts").alias("ts_us"), "value").where(
        F.col("ts_us") <= end).join(rule, "metric")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    spark.conf.set(provider, ROCKSDB)
    try:
        days = rows.groupBy("alert", "series").transformWithStateInPandas(
            AlertDays(start, end, step_s, lookback_s), DAY_STATES, "Append", "None")
        query = (days.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", states_path)
                 .outputMode("append").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(provider)
        else:
            spark.conf.set(provider, before)


def read_alert_states(spark: SparkSession, states_path: str, step_s: int = 60) -> DataFrame:
    """State of every alert and series at each evaluation time, from the newest revision of each day."""
    days = spark.read.schema(DAY_STATES).parquet(states_path).groupBy("alert", "series", "day").agg(
        F.max_by(F.struct("first_us", "states"), "revision").alias("d"))
    names = F.array(F.lit("inactive"), F.lit("pending"), F.lit("firing"))
    return days.select("alert", "series", "d.first_us", F.posexplode("d.states").alias("i", "code")).select(
        "alert", "series", F.timestamp_micros(F.col("first_us") + F.col("i").cast("long") * (step_s * US)).alias("eval_ts"),
        names[F.col("code")].alias("state"))
