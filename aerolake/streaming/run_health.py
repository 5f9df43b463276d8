"""Keep per-pipeline run health current as run outcomes arrive on a stream.

State is one small row per pipeline (counters, failure streak, last success
and the position of the last run applied), kept by
``applyInPandasWithState`` in the query's checkpoint, so a restarted query
resumes where it stopped.  Within a batch a pipeline's runs are sorted and
folded with vectorized pandas operations; a run at or before the stored
position is ignored and counted in ``skipped_runs``.  A new epoch (process
restart) resets the counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = (
    "pipeline_id int, epoch int, runs long, run_errors long, fetch_errors long, "
    "published long, publish_errors long, streak long, last_success_s long, "
    "skipped_runs long, last_finished_us long, last_run_id long"
)
STATE_SCHEMA = (
    "epoch int, runs long, run_errors long, fetch_errors long, published long, "
    "publish_errors long, streak long, last_success_s long, skipped_runs long, "
    "last_finished_us long, last_run_id long"
)
_FIELDS = ["epoch", "runs", "run_errors", "fetch_errors", "published", "publish_errors",
           "streak", "last_success_s", "skipped_runs", "last_finished_us", "last_run_id"]


def _fold(state: dict | None, runs: pd.DataFrame) -> dict:
    """Apply one batch of a pipeline's runs (any order) to its state."""
    runs = runs.sort_values(["epoch", "finished_us", "run_id"], kind="mergesort")
    if state is None:
        state = dict.fromkeys(_FIELDS, 0)
        state["epoch"] = int(runs["epoch"].min())
        state["last_finished_us"] = np.iinfo(np.int64).min
        state["last_run_id"] = np.iinfo(np.int64).min
    skipped = 0
    for epoch, part in runs.groupby("epoch", sort=True):
        epoch = int(epoch)
        if epoch < state["epoch"]:
            skipped += len(part)
            continue
        if epoch > state["epoch"]:
            kept_skips = state["skipped_runs"]
            state = dict.fromkeys(_FIELDS, 0)
            state.update(epoch=epoch, skipped_runs=kept_skips,
                         last_finished_us=np.iinfo(np.int64).min,
                         last_run_id=np.iinfo(np.int64).min)
        pos = (state["last_finished_us"], state["last_run_id"])
        after = (part["finished_us"] > pos[0]) | (
            (part["finished_us"] == pos[0]) & (part["run_id"] > pos[1]))
        skipped += int((~after).sum())
        part = part[after]
        if part.empty:
            continue
        ok = part["success"].to_numpy(dtype=bool)
        state["runs"] += len(part)
        state["run_errors"] += int((~ok).sum())
        state["fetch_errors"] += int(part["fetch_errors"].fillna(0).sum())
        state["published"] += int(part["published"].fillna(0).sum())
        state["publish_errors"] += int(part["publish_errors"].fillna(0).sum())
        if ok.any():
            last_ok = np.flatnonzero(ok)[-1]
            state["streak"] = int(len(ok) - 1 - last_ok)
            state["last_success_s"] = max(
                state["last_success_s"],
                int(np.floor_divide(part["finished_us"].to_numpy()[ok].max(), 1_000_000)))
        else:
            state["streak"] += len(ok)
        state["last_finished_us"] = int(part["finished_us"].iloc[-1])
        state["last_run_id"] = int(part["run_id"].iloc[-1])
    state["skipped_runs"] += skipped
    return state


def _update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    runs = pd.concat(list(batches), ignore_index=True)
    current = dict(zip(_FIELDS, state.get)) if state.exists else None
    new = _fold(current, runs)
    state.update(tuple(int(new[f]) for f in _FIELDS))
    yield pd.DataFrame([{"pipeline_id": int(key[0]), **{f: int(new[f]) for f in _FIELDS}}])


# The state function is shipped to the Python workers by value, so executors
# need only pandas and numpy, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run_health_stream(runs: DataFrame) -> DataFrame:
    """Per-pipeline health state, emitted for each pipeline touched by a batch.

    ``runs`` is a (streaming) DataFrame of run outcomes.  Each output row is
    the pipeline's state after the batch; the newest row per pipeline is its
    current state.
    """
    prepared = runs.select(
        "pipeline_id", "epoch", "run_id", F.unix_micros("finished_at").alias("finished_us"),
        "success", "fetch_errors", "published", "publish_errors")
    return prepared.groupBy("pipeline_id").applyInPandasWithState(
        _update, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def current_health(emitted: DataFrame) -> DataFrame:
    """The newest emitted state row per pipeline, for its latest epoch."""
    latest = emitted.groupBy("pipeline_id").agg(F.max_by(
        F.struct(*[c for c in emitted.columns if c != "pipeline_id"]),
        F.struct("epoch", "last_finished_us", "last_run_id", "runs", "skipped_runs")).alias("s"))
    return latest.select("pipeline_id", "s.epoch", "s.runs", "s.run_errors", "s.fetch_errors",
                         "s.published", "s.publish_errors", "s.streak", "s.last_success_s",
                         "s.skipped_runs")
