"""Metric time series: ranges, values on an evaluation grid, counter rates and alerts.

Samples are long-format ``(metric, series, ts, value)``.  Evaluation times
form a regular grid ``start + k * step``; everything is keyed by the grid
index ``k`` instead of sorting the grid:

* value at ``t_k``: each sample is the candidate answer for the few grid
  points within its lookback after it, so samples are exploded onto those
  ``k`` and reduced with ``max_by(value, ts)`` -- a hash aggregation with a
  map-side partial step, no per-series sort;
* counter rate: each reset-aware delta adds to the grid points whose
  trailing range covers it, then a sum per ``k``;
* alert runs: consecutive true grid points form islands found from the
  (sparse) true rows with the ``k - row_index`` gaps-and-islands rule.

The only ordered scans are over samples (deltas) and true rows, cut into
day segments by :mod:`aerolake.operators.scans`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.scans import SEGMENT, day_segment, running

GAUGE_METRICS = ("pm25_avg", "pm10_avg", "co_avg")
US = 1_000_000
SERIES_KEYS = ["metric", "series"]


def clean_samples(samples: DataFrame) -> DataFrame:
    """Samples without NaN stale markers and with exact repeats removed."""
    return samples.where(~F.isnan("value")).dropDuplicates(["metric", "series", "ts"])


def series_in_range(samples: DataFrame, as_of, span_s: int = 86400,
                    metrics=GAUGE_METRICS) -> DataFrame:
    """Samples of ``metrics`` with ``as_of - span <= ts <= as_of``, NaN left out."""
    from aerolake.operators.messages import as_of_literal
    t = as_of_literal(as_of)
    s = samples.where(F.col("metric").isin(*metrics)
                      & (F.col("ts") <= t)
                      & (F.col("ts") >= t - F.make_interval(secs=F.lit(span_s))))
    return clean_samples(s).select("metric", "series", "ts", "value")


def last_not_null(samples: DataFrame, as_of, span_s: int = 86400) -> DataFrame:
    """Each series reduced to its latest non-NaN sample within the range."""
    from aerolake.operators.messages import as_of_literal
    t = as_of_literal(as_of)
    s = samples.where((F.col("ts") <= t)
                      & (F.col("ts") >= t - F.make_interval(secs=F.lit(span_s)))
                      & ~F.isnan("value"))
    return s.groupBy("metric", "series").agg(
        F.max_by(F.struct("ts", "value"), F.col("ts")).alias("r")
    ).select("metric", "series", "r.ts", "r.value")


def grid_bounds(samples: DataFrame, step_s: int = 60) -> DataFrame:
    """Default evaluation span: from the first sample's minute to the last sample."""
    return samples.agg(F.date_trunc("minute", F.min("ts")).alias("start_ts"),
                       F.max("ts").alias("end_ts"))


def bounds_frame(spark, start, end) -> DataFrame:
    """A one-row frame of explicit grid bounds."""
    return spark.range(1).select(F.lit(start).cast("timestamp").alias("start_ts"),
                                 F.lit(end).cast("timestamp").alias("end_ts"))


def _with_bounds(df: DataFrame, bounds: DataFrame, step_s: int) -> DataFrame:
    """Attach the grid's start and last index (one broadcast row)."""
    b = bounds.select(
        F.unix_micros("start_ts").alias("_start"),
        F.floor((F.unix_micros("end_ts") - F.unix_micros("start_ts"))
                / F.lit(step_s * US)).cast("long").alias("_kmax"))
    return df.crossJoin(F.broadcast(b))


def grid_time(k: Column, step_s: int) -> Column:
    return F.timestamp_micros(F.col("_start") + k * F.lit(step_s * US))


def evaluation_grid(keys: DataFrame, bounds: DataFrame, step_s: int = 60) -> DataFrame:
    """Every key row crossed with grid points ``k`` (times ``start + k * step <= end``).

    ``bounds`` is one row, so the cross join is a one-row broadcast.  Points
    are generated per key and day, so no single row expands to a whole span.
    Adds ``k``, ``eval_ts`` and the grid columns ``_start`` and ``_kmax``.
    """
    step = step_s * US
    per_day = 86400 * US
    k = _with_bounds(keys, bounds, step_s)
    first_day = F.lit(0).cast("long")
    last_day = F.floor(F.col("_kmax") * step / F.lit(per_day)).cast("long")
    k = k.withColumn("_days", F.sequence(first_day, F.greatest(first_day, last_day)))
    k = k.select("*", F.explode("_days").alias("_d")).drop("_days")
    # Each (key, day) row expands to a day of grid points; spread those seed
    # rows over all cores so the expansion is not one task.
    k = k.repartition(k.sparkSession.sparkContext.defaultParallelism)
    lo = F.ceil(F.col("_d") * F.lit(per_day) / F.lit(step)).cast("long")
    hi = F.least(F.col("_kmax"),
                 F.floor((F.col("_d") * F.lit(per_day) + F.lit(per_day - 1)) / F.lit(step))
                 .cast("long"))
    ks = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    g = k.select("*", F.explode(ks).alias("k")).drop("_d")
    return g.withColumn("eval_ts", grid_time(F.col("k"), step_s))


def series_keys(samples: DataFrame, metric: str | None = None) -> DataFrame:
    s = samples if metric is None else samples.where(F.col("metric") == metric)
    return s.select("metric", "series").distinct()


def _covered_points(ts: Column, reach_s: Column, step_s: int) -> Column:
    """Grid indices ``k`` with ``ts <= t_k < ts + reach``, clamped to the grid."""
    step = F.lit(step_s * US)
    t = F.unix_micros(ts) - F.col("_start")
    lo = F.greatest(F.lit(0).cast("long"), F.ceil(t / step).cast("long"))
    hi = F.least(F.col("_kmax"),
                 (F.ceil((t + reach_s.cast("long") * F.lit(US)) / step) - 1).cast("long"))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def values_on_grid(samples: DataFrame, bounds: DataFrame, step_s: int = 60,
                   lookback_s: int = 300) -> DataFrame:
    """Sparse values: ``(metric, series, k, value)`` for grid points with a fresh sample.

    The value at ``t_k`` is the latest non-NaN sample with
    ``t_k - lookback < ts <= t_k``.
    """
    s = _with_bounds(samples.where(~F.isnan("value")), bounds, step_s)
    s = s.select("metric", "series", "ts", "value",
                 F.explode(_covered_points(F.col("ts"), F.lit(lookback_s), step_s)).alias("k"))
    return s.groupBy("metric", "series", "k").agg(F.max_by("value", "ts").alias("value"))


def series_value_at(samples: DataFrame, grid: DataFrame, bounds: DataFrame, step_s: int = 60,
                    lookback_s: int = 300) -> DataFrame:
    """Value of each grid row's series at ``eval_ts`` (null when nothing is fresh)."""
    vals = values_on_grid(samples, bounds, step_s, lookback_s)
    return grid.join(vals, ["metric", "series", "k"], "left")


def max_across_series(values: DataFrame) -> DataFrame:
    """Largest value over all series at each evaluation time."""
    return values.groupBy("eval_ts").agg(F.max("value").alias("value"))


def counter_deltas(samples: DataFrame) -> DataFrame:
    """Reset-aware deltas per series: ``(metric, series, ts, delta)``.

    A sample's delta is its value minus the previous sample's, or its own
    value when that is smaller (a reset); a series' first sample has none.
    The previous sample comes from a window per series and day, with the
    previous day's last value carried in from a per-day summary.
    """
    clean = clean_samples(samples)
    seg = clean.withColumn(SEGMENT, day_segment(F.col("ts")))
    w = Window.partitionBy(*SERIES_KEYS, SEGMENT).orderBy("ts")
    seg = seg.withColumn("_prev_in", F.lag("value").over(w))
    last_of_seg = seg.groupBy(*SERIES_KEYS, SEGMENT).agg(F.max_by("value", "ts").alias("_last"))
    w_seg = Window.partitionBy(*SERIES_KEYS).orderBy(SEGMENT)
    carry = last_of_seg.select(*SERIES_KEYS, SEGMENT, F.lag("_last").over(w_seg).alias("_carry"))
    j = seg.join(carry, [*SERIES_KEYS, SEGMENT], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_carry"))
    delta = F.when(F.col("value") < prev, F.col("value")).otherwise(F.col("value") - prev)
    return j.where(prev.isNotNull()).select("metric", "series", "ts", delta.alias("delta"))


def rates_on_grid(samples: DataFrame, ranges: DataFrame, bounds: DataFrame,
                  step_s: int = 60) -> DataFrame:
    """Sparse rates: ``(metric, series, range_s, k, rate)`` where some increase is in range.

    ``ranges`` lists ``(metric, range_s)`` pairs; samples of other metrics are
    left out first.  Each delta adds to the grid points whose trailing range
    ``(t_k - range, t_k]`` contains it; deltas of 0 add nothing.
    """
    own = samples.join(ranges, "metric", "left_semi")
    return _summed_rates(counter_deltas(own).where("delta != 0").join(ranges, "metric"), bounds, step_s)


def _summed_rates(deltas: DataFrame, bounds: DataFrame, step_s: int) -> DataFrame:
    d = _with_bounds(deltas, bounds, step_s)
    d = d.select("metric", "series", "range_s", "delta",
                 F.explode(_covered_points(F.col("ts"), F.col("range_s"), step_s)).alias("k"))
    return d.groupBy("metric", "series", "range_s", "k").agg(
        (F.sum("delta") / F.first("range_s").cast("double")).alias("rate"))


def counter_rate(samples: DataFrame, metric: str, grid: DataFrame, bounds: DataFrame, range_s: int,
                 step_s: int = 60) -> DataFrame:
    """Per-second increase of ``metric`` over ``(t - range, t]`` at each grid time; 0.0 without deltas."""
    own = samples.where(F.col("metric") == metric)
    rates = _summed_rates(counter_deltas(own).withColumn("range_s", F.lit(range_s)), bounds, step_s).drop("range_s")
    j = grid.join(rates, ["metric", "series", "k"], "left")
    return j.withColumn("rate", F.coalesce(F.col("rate"), F.lit(0.0)))


def value_spans(samples: DataFrame, bounds: DataFrame, step_s: int = 60, lookback_s: int = 300) -> DataFrame:
    """Per sample, the grid points ``first`` to ``last`` that it is recent enough for."""
    s = _with_bounds(samples.where(~F.isnan("value")), bounds, step_s)
    points = _covered_points(F.col("ts"), F.lit(lookback_s), step_s)
    return s.select(*SERIES_KEYS, "ts", "value", F.array_min(points).alias("first"), F.array_max(points).alias("last")).where("first IS NOT NULL")


def fill_grid(spans: DataFrame, keys: DataFrame, bounds: DataFrame, step_s: int = 60) -> DataFrame:
    """Spans that together hold every grid point of every key once, with a null ``value`` where none was given.

    ``spans`` have the columns of ``keys``, ``first``, ``last``, ``ts`` and ``value``; a value holds until the next
    one begins.  Only spans are sorted, each day for itself, so the grid's own rows need no shuffle
    and no memory: :func:`grid_points` makes them last.
    """
    by, per_day = keys.columns, max(1, 86400 // step_s)
    day = F.explode(F.sequence(F.floor(F.col("first") / per_day), F.floor(F.col("last") / per_day))).alias("_d")
    given = spans.select(*by, "last", "ts", "value", "first", day).withColumn("first", F.greatest("first", F.col("_d") * per_day))
    # An empty span opens each day, so that days and hours without values are filled, too.
    opening = _with_bounds(keys, bounds, step_s).select(
        *by, F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("_kmax") / per_day))).alias("_d")).select(
        *by, (F.col("_d") * per_day - 1).alias("last"), F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("double").alias("value"), (F.col("_d") * per_day).alias("first"), "_d")
    both = _with_bounds(given.unionByName(opening), bounds, step_s)
    following = F.lead("first").over(Window.partitionBy(*by, "_d").orderBy("first", "last", "ts"))
    end = F.coalesce(following - 1, F.least(F.col("_kmax"), (F.col("_d") + 1) * per_day - 1))
    return both.withColumn("_end", end).where("first <= _end").drop("_d", "ts")


def grid_points(filled: DataFrame, step_s: int = 60) -> DataFrame:
    """The grid points ``k`` of filled spans, with their ``eval_ts`` and ``value``."""
    # A few spans make many rows; spread over all cores, they aren't made by one task.
    filled = filled.repartition(filled.sparkSession.sparkContext.defaultParallelism)
    points = filled.withColumn("k", F.explode(F.sequence("first", "_end")))
    return points.withColumn("value", F.when(F.col("k") <= F.col("last"), F.col("value"))).withColumn(
        "eval_ts", grid_time(F.col("k"), step_s)).drop("first", "last", "_end")


_OPS = {">": lambda x, t: x > t, ">=": lambda x, t: x >= t, "<": lambda x, t: x < t,
        "<=": lambda x, t: x <= t, "==": lambda x, t: x == t}


def compare(op: Column, x: Column, threshold: Column) -> Column:
    """``x op threshold`` for an operator given as text; null ``x`` gives false."""
    expr = F.lit(False)
    for sym, fn in _OPS.items():
        expr = F.when(op == sym, F.coalesce(fn(x, threshold), F.lit(False))).otherwise(expr)
    return expr


def alert_conditions(samples: DataFrame, rules: DataFrame, bounds: DataFrame,
                     step_s: int = 60, lookback_s: int = 300) -> DataFrame:
    """Each rule evaluated for every series of its metric at each grid point.

    ``age`` rules compare seconds since the gauge's epoch-second value,
    ``gauge`` rules the value itself, ``rate`` rules the counter rate over
    the rule's range (0.0 when no delta falls in it).  A null value gives
    false.  Rate rules and the others each read only the samples of their own
    metrics.  Output keeps ``k`` and the rule's ``hold_s`` for state tracking.
    """
    r = rules.select("alert", "kind", "metric", "range_s", "op", "threshold", "hold_s",
                     "severity", "service")
    is_rate = F.coalesce((F.col("kind") == "rate") & (F.col("range_s") > 0), F.lit(False))
    on_rates, on_values = r.where(is_rate), r.where(~is_rate)
    keys = series_keys(samples)

    ranges = on_rates.select("metric", "range_s").distinct()
    rates = rates_on_grid(samples, ranges, bounds, step_s).select(
        *SERIES_KEYS, "range_s", F.col("k").alias("first"), F.col("k").alias("last"), F.lit(None).cast("timestamp").alias("ts"), F.col("rate").alias("value"))
    by_rate = fill_grid(rates, keys.join(ranges, "metric").select(*SERIES_KEYS, "range_s"), bounds, step_s)
    by_rate = grid_points(by_rate.join(on_rates, ["metric", "range_s"]), step_s).withColumn("x", F.coalesce("value", F.lit(0.0)))

    own = samples.join(on_values, "metric", "left_semi")
    by_value = fill_grid(value_spans(own, bounds, step_s, lookback_s), keys.join(on_values, "metric", "left_semi"), bounds, step_s)
    eval_s = F.unix_micros("eval_ts") / F.lit(float(US))
    by_value = grid_points(by_value.join(on_values, "metric"), step_s).withColumn(
        "x", F.when(F.col("kind") == "age", eval_s - F.col("value")).when(F.col("kind") == "gauge", F.col("value")))

    j = by_rate.unionByName(by_value)
    cond = compare(F.col("op"), F.col("x"), F.col("threshold"))
    return j.select("alert", "series", "eval_ts", cond.alias("cond"), "severity", "service",
                    "hold_s", "k")


def true_runs(conditions: DataFrame) -> DataFrame:
    """True rows tagged with their run: ``g = k - (index among true rows)``.

    Consecutive true grid points share ``g``.  The index is a running count
    over true rows only, cut into day segments.
    """
    t = conditions.where("cond")
    idx = running(t, ["alert", "series"], [F.col("k")], day_segment(F.col("eval_ts")),
                  sums={"_idx": F.lit(1).cast("long")}, materialize=True)
    return idx.withColumn("g", F.col("k") - F.col("_idx")).drop("_idx")


def _islands(runs: DataFrame) -> DataFrame:
    return runs.groupBy("alert", "series", "g").agg(
        F.min("k").alias("k_start"), F.max("k").alias("k_end"),
        F.min("eval_ts").alias("run_start"), F.first("hold_s").alias("hold_s"),
        F.first("severity").alias("severity"))


def alert_states(conditions: DataFrame, step_s: int = 60) -> DataFrame:
    """Pending, firing or inactive per alert, series and time, honouring each hold.

    A true row belongs to the run of consecutive true rows containing it;
    with ``s`` the run's first time it is firing once ``eval_ts - s >= hold``.
    """
    runs = true_runs(conditions)
    isl = _islands(runs).select("alert", "series", "g", "k_start", "run_start")
    true_rows = runs.join(isl, ["alert", "series", "g"]).select(
        "alert", "series", "eval_ts",
        F.when((F.col("k") - F.col("k_start")) * F.lit(step_s) >= F.col("hold_s"),
               F.lit("firing")).otherwise(F.lit("pending")).alias("state"),
        "severity", "service", "run_start", "k")
    false_rows = conditions.where(~F.col("cond")).select(
        "alert", "series", "eval_ts", F.lit("inactive").alias("state"), "severity", "service",
        F.lit(None).cast("timestamp").alias("run_start"), "k")
    return true_rows.unionByName(false_rows)


def alert_firing_episodes(conditions: DataFrame, step_s: int = 60) -> DataFrame:
    """Each maximal stretch of firing rows of an alert and series.

    Firing rows of one run are the run's rows from ``start + hold`` on, so an
    episode is computed from the run's first and last grid points alone.
    """
    isl = _islands(true_runs(conditions))
    first_k = F.col("k_start") + F.ceil(F.col("hold_s") / F.lit(float(step_s))).cast("long")
    e = isl.where(first_k <= F.col("k_end")).select(
        "alert", "series",
        F.timestamp_micros(F.unix_micros("run_start")
                           + (first_k - F.col("k_start")) * F.lit(step_s * US))
        .alias("first_firing"),
        F.timestamp_micros(F.unix_micros("run_start")
                           + (F.col("k_end") - F.col("k_start")) * F.lit(step_s * US))
        .alias("last_firing"),
        (F.col("k_end") - first_k + 1).cast("long").alias("evaluations"),
        "severity")
    return e
