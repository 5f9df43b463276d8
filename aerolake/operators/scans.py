"""Ordered scans with bounded partitions.

Running totals, last-known values and as-of lookups are prefix scans over an
ordered key.  A window partitioned only by the key (a pipeline, a series, a
country) would put a whole key in one task, and one key may hold a large
share of all rows.  These helpers cut each key into day segments:

1. a window partitioned by ``(key, segment)`` computes the scan inside the
   segment;
2. a per-segment summary (one row per key and day) is scanned over the
   segments to get what each segment inherits from the ones before it;
3. the inherited value is joined back on ``(key, segment)`` and combined.

Step 2 works on a table that grows with the time span, not with the data,
and the join in step 3 reuses the window's hash partitioning on
``(key, segment)``, so the large side is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = "_seg"


def day_segment(ts: Column) -> Column:
    """UTC day of a timestamp, the default segment of an ordered scan."""
    return F.to_date(ts)


def running(df: DataFrame, keys: list[str], order: list[Column], segment: Column,
            sums: dict[str, Column] | None = None, maxes: dict[str, Column] | None = None,
            lasts: dict[str, Column] | None = None, materialize: bool = False) -> DataFrame:
    """Add inclusive running aggregates per ``keys`` in ``order``.

    ``sums`` are running sums (null rows add nothing; 0 before any row),
    ``maxes`` running maxima (null until a non-null value) and ``lasts`` the
    latest non-null value so far.  ``order`` must be a total order within a
    key and consistent with ``segment`` (a later segment never orders before
    an earlier one).  Each output column is named after its dict key.
    The input feeds both the window and the per-segment summary; with
    ``materialize`` it is checkpointed to the shared folder first, so an
    expensive upstream plan runs once instead of twice.
    """
    sums, maxes, lasts = sums or {}, maxes or {}, lasts or {}
    base = df.withColumn(SEGMENT, segment)
    for name, col in {**sums, **maxes, **lasts}.items():
        base = base.withColumn(f"_v_{name}", col)
    order_key = F.struct(*order)
    base = base.withColumn("_ord", order_key)
    if materialize:
        from aerolake.session import checkpoint_root
        checkpoint_root(base.sparkSession)
        base = base.checkpoint(eager=True)

    w_in = Window.partitionBy(*keys, SEGMENT).orderBy("_ord").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = base
    for name in sums:
        inside = inside.withColumn(f"_i_{name}", F.sum(f"_v_{name}").over(w_in))
    for name in maxes:
        inside = inside.withColumn(f"_i_{name}", F.max(f"_v_{name}").over(w_in))
    for name in lasts:
        inside = inside.withColumn(f"_i_{name}", F.last(f"_v_{name}", True).over(w_in))

    seg_aggs = []
    for name in sums:
        seg_aggs.append(F.sum(f"_v_{name}").alias(f"_t_{name}"))
    for name in maxes:
        seg_aggs.append(F.max(f"_v_{name}").alias(f"_t_{name}"))
    for name in lasts:
        v = F.col(f"_v_{name}")
        seg_aggs.append(F.max_by(v, F.when(v.isNotNull(), F.col("_ord"))).alias(f"_t_{name}"))
    seg = base.groupBy(*keys, SEGMENT).agg(*seg_aggs)
    w_seg = Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(
        Window.unboundedPreceding, -1)
    carry_cols = []
    for name in sums:
        carry_cols.append(F.sum(f"_t_{name}").over(w_seg).alias(f"_c_{name}"))
    for name in maxes:
        carry_cols.append(F.max(f"_t_{name}").over(w_seg).alias(f"_c_{name}"))
    for name in lasts:
        carry_cols.append(F.last(f"_t_{name}", True).over(w_seg).alias(f"_c_{name}"))
    carry = seg.select(*keys, SEGMENT, *carry_cols)

    joined = inside.join(carry, [*keys, SEGMENT], "left")
    out_cols = [F.col(f"`{c}`") for c in df.columns]
    for name in sums:
        out_cols.append((F.coalesce(F.col(f"_c_{name}"), F.lit(0))
                         + F.coalesce(F.col(f"_i_{name}"), F.lit(0))).alias(name))
    for name in maxes:
        out_cols.append(F.greatest(F.col(f"_c_{name}"), F.col(f"_i_{name}")).alias(name))
    for name in lasts:
        out_cols.append(F.coalesce(F.col(f"_i_{name}"), F.col(f"_c_{name}")).alias(name))
    return joined.select(*out_cols)


def asof_last(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str,
              right_ts: str, payload: list[str], tiebreak: list[Column] | None = None,
              inclusive: bool = True, name: str = "asof") -> DataFrame:
    """For each left row, the latest right row of the same keys at or before its time.

    Adds a struct column ``name`` with the right row's ``payload`` columns and
    its time as ``ts`` (null when there is none).  Right rows are ordered by
    time, then ``tiebreak`` ascending (the last wins).  With ``inclusive``
    a right row at the same instant counts; otherwise only earlier ones do.
    """
    tiebreak = tiebreak or []
    lcols = [c for c in left.columns]
    l_side = left.select(
        *[F.col(k) for k in keys],
        F.col(left_ts).alias("_ts"),
        F.lit(1 if inclusive else 0).alias("_side"),
        *[F.lit(None).cast("long").alias(f"_tb{i}") for i in range(len(tiebreak))],
        F.struct(*[F.col(f"`{c}`") for c in lcols]).alias("_l"),
        F.lit(None).cast(right.select(F.struct(
            *[F.col(p) for p in payload], F.col(right_ts).alias("ts")).alias("x")).schema[0]
            .dataType).alias("_r"),
    )
    r_side = right.select(
        *[F.col(k) for k in keys],
        F.col(right_ts).alias("_ts"),
        F.lit(0 if inclusive else 1).alias("_side"),
        *[tb.cast("long").alias(f"_tb{i}") for i, tb in enumerate(tiebreak)],
        F.lit(None).cast(l_side.schema["_l"].dataType).alias("_l"),
        F.struct(*[F.col(p) for p in payload], F.col(right_ts).alias("ts")).alias("_r"),
    )
    both = l_side.unionByName(r_side)
    order = [F.col("_ts"), F.col("_side"), *[F.col(f"_tb{i}") for i in range(len(tiebreak))]]
    scanned = running(both, keys, order, day_segment(F.col("_ts")), lasts={name: F.col("_r")},
                      materialize=True)
    return scanned.where(F.col("_l").isNotNull()).select(
        *[F.col(f"_l.`{c}`").alias(c) for c in lcols], F.col(name))


def consecutive_index(df: DataFrame, order: list[Column], name: str = "idx") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without a single-task window.

    Rows are range-partitioned and sorted; each task numbers its own rows
    and a per-partition count table (one row per partition, a proven small
    size) gives each partition its starting offset.  The sorted rows are
    checkpointed first so both passes see identical partitions.
    """
    sorted_df = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"))
    from aerolake.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    sorted_df = sorted_df.checkpoint(eager=True)
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    out = sorted_df.join(F.broadcast(starts), "_part").withColumn(
        name, F.col("_start") + local)
    return out.drop("_part", "_mid", "_start")
