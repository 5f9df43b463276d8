"""Human-readable labels for status reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = 1 << 30


def _tenths_of_gib(byte_count: Column) -> Column:
    """``bytes / 2^30`` rounded to tenths, exact halves to even, as an integer.

    Byte counts are whole numbers, so the rounding is done exactly in integer
    arithmetic rather than on an inexact double.
    """
    q = byte_count.cast("decimal(38,0)") * 10
    whole = F.floor(q / GIB).cast("decimal(38,0)")
    rest = q - whole * GIB
    up = (rest * 2 > GIB) | ((rest * 2 == GIB) & (F.pmod(whole, F.lit(2)) == 1))
    return (whole + F.when(up, 1).otherwise(0)).cast("decimal(38,0)")


def gib_text(byte_count: Column) -> Column:
    """Bytes as GiB with one decimal, e.g. ``1.5``."""
    t = _tenths_of_gib(byte_count)
    integral = byte_count == F.floor(byte_count)
    exact = F.concat(F.floor(t / 10).cast("string"), F.lit("."), F.pmod(t, F.lit(10)).cast("string"))
    approx = F.format_string("%.1f", F.bround(byte_count / F.lit(float(GIB)), 1))
    return F.when(integral, exact).otherwise(approx)


def storage_label(used: Column, total: Column) -> Column:
    """``U.UGB/T.TGB`` in units of 2^30 bytes; NULL when ``used`` is null."""
    return F.when(used.isNotNull(), F.concat(gib_text(used), F.lit("GB/"), gib_text(total), F.lit("GB")))


def age_label(name: Column, age_min: Column) -> Column:
    """``name (12m ago)``: minutes rounded to an integer, exact halves to even."""
    return F.concat(name, F.lit(" ("), F.bround(age_min, 0).cast("long").cast("string"), F.lit("m ago)"))
