"""Text helpers: Unicode-aware trimming and exact number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, newlines, no-break spaces);
# Spark's trim only strips the ASCII space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def unicode_trim(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def has_text(col: Column) -> Column:
    """True when the text holds a character other than white space."""
    return F.coalesce(unicode_trim(col) != F.lit(""), F.lit(False))


def double_text(col: Column) -> Column:
    """Shortest decimal text of a double, always positional, ``.0`` for whole numbers.

    Spark prints very large and very small doubles in scientific form
    (``1.5E-7``); its digits are kept and the point is put where the exponent says.
    Some Java versions print more digits than needed, so where there are 16 or
    more, the shortest rounding that reads back to the same double is taken.
    """
    text = col.cast("string")
    shorter = F.coalesce(*(F.when(F.format_string(f"%.{n}E", col).cast("double") == col, F.format_string(f"%.{n}E", col))
                           for n in range(13, 17)))
    shorter = F.regexp_replace(F.regexp_replace(shorter, r"\.?0+E", "E"), r"E\+?(-?)0*(\d)", "E$1$2")
    text = F.when(text.contains("E") & (F.length(F.regexp_replace(text, r"E.*|[-.]", "")) >= 16),
                  F.coalesce(shorter, text)).otherwise(text)
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    power = F.regexp_extract(text, r"E(-?\d+)", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([\d.]+)E", 1), r"\.0$|\.", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(F.rpad(digits, power + 1, F.lit("0")), F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    return F.when(text.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(text)
