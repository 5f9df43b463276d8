"""Identifiers: the measurement content id and sensor id coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolake.functions.text import double_text

# A JSON number token: optional minus, integer part, optional fraction and exponent.
JSON_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


def measurement_time_text(ts: Column) -> Column:
    """Measurement time as ``yyyy-MM-dd HH:mm:ss`` in UTC, ``''`` when null."""
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit(""))


def event_id(city: Column, location: Column, parameter: Column, value: Column,
             measurement_time: Column, partition: Column, offset: Column) -> Column:
    """Lower-case SHA-256 hex of the measurement's content and log position.

    Text is ``city||location||parameter||value||time||partition||offset``;
    null text is ``''``, the value is its shortest decimal text and the time
    is ``yyyy-MM-dd HH:mm:ss`` in UTC.  The unit is not part of the id.
    """
    text = F.concat_ws(
        "||",
        F.coalesce(city, F.lit("")),
        F.coalesce(location, F.lit("")),
        F.coalesce(parameter, F.lit("")),
        double_text(value),
        measurement_time_text(measurement_time),
        partition.cast("string"),
        offset.cast("string"),
    )
    return F.sha2(text, 256)


def coerce_number(token: Column, allow_strings: bool = False) -> Column:
    """A raw JSON token as a double: a JSON number, else NULL.

    With ``allow_strings`` a JSON string whose whole text is a JSON number
    (``"123"``) counts too.  Booleans, ``null``, empty and other text give
    NULL (a plain cast would turn ``true`` into 1.0).
    """
    number = F.when(token.rlike(JSON_NUMBER), token.try_cast("double"))
    if not allow_strings:
        return number
    return F.coalesce(number, coerce_number(F.regexp_extract(token, r'(?s)^"(.*)"\z', 1)))


def whole_number(text: Column) -> Column:
    """The value of text that is a JSON number without a fraction (``123``, ``123.0``), else NULL.

    Plain integers are read digit by digit; only other spellings go through a double.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(r"^-?(0|[1-9]\d*)\z"), text.try_cast("long")).when(
        text.rlike(JSON_NUMBER) & (value == F.floor(value)) & (F.abs(value) < F.lit(9.2e18)), value.try_cast("long"))


def ingest_sensor_id(token: Column) -> Column:
    """Sensor id under the ingestion rule: JSON numbers only (``123``, ``123.0``)."""
    return whole_number(token)


def lookup_sensor_id(token: Column) -> Column:
    """Sensor id under the lookup rule: numbers, or JSON strings whose whole text is one (``"123"``)."""
    return F.coalesce(whole_number(token), whole_number(F.regexp_extract(token, r'(?s)^"(.*)"\z', 1)))
