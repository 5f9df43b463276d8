"""Time parsing and epoch arithmetic.  Bad text yields NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 shapes accepted for message times: a date, optionally followed by a
# time (seconds and fraction optional) and a zone (Z or a numeric offset).
ISO_TIME_SHAPE = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"
)

# RFC 3339 instant with a zone, fraction optional.
RFC3339_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
# The job listing's own style: no zone offset, optional millis, then GMT or Z.
GMT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?(GMT|Z)\z"


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp.

    Z or a numeric offset is converted to UTC, a time without zone is read as
    UTC (the session zone), a bare date is midnight.  Blank, null or any other
    text gives NULL.  The shape check keeps out forms Spark's lenient cast
    would accept, such as a bare year.
    """
    return F.when(text.rlike(ISO_TIME_SHAPE), F.try_to_timestamp(text))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds (floor) of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def json_string_body(token: Column) -> Column:
    """The text inside a quoted JSON string token, NULL for any other token."""
    return F.when(token.rlike(r'^".*"$'), F.regexp_extract(token, r'^"(.*)"$', 1))


def parse_job_time(token: Column) -> Column:
    """A job start time given as a raw JSON token, to a UTC timestamp.

    Accepted: a JSON number (epoch milliseconds); a JSON string of digits
    only with a value above 0 (epoch milliseconds); a JSON string in RFC 3339
    with Z or an offset; or ``yyyy-MM-ddTHH:mm:ss[.SSS]`` followed by ``GMT``
    or ``Z``.  Anything else, such as a bare date, other text or ``null``,
    gives NULL.
    """
    t = F.regexp_replace(token, r"(?U)^\s+|\s+$", "")
    number = t.rlike(r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z")
    body = json_string_body(t)
    millis_from_number = t.try_cast("double")
    digits = body.rlike(r"^\d+\z")
    millis_from_text = body.try_cast("decimal(38,0)")
    iso = F.when(body.rlike(RFC3339_SHAPE), F.try_to_timestamp(body)).when(
        body.rlike(GMT_SHAPE), F.try_to_timestamp(F.regexp_replace(body, "GMT$", "Z")))
    return (
        F.when(number, F.timestamp_micros(F.round(millis_from_number * 1000).try_cast("long")))
        .when(digits & (millis_from_text > 0),
              F.timestamp_micros(F.try_multiply(millis_from_text.try_cast("long"), F.lit(1000))))
        .otherwise(iso)
    )


def event_date(measurement_time: Column, fetched_at: Column, ingested_at: Column) -> Column:
    """UTC day of the measurement time, else the fetch time, else the ingest time."""
    return F.to_date(F.coalesce(measurement_time, fetched_at, ingested_at))
