"""From log records to measurements: capture, decode, flatten, validate, de-duplicate.

Everything here is a narrow transformation: no shuffle.  Repeated entries
share a content id only inside one message (the id includes the log
position), so de-duplication runs inside each record's measurement array
with higher-order functions instead of a shuffle on the id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.ids import event_id
from aerolake.functions.times import event_date, parse_iso_utc
from aerolake.sources.schemas import MESSAGE

PROCESSED_COLUMNS = [
    "event_id", "fetched_at", "source_country", "country", "city", "location", "latitude",
    "longitude", "parameter", "value", "unit", "measurement_time", "kafka_timestamp",
    "kafka_partition", "kafka_offset", "ingested_at", "event_date",
]


def as_of_literal(as_of) -> Column:
    """A processing time given as a ``datetime``, text or Column."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, datetime):
        return F.lit(as_of).cast("timestamp")
    return F.lit(str(as_of)).cast("timestamp")


def capture_raw(records: DataFrame, as_of) -> DataFrame:
    """Raw-zone rows: every record unchanged, with its log position and capture time."""
    return records.select(
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("payload"),
        as_of_literal(as_of).alias("ingested_at"),
    )


# A message written without spaces or escapes, with known fields of fitting types only.  Such a
# text is one valid JSON object, so nothing else about it needs checking.
_TEXT = r'(?:"[^"\\\x00-\x1F]*+"|null)'
_NUMBER = r"(?:-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|null)"
_NEXT = r"(?:,(?![\]}])|(?=[\]}]))"
_ENTRY = rf'\{{(?:(?:"(?:parameter|unit|lastUpdated)":{_TEXT}|"value":{_NUMBER}){_NEXT})++\}}'
_PLACE = rf'\{{(?:"(?:latitude|longitude)":{_NUMBER}{_NEXT})++\}}'
_RESULT = (rf'\{{(?:(?:"(?:location|city|country)":{_TEXT}|"coordinates":{_PLACE}'
           rf'|"measurements":\[(?:{_ENTRY}{_NEXT})*+\]){_NEXT})++\}}')
_PLAIN = rf'^\{{(?:(?:"(?:source|country|fetched_at)":{_TEXT}|"result":{_RESULT}){_NEXT})++\}}\z'
# Of other texts, those that need a closer look: a text field with another kind of value, or a list of
# measurements that is not plainly one object after another.
_UNUSUAL = (r'"(?=[a-z])(?:(?:source|country|fetched_at|location|city|parameter|unit|lastUpdated)"\s*:\s*[^"\sn]'
            r'|measurements"\s*:\s*\[(?!(?:\s*\{[^{}]*+\}\s*,?)*+\s*\]))')


def _only_fitting(text: Column) -> Column:
    """The message written anew with only the fields whose JSON type fits the schema."""
    def field(value: Column, name: str, kind: str, types: str) -> Column:
        found = F.schema_of_variant(F.try_variant_get(value, f"$.{name}", "variant")).rlike(f"^({types})")
        return F.when(found, F.try_variant_get(value, f"$.{name}", kind)).alias(name.split(".")[-1])

    def texts(value: Column, *names: str) -> list[Column]:
        return [field(value, n, "string", "STRING") for n in names]

    def numbers(value: Column, *names: str) -> list[Column]:
        return [field(value, n, "double", "BIGINT|DECIMAL|DOUBLE|FLOAT") for n in names]

    doc = F.try_parse_json(text)
    entries = F.transform(F.try_variant_get(doc, "$.result.measurements", "array<variant>"), lambda m: F.struct(
        *texts(m, "parameter", "unit", "lastUpdated"), *numbers(m, "value")))
    result = F.struct(*texts(doc, "result.location", "result.city", "result.country"), entries.alias("measurements"),
                      F.struct(*numbers(doc, "result.coordinates.latitude", "result.coordinates.longitude")).alias("coordinates"))
    fitting = F.to_json(F.struct(*texts(doc, "source", "country", "fetched_at"), result.alias("result")))
    return F.when(doc.isNotNull(), fitting).otherwise(text)


def _is_object(text: Column) -> Column:
    """Whether the whole text is one valid JSON object."""
    # As an entry of a list, text around the object shows as a further entry or an error.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    alone &= F.rtrim(text).endswith("}") | (F.json_array_length(F.concat(F.lit("[0,"), text, F.lit("]"))) == 2)
    opens = text.startswith("{") | text.rlike(r"^\s+\{")
    return F.when(text.rlike(_PLAIN), F.lit(True)).otherwise(F.coalesce(opens & alone, F.lit(False)))


def _parsed(text: Column, objects_only: bool = False) -> Column:
    """The message parsed with the fixed schema; with ``objects_only``, null for texts that are no JSON object."""
    # Inside an array step, the long expression for few messages doesn't slow down the others.
    closer = F.when(text.rlike(_UNUSUAL), F.transform(F.array(text), _only_fitting)[0]).otherwise(text)
    if objects_only:
        closer = F.when(_is_object(text), closer)
    return F.from_json(F.when(text.rlike(_PLAIN), text).otherwise(closer), MESSAGE, {"allowNonNumericNumbers": "false"})


def decode_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``doc`` (the message parsed with the fixed schema) and ``is_object``.

    ``is_object`` is true only when the whole text is one valid JSON object.
    A field of another JSON type is null without affecting other fields, and so is
    each field of a measurement that is no object.  Only messages with such fields
    are written anew before they are parsed; the others are parsed as they are.
    """
    text = F.col(payload)
    return df.withColumn("doc", _parsed(text)).withColumn("is_object", _is_object(text))


def records_as_raw(records: DataFrame) -> DataFrame:
    """Records renamed to the raw-zone columns used downstream (no capture time)."""
    return records.select(
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("value").cast("string").alias("payload"),
    )


def parse_messages(raw: DataFrame) -> DataFrame:
    """One row per record whose payload is a JSON object, with the envelope fields."""
    d = decode_payload(raw.where("payload IS NOT NULL")).where("is_object")
    m = F.col("doc.result.measurements")
    return d.select(
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        F.col("kafka_timestamp").alias("timestamp"),
        F.col("doc.source").alias("source"),
        F.col("doc.country").alias("source_country"),
        F.col("doc.fetched_at").alias("fetched_at_text"),
        F.col("doc.result.location").alias("location"),
        F.col("doc.result.city").alias("city"),
        F.col("doc.result.country").alias("country"),
        F.when(m.isNull(), F.lit(0)).otherwise(F.size(m)).cast("int").alias("n_measurements"),
    )


def flatten_measurements(raw: DataFrame) -> DataFrame:
    """One row per measurement entry in array order; an empty list gives one null row."""
    d = decode_payload(raw.where("payload IS NOT NULL")).where("is_object")
    flat = d.select(
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        F.col("doc.result.location").alias("location"),
        F.col("doc.result.city").alias("city"),
        F.col("doc.result.country").alias("country"),
        F.col("doc.result.coordinates.latitude").alias("latitude"),
        F.col("doc.result.coordinates.longitude").alias("longitude"),
        F.col("doc.fetched_at").alias("fetched_at_text"),
        F.posexplode_outer("doc.result.measurements").alias("pos", "m"),
    )
    return flat.select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"), "location", "city",
        "country", "latitude", "longitude",
        F.col("m.parameter").alias("parameter"),
        F.col("m.value").alias("value"),
        F.col("m.unit").alias("unit"),
        F.col("m.lastUpdated").alias("last_updated"),
        "fetched_at_text",
    )


def parse_event_times(flat: DataFrame) -> DataFrame:
    """Fetch and measurement times of flattened rows as UTC timestamps."""
    return flat.select(
        "partition", "offset", "pos",
        parse_iso_utc(F.col("fetched_at_text")).alias("fetched_at"),
        parse_iso_utc(F.col("last_updated")).alias("measurement_time"),
    )


def keep_valid_measurements(flat: DataFrame) -> DataFrame:
    """Rows with a non-null parameter and value; no whitelist or range check."""
    return flat.where(F.col("parameter").isNotNull() & F.col("value").isNotNull())


def valid_measurement_counts(flat: DataFrame) -> DataFrame:
    """Rows kept and dropped by the validity rule, per parameter spelling."""
    ok = F.col("parameter").isNotNull() & F.col("value").isNotNull()
    return flat.groupBy("parameter").agg(
        F.count_if(ok).alias("kept"), F.count_if(~ok).alias("dropped"))


def measurement_event_ids(flat: DataFrame) -> DataFrame:
    """Content id of every valid flattened row."""
    v = keep_valid_measurements(flat)
    return v.select(
        "partition", "offset", "pos",
        event_id(F.col("city"), F.col("location"), F.col("parameter"), F.col("value"),
                 parse_iso_utc(F.col("last_updated")), F.col("partition"), F.col("offset"))
        .alias("event_id"))


def _dedup_key(parameter: Column, value: Column, measurement_time: Column) -> Column:
    """In-message identity of an entry, equal exactly when the content ids are equal.

    Within one record city, location, partition and offset are shared, so
    the id differs only by parameter, value text and time text (to the
    second).  Comparing typed values is cheaper than building the text; the
    flag keeps ``-0.0`` apart from ``0.0`` as their texts differ.
    """
    return F.struct(
        F.coalesce(parameter, F.lit("")).alias("p"),
        value.alias("v"),
        (value == 0) & (value.cast("string") == "-0.0"),
        F.coalesce(F.floor(F.unix_micros(measurement_time) / F.lit(1_000_000)),
                   F.lit(None).cast("long")).alias("t"),
        measurement_time.isNull().alias("no_t"),
    )


def _keyed_valid_entries(df: DataFrame) -> DataFrame:
    """Add ``entries``: valid entries with position, parsed time and identity key.

    Each array step is its own projection so every element is parsed once.
    """
    entries = F.filter(
        F.transform(
            F.col("doc.result.measurements"),
            lambda m, i: F.struct(
                i.alias("pos"),
                m.getField("parameter").alias("parameter"),
                m.getField("value").alias("value"),
                m.getField("unit").alias("unit"),
                m.getField("lastUpdated").alias("last_updated"),
            ),
        ),
        lambda e: e.getField("parameter").isNotNull() & e.getField("value").isNotNull(),
    )
    df = df.withColumn("_valid", entries)
    timed = F.transform(F.col("_valid"), lambda e: e.withField(
        "measurement_time", parse_iso_utc(e.getField("last_updated"))))
    df = df.withColumn("_timed", timed).drop("_valid")
    keyed = F.transform(F.col("_timed"), lambda e: e.withField("k", _dedup_key(
        e.getField("parameter"), e.getField("value"), e.getField("measurement_time"))))
    df = df.withColumn("entries", keyed).drop("_timed")
    return df.withColumn("_keys", F.transform(F.col("entries"), lambda e: e.getField("k")))


def _seen_before(entries: Column, pos: Column, e: Column, measurement_time: Column) -> Column:
    """Whether an entry before ``pos`` has the content id of entry ``e``; times are only read where the rest is equal."""
    value = e.getField("value")

    def same(other: Column) -> Column:
        zero_sign = (value != 0) | (other.getField("value").cast("string") == value.cast("string"))
        seconds = F.unix_seconds(parse_iso_utc(other.getField("lastUpdated")))
        return F.coalesce((other.getField("parameter") == e.getField("parameter")) & (other.getField("value") == value)
                          & zero_sign & seconds.eqNullSafe(F.unix_seconds(measurement_time)), F.lit(False))

    return (pos > 0) & F.exists(F.slice(entries, 1, pos), same)


def processed_with_pos(raw: DataFrame, as_of=None) -> DataFrame:
    """Processed measurements plus ``pos`` (array position) for ordering ties.

    ``raw`` has the raw-zone columns; when it carries ``ingested_at`` that is
    used, otherwise ``as_of`` is stamped.  Equal content ids keep the earliest
    array entry.
    """
    # Texts that are no object give no entries; a filter on them would read every text again.
    d = raw.where("payload IS NOT NULL").withColumn("doc", _parsed(F.col("payload"), objects_only=True))
    ingested = F.col("ingested_at") if "ingested_at" in raw.columns else as_of_literal(as_of)
    d = d.select(
        parse_iso_utc(F.col("doc.fetched_at")).alias("fetched_at"),
        F.col("doc.country").alias("source_country"),
        F.col("doc.result.country").alias("country"),
        F.col("doc.result.city").alias("city"),
        F.col("doc.result.location").alias("location"),
        F.col("doc.result.coordinates.latitude").alias("latitude"),
        F.col("doc.result.coordinates.longitude").alias("longitude"),
        "kafka_timestamp", "kafka_partition", "kafka_offset", ingested.alias("ingested_at"),
        F.col("doc.result.measurements").alias("entries"),
    )
    # posexplode_outer plus a filter: a plain explode makes the optimizer
    # infer a non-empty-array filter and push it below the projections,
    # which would evaluate the JSON decoding twice.
    e = d.select("*", F.posexplode_outer("entries").alias("pos", "e")).where(
        F.col("e.parameter").isNotNull() & F.col("e.value").isNotNull())
    measurement_time = parse_iso_utc(F.col("e.lastUpdated"))
    e = e.where(~_seen_before(F.col("entries"), F.col("pos"), F.col("e"), measurement_time))
    out = e.select(
        "fetched_at", "source_country", "country", "city", "location", "latitude", "longitude",
        F.col("e.parameter").alias("parameter"),
        F.col("e.value").alias("value"),
        F.col("e.unit").alias("unit"),
        measurement_time.alias("measurement_time"),
        "kafka_timestamp", "kafka_partition", "kafka_offset", "ingested_at", "pos",
    )
    out = out.withColumn(
        "event_date",
        event_date(F.col("measurement_time"), F.col("fetched_at"), F.col("ingested_at")),
    ).withColumn(
        "event_id",
        event_id(F.col("city"), F.col("location"), F.col("parameter"), F.col("value"),
                 F.col("measurement_time"), F.col("kafka_partition"), F.col("kafka_offset")),
    )
    return out


def processed_measurements(raw: DataFrame, as_of=None) -> DataFrame:
    """Validated, de-duplicated measurements with lineage, event day and content id."""
    return processed_with_pos(raw, as_of).select(*PROCESSED_COLUMNS)


def repeated_measurements(raw: DataFrame) -> DataFrame:
    """Content ids shared by several entries of one message, with copies and kept entry."""
    d = decode_payload(raw).where("is_object").select(
        "kafka_partition", "kafka_offset", "doc")
    d = _keyed_valid_entries(d)
    firsts = F.filter(
        F.transform(F.col("entries"), lambda e, i: e.withField(
            "first", F.array_position(F.col("_keys"), e.getField("k")) == i + 1
        ).withField(
            "copies", F.size(F.filter(F.col("_keys"), lambda k: k == e.getField("k"))))),
        lambda e: e.getField("first") & (e.getField("copies") > 1),
    )
    e = d.select("kafka_partition", "kafka_offset", "doc",
                 F.explode_outer(firsts).alias("e")).where(F.col("e").isNotNull())
    return e.select(
        event_id(F.col("doc.result.city"), F.col("doc.result.location"),
                 F.col("e.parameter"), F.col("e.value"), F.col("e.measurement_time"),
                 F.col("kafka_partition"), F.col("kafka_offset")).alias("event_id"),
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        F.col("e.copies").cast("long").alias("copies"),
        F.col("e.pos").alias("kept_pos"),
    )


def rejected_records(raw: DataFrame) -> DataFrame:
    """Records yielding no processed measurement, with the reason."""
    d = decode_payload(raw)
    m = F.col("doc.result.measurements")
    valid = F.filter(m, lambda x: x.getField("parameter").isNotNull()
                     & x.getField("value").isNotNull())
    reason = (
        F.when(~F.col("is_object"), F.lit("not_object"))
        .when(m.isNull() | (F.size(m) == 0), F.lit("no_measurements"))
        .when(F.size(valid) == 0, F.lit("no_valid_measurement"))
    )
    return d.select(
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        reason.alias("reason"),
        F.col("payload"),
    ).where(F.col("reason").isNotNull())
