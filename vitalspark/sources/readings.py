"""Parsing of the message landing table into readings.

Messages arrive as UTF-8 JSON text in two topics.  Current readings carry
``patient_id, timestamp, HR, SpO2, Temperature, SysBP, DiaBP``; the legacy
producer sends snake_case measurements with epoch-second times.

Payloads are parsed once into Spark's VARIANT type.  That keeps the JSON
type of every field (string, number, null), which a struct schema would
lose: a struct field typed as string silently accepts a number.  All
checks are column expressions, so parsing runs inside whole-stage code and
works unchanged on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.vitals import MESSAGE_KEYS, READING_VITALS
from vitalspark.operators.sequence import spread

READINGS_TOPIC = "vitals.readings"
LEGACY_TOPIC = "vitals.legacy"

# A decimal number written as text, e.g. "72.5" or "-3", with the exponent a JSON number literal may carry.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# ISO 8601 date and time with 'T', optional fraction, optional Z or +hh:mm.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"

READING_COLUMNS = ("msg_id", "patient_id", "ts", *READING_VITALS)


def _parsed(msgs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Parse ``payload`` once into a struct ``j`` with one VARIANT per key.

    A VARIANT keeps the JSON type of the value (string, number, null);
    an absent key gives NULL and a malformed payload sets ``j._corrupt``.
    The parse is emitted through a one-element ``explode``, a generator, so
    the optimizer cannot copy it into filters pushed down from above.
    """
    fields = ", ".join(f"`{k}`: variant" for k in keys)
    schema = f"struct<{fields}, _corrupt: string>"
    parsed = F.from_json(F.col("payload"), schema, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    return msgs.select("*", F.explode(F.array(parsed)).alias("j"))


def iso_instant(text: Column) -> Column:
    """Instant of an ISO 8601 text; a text without zone is read as UTC."""
    has_zone = text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$")
    return F.when(
        text.rlike(ISO_TIME),
        F.try_to_timestamp(F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))),
    )


def _measurement_ok(text: Column, value: Column) -> Column:
    """A JSON number or a decimal number in text (both arrive as their text); never NaN or infinite."""
    return text.rlike(NUMBER_TEXT) & value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def classify_readings(msgs: DataFrame) -> DataFrame:
    """Validate reading-topic messages; one row per message of the topic.

    Adds ``patient_id, ts`` and the five vitals and ``reason``: NULL for a
    valid message, else a short label naming the first failed check.
    Works on streaming DataFrames too.

    Measurements and the time are read as text (a JSON number arrives as
    its literal, a string as its content), which is all their checks need;
    only ``patient_id`` is kept as a VARIANT, to tell a JSON string from a
    number.  The parse is emitted through a one-element generator so later
    filters reuse it instead of parsing again.
    """
    text_fields = ", ".join(f"`{k}`: string" for k in ("timestamp", *MESSAGE_KEYS))
    schema = f"struct<patient_id: variant, {text_fields}, _corrupt: string>"
    parsed = F.from_json(F.col("payload"), schema, {"columnNameOfCorruptRecord": "_corrupt"})
    m = spread(msgs.where(F.col("topic") == READINGS_TOPIC))
    j = F.col("j")
    p = m.select("*", F.explode(F.array(parsed)).alias("j")).select(
        *m.columns,
        F.inline(F.array(F.struct(
            (j.isNull() | j["_corrupt"].isNotNull()).alias("malformed"),
            F.schema_of_variant(j["patient_id"]).alias("t_patient_id"),
            F.try_variant_get(j["patient_id"], "$", "string").alias("s_patient_id"),
            j["timestamp"].alias("s_timestamp"),
            *[j[k].alias(f"s_{k}") for k in MESSAGE_KEYS],
            *[j[k].try_cast("double").alias(f"d_{k}") for k in MESSAGE_KEYS],
        ))),
    )
    ts = iso_instant(F.col("s_timestamp"))
    no_key = F.col("t_patient_id").isNull() & F.col("s_timestamp").isNull()
    for key in MESSAGE_KEYS:
        no_key = no_key & F.col(f"s_{key}").isNull()

    reason = (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(F.col("malformed") | no_key, F.lit("invalid_json"))
        .when(F.col("t_patient_id").isNull() | (F.col("t_patient_id") == "VOID"), F.lit("missing_patient_id"))
        .when(F.col("t_patient_id") != "STRING", F.lit("patient_id_not_string"))
        .when(F.col("s_timestamp").isNull(), F.lit("missing_timestamp"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
    )
    for key in MESSAGE_KEYS:
        reason = reason.when(F.col(f"s_{key}").isNull(), F.lit(f"missing_{key}"))
    for key in MESSAGE_KEYS:
        reason = reason.when(~_measurement_ok(F.col(f"s_{key}"), F.col(f"d_{key}")), F.lit(f"bad_{key}"))

    cols = [F.col("s_patient_id").alias("patient_id"), ts.alias("ts")] + [
        F.col(f"d_{key}").alias(name) for key, name in zip(MESSAGE_KEYS, READING_VITALS)
    ]
    return p.select(*msgs.columns, *cols, reason.alias("reason"))


def valid_readings(msgs: DataFrame) -> DataFrame:
    """Landed readings: one row per valid reading message, redeliveries kept.

    Columns ``msg_id, patient_id, ts, hr, spo2, temperature, sys_bp,
    dia_bp`` plus ``arrived_at`` for arrival-order operators.
    """
    c = classify_readings(msgs.select("msg_id", "topic", "payload", "arrived_at"))
    return c.where(F.col("reason").isNull()).select(*READING_COLUMNS, "arrived_at")


def quarantined_readings(msgs: DataFrame) -> DataFrame:
    """Reading-topic messages that fail validation, with the failed check."""
    c = classify_readings(msgs.select("msg_id", "topic", "payload", "msg_key", "arrived_at"))
    return c.where(F.col("reason").isNotNull()).select("msg_id", "msg_key", "arrived_at", "reason")


# Legacy feature vector order: the old scorer's eight inputs.
LEGACY_FEATURES = (
    "heart_rate",
    "blood_pressure_sys",
    "blood_pressure_dia",
    "temperature",
    "oxygen_saturation",
    "glucose_level",
    "cholesterol",
    "timestamp",
)


def parse_legacy(msgs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Legacy-topic messages as the eight-value feature vector of the old scorer.

    One row per message whose payload is a JSON object.  An absent key
    gives 0 in its slot, an explicit JSON null gives NULL; values are kept
    as sent (Fahrenheit temperature, epoch-second time).  ``event_time`` is
    the epoch time truncated to microseconds, computed from the exact
    decimal text of the number.  Columns of the message named in ``keep`` follow.
    """
    p = _parsed(spread(msgs.where(F.col("topic") == LEGACY_TOPIC)), ("patient_id", *LEGACY_FEATURES))
    j = F.col("j")

    def slot(key: str) -> Column:
        return F.when(j[key].isNull(), F.lit(0.0)).otherwise(F.try_variant_get(j[key], "$", "double"))

    exact_seconds = F.try_variant_get(j["timestamp"], "$", "decimal(38,12)")
    event_time = F.timestamp_micros(F.floor(exact_seconds * F.lit(1000000)).cast("long"))
    return p.where(j.isNotNull() & j["_corrupt"].isNull()).select(
        "msg_id",
        F.try_variant_get(j["patient_id"], "$", "string").alias("patient_id"),
        F.array(*[slot(k) for k in LEGACY_FEATURES]).alias("features"),
        event_time.alias("event_time"),
        *keep,
    )
