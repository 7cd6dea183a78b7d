"""Publishing readings as keyed JSON messages to a topic or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.times import utc_iso
from vitalspark.functions.vitals import clean_double


def reading_messages(records: DataFrame) -> DataFrame:
    """``record_id, key, value``: one JSON reading message per record, keyed by patient.

    The time is ISO 8601 in UTC with microseconds and no zone; NULL or NaN
    values and a NULL time are written as JSON null.
    """
    value = F.to_json(F.struct(
        F.col("patient_id").alias("patient_id"),
        utc_iso(F.col("recorded_at")).alias("timestamp"),
        clean_double("heart_rate").alias("HR"),
        clean_double("oxygen_saturation").alias("SpO2"),
        clean_double("temperature").alias("Temperature"),
        clean_double("blood_pressure_sys").alias("SysBP"),
        clean_double("blood_pressure_dia").alias("DiaBP"),
    ), {"ignoreNullFields": "false"})
    return records.select("record_id", F.col("patient_id").alias("key"), value.alias("value"))


def write_messages(messages: DataFrame, path: str) -> None:
    """Write messages to a folder sink, one JSON line per message, grouped in files by key."""
    messages.repartition("key").sortWithinPartitions("key").select("key", "value").write.mode("append").json(path)


def write_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish messages to a Kafka topic keyed by patient (needs the Spark Kafka connector)."""
    (messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
     .option("kafka.acks", "all").option("kafka.retries", "3").save())
