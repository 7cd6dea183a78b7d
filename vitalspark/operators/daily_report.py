"""A report of each patient's vitals by day, of which single days can be redone.

Every run stores the days it computed under its own number, and readers take
each day from the latest run that has it.  So late readings cost only their
own days, and a run that fails leaves the report as it was; it is redone
under the next number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.vitals import MESSAGE_KEYS, READING_VITALS, STRICT_RANGES

STORED = ("patient_id string, vital string, readings long, mean double, min double, max double, below long, above long, "
          "run int, day date")


def utc_day(moment: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(moment)) / 86400).cast("int"))


def summarize_days(readings: DataFrame) -> DataFrame:
    """Per patient, UTC day and vital: readings, mean, range, and values outside the strict normal range.

    Readings equal in patient, time and all vitals are redeliveries and count once.
    """
    once = readings.select("patient_id", "ts", *READING_VITALS).distinct()
    vitals = []
    for name, column in zip(MESSAGE_KEYS, READING_VITALS):
        x, (low, high) = F.col(column), STRICT_RANGES[name]
        vitals.append(F.struct(
            F.lit(name).alias("vital"), F.count(x).alias("readings"), F.avg(x).alias("mean"), F.min(x).alias("min"), F.max(x).alias("max"),
            F.count_if(x < low).alias("below"), F.count_if(x > high).alias("above")))
    return once.groupBy("patient_id", utc_day("ts").alias("day")).agg(F.array(*vitals).alias("vitals")).select(
        "patient_id", "day", F.inline("vitals"))


def refresh_days(readings: DataFrame, path: str, run: int, arrived_after: dt.datetime | None = None) -> None:
    """Store as run number ``run`` the days that got readings after ``arrived_after``, or all days."""
    if arrived_after is not None:
        touched = readings.where(F.col("arrived_at") > F.lit(arrived_after)).select(utc_day("ts").alias("touched")).distinct()
        readings = readings.join(touched, utc_day("ts") == F.col("touched"), "left_semi")
    summarize_days(readings).repartitionByRange("day", "patient_id").write.partitionBy("day").parquet(f"{path}/run={run}")


def latest_days(spark: SparkSession, path: str) -> DataFrame:
    """The report: each day from the latest run that stored it."""
    runs = spark.read.schema(STORED).parquet(path)
    latest = runs.groupBy("day").agg(F.max("run").alias("run"))
    return runs.join(latest, ["day", "run"]).select("patient_id", "day", "vital", "readings", "mean", "min", "max", "below", "above")
