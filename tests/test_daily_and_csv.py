"""The daily report with late readings, CSV files that keep every value, and detection quality."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitalspark.operators import daily_report, scoring
from vitalspark.sources.csv_io import read_csv, write_csv

READING = "patient_id string, ts timestamp, arrived_at timestamp, hr double, spo2 double, temperature double, sys_bp double, dia_bp double"
UTC = dt.timezone.utc


def test_late_readings_redo_only_their_days(spark, tmp_path):
    def reading(patient, day, hour, hr, arrived):
        return (patient, dt.datetime(2026, 3, day, hour, 59, 59, tzinfo=UTC), dt.datetime(2026, 3, arrived, tzinfo=UTC), hr, 95.0, 37.6, 120.0, 59.0)

    first = [reading("a", 1, 23, 50.0, 2), reading("a", 1, 23, 50.0, 2), reading("a", 1, 23, 101.0, 2), reading("A ", 2, 0, 60.0, 3)]
    path = str(tmp_path / "report")
    daily_report.refresh_days(spark.createDataFrame(first, READING), path, 1)
    rows = {(r.patient_id, r.day.day, r.vital): r for r in daily_report.latest_days(spark, path).collect()}
    assert len(rows) == 10
    hr = rows["a", 1, "HR"]
    assert (hr.readings, hr["mean"], hr["min"], hr["max"], hr.below, hr.above) == (2, 75.5, 50.0, 101.0, 1, 1)
    assert (rows["a", 1, "Temperature"].above, rows["a", 1, "DiaBP"].below, rows["a", 1, "SysBP"].above, rows["a", 1, "SpO2"].below) == (2, 2, 0, 0)

    late = [*first, reading("a", 1, 5, 70.0, 9)]
    daily_report.refresh_days(spark.createDataFrame(late, READING), path, 2, dt.datetime(2026, 3, 5, tzinfo=UTC))
    assert [r.day.day for r in spark.read.parquet(f"{path}/run=2").select("day").distinct().collect()] == [1]
    again = {(r.patient_id, r.day.day, r.vital): r.readings for r in daily_report.latest_days(spark, path).collect()}
    assert len(again) == 10 and again["a", 1, "HR"] == 3 and again["A ", 2, "HR"] == 1


def test_csv_keeps_every_value(spark, tmp_path):
    # Made up: texts that CSV files often damage.
    texts = [" a ", "", None, 'say "x", y', "back\\slash\\", "two\nlines", "cr\r\nlf", "\r", "Zoë", '"', "\\", ",", "a\\\"b"]
    rows = [(2**62 + i, t, dt.datetime(2026, 3, 29, 1, 30, 0, 123456 + i, tzinfo=UTC), 0.1 + i / 3) for i, t in enumerate(texts)]
    schema = "id long, name string, at timestamp, x double"
    df = spark.createDataFrame([*rows, rows[0], (None, "n", None, None)], schema)
    write_csv(df, str(tmp_path / "t"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        back = read_csv(spark, str(tmp_path / "t"), schema, line_breaks=True).select("id", "name", F.unix_micros("at").alias("at"), "x").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(str, back)) == sorted(map(str, df.select("id", "name", F.unix_micros("at").alias("at"), "x").collect()))
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_csv(spark, str(tmp_path / "none"), schema)


def test_detection_quality(spark):
    df = spark.createDataFrame([(0.9, 0.1, 1), (0.5, 0.1, 0), (0.4, 0.1, 1), (0.1, 0.1, 0)], "good double, flat double, label int")
    good, flat = scoring.detection_quality(df, ("good", "flat")).collect()
    assert tuple(good) == ("good", 2, 2, 2, 1, 0.5, 0.5, 0.75)
    assert tuple(flat) == ("flat", 2, 2, 0, 0, None, 0.0, 0.5)
