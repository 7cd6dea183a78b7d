"""Small hand-built inputs for row-level rules: hemodynamics, rolling HRV, grading,
combining, explanation and the alert cooldown."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from vitalspark.functions.vitals import grade
from vitalspark.operators import  features, scoring


def test_hemodynamic_features(spark):
    df = spark.createDataFrame([(75.0, 120.0, 80.0)], "hr double, sys double, dia double")
    r = df.select(
        features.mean_arterial_pressure(F.col("sys"), F.col("dia")).alias("map"),
        features.pulse_pressure(F.col("sys"), F.col("dia")).alias("pp"),
        features.rate_pressure_product(F.col("hr"), F.col("sys")).alias("rpp"),
    ).first()
    assert r["map"] == pytest.approx(93.333333, abs=1e-6)
    assert r["pp"] == 40 and r["rpp"] == 9000


@pytest.mark.parametrize("chunk_rows", [3, 1_000_000])
def test_centered_rolling_hrv(spark, chunk_rows):
    t0 = dt.datetime(2026, 3, 1)
    rows = [(i, "P1", t0 + dt.timedelta(minutes=i), hr) for i, hr in enumerate([70.0, 72.0, 74.0, 76.0, 78.0])]
    rows += [(10, "P2", t0, 50.0)]  # another patient never enters P1's frames
    df = spark.createDataFrame(rows, "msg_id long, patient_id string, ts timestamp, hr double")
    out = {r["msg_id"]: r["hrv"] for r in features.rolling_hrv(df, chunk_rows=chunk_rows).collect()}
    assert out[0] is None and out[1] is None and out[3] is None and out[4] is None and out[10] is None
    assert out[2] == pytest.approx(3.162278, abs=1e-6)


def test_grading_thresholds(spark):
    df = spark.createDataFrame([(0.329,), (0.33,), (0.669,), (0.67,), (None,), (float("nan"),)], "s double")
    assert [r[0] for r in df.select(grade("s")).collect()] == ["LOW", "MEDIUM", "MEDIUM", "HIGH", None, None]


def test_combine_methods(spark):
    df = spark.createDataFrame([(0.8, 0.5)], "a double, f double")
    a, f = F.col("a"), F.col("f")
    r = df.select(*[scoring.combine(a, f, m).alias(m) for m in ("weighted_average", "max", "min", "voting")]).first()
    assert (r[0], r[1], r[2], r[3]) == pytest.approx((0.65, 0.8, 0.5, 0.5))


def test_correlation_of_constant_sparse_and_missing_columns(spark):
    rows = [(0.1, 1.0, None, 3.0), (0.1, 2.0, None, 1.0), (0.1, 4.0, None, None), (0.1, 7.0, None, None), (None, 5.0, None, 8.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    from vitalspark.operators.profile import correlation_matrix

    got = {(r.col_a, r.col_b): (r.n, r.r) for r in correlation_matrix(df, ("a", "b", "c", "d")).collect()}
    assert len(got) == 16 and all(got[a, b] == got[b, a] for a, b in got)
    assert got["a", "b"] == (4, None) and got["b", "c"] == (0, None)
    assert got["b", "d"][0] == 3 and abs(got["b", "d"][1] - np.corrcoef([1, 2, 5], [3, 1, 8])[0, 1]) < 1e-9
    assert len(correlation_matrix(df.where("false"), ("a", "b")).where("n = 0 and r is null").collect()) == 4
