"""Scaling, outlier removal, splitting and CSV files on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspark.operators import clean

COLS = ("pulse", "weight")
VALUES = np.array([(61.0, 70.5), (64.0, 82.0), (64.0, 55.5), (72.0, 91.0), (85.0, 64.0), (77.0, 73.5), (69.0, 78.0)])


@pytest.fixture()
def measured(spark):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(VALUES.tolist())], "record_id long, pulse double, weight double")


def test_standardize_population_std(measured):
    model = clean.fit_standardize(measured, COLS)
    assert [model.centre[c] for c in COLS] == pytest.approx(VALUES.mean(0).tolist())
    assert [model.scale[c] for c in COLS] == pytest.approx(VALUES.std(0).tolist())
    stats = model.transform(measured, ("record_id",)).agg(*[F.avg(c) for c in COLS], *[F.stddev_pop(c) for c in COLS]).first()
    assert list(stats) == pytest.approx([0, 0, 1, 1], abs=1e-12)


def test_iqr_removes_only_the_outlier(spark, measured):
    df = measured.unionByName(spark.createDataFrame([(70, 240.0, 75.0)], measured.schema))
    low, high = np.quantile([*VALUES[:, 0], 240.0], [0.25, 0.75])
    assert clean.iqr_fences(df, COLS)["pulse"] == pytest.approx((low - 1.5 * (high - low), high + 1.5 * (high - low)))
    kept = clean.iqr_outlier_filter(df, COLS)
    assert kept.where("kept").count() == len(VALUES) and [r[0] for r in kept.where("not kept").collect()] == [70]


def test_impute_and_scale_with_nulls(spark):
    rows = [(0, 70.0, 1.0), (1, 75.0, None), (2, None, 3.0), (3, 80.0, 4.0), (4, 72.0, 5.0)]
    df = spark.createDataFrame(rows, "record_id long, hr double, x double")
    model = clean.fit_impute_scale(df, ("hr", "x"))
    assert model.centre["hr"] == pytest.approx(74.25)
    assert model.scale["hr"] == pytest.approx(3.368976, abs=1e-6)
    out = {r["record_id"]: r for r in model.transform(df, ("record_id",)).collect()}
    assert out[2]["hr"] == 0 and out[1]["x"] == 0


def test_zscore_constant_and_null_never_mark(spark):
    rows = [(i, float(i), 5.0, None if i == 3 else float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "record_id long, a double, b double, c double")
    kept = {r[0]: r[1] for r in clean.zscore_outlier_filter(df, ("a", "b", "c")).collect()}
    assert kept[4] and kept[5] and not kept[0] and not kept[9]


def test_ordered_split_positions(spark, sf001):
    from vitalspark.plans import catalog

    out = catalog.ordered_split(spark, sf001).toPandas()
    n = len(out)
    assert sorted(out["position"]) == list(range(n))
    counts = out["split"].value_counts()
    assert counts["train"] == int(0.6 * n) and counts["train"] + counts["validation"] == int(0.8 * n)


def test_csv_round_trip_with_declared_schema(spark, tmp_path):
    from vitalspark.sources.csv_io import read_csv, write_csv

    df = spark.createDataFrame([(1, "P1", 98.6), (2, "P2", None)], "record_id long, patient_id string, temperature double")
    write_csv(df, str(tmp_path / "t"))
    back = read_csv(spark, str(tmp_path / "t"), "record_id long, patient_id string, temperature double", "fahrenheit")
    rows = {r["record_id"]: r["temperature"] for r in back.collect()}
    assert rows[1] == pytest.approx(37.0) and rows[2] is None
