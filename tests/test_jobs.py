"""Training recipes, batch detection, score context and the feature export."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitalspark.functions.vitals import DEFAULT_BASELINE, MODEL_VITALS
from vitalspark.operators.features import FEATURES
from vitalspark.plans import catalog, jobs
from vitalspark.sources import readings
from vitalspark.sources.tables import read_table


def test_split_follows_the_order_of_records(spark, sf001):
    table = pd.read_parquet(f"{sf001}/vital_records.parquet").sort_values(["recorded_at", "record_id"])
    got = catalog.ordered_split(spark, sf001).orderBy("position").toPandas()
    assert got.record_id.tolist() == table.record_id.tolist()
    n = len(table)
    assert got.split.tolist() == ["train"] * int(0.6 * n) + ["validation"] * (int(0.8 * n) - int(0.6 * n)) + ["test"] * (n - int(0.8 * n))


def test_row_recipe_cleans_splits_and_detects(spark, sf001, tmp_path):
    table = pd.read_parquet(f"{sf001}/vital_records.parquet")
    vitals = list(MODEL_VITALS)
    rows = table.fillna(table[vitals].mean()).assign(label=table.label, age=table.age).drop_duplicates()
    low, high = (np.percentile(rows[vitals], q, axis=0) for q in (25, 75))
    inside = ((rows[vitals] >= low - 1.5 * (high - low)) & (rows[vitals] <= high + 1.5 * (high - low))).all(axis=1)
    kept = rows[inside].sort_values(["recorded_at", "record_id"])
    summary = {(r.model, r.split): r for r in jobs.train_row_models(spark, sf001, str(tmp_path / "models"), epochs=2).collect()}
    cut = int(0.8 * len(kept))
    for model in ("isolation_forest", "autoencoder"):
        assert (summary[model, "train"].n, summary[model, "test"].n) == (cut, len(kept) - cut)
    scaler, *_ = jobs.load_models(spark, str(tmp_path / "models"))
    assert [scaler.centre[v] for v in vitals] == pytest.approx(kept[vitals][:cut].mean().tolist())

    found = catalog.detect_batch(spark, sf001, str(tmp_path / "models")).toPandas()
    assert sorted(found.record_id) == sorted(table.record_id.unique())
    np.testing.assert_allclose(found.anomaly_score, (found.forest_score + found.autoencoder_score) / 2)
    level = np.select([found.anomaly_score >= 0.67, found.anomaly_score >= 0.33], ["HIGH", "MEDIUM"], "LOW")
    assert found.severity.tolist() == level.tolist()
    totals = found[["total_samples", "total_anomalies", "total_high_risk"]].drop_duplicates().to_numpy().tolist()
    assert totals == [[len(found), (level != "LOW").sum(), (level == "HIGH").sum()]]


def test_window_recipe_counts_windows_of_each_part(spark, sf001, tmp_path):
    rows = readings.valid_readings(read_table(spark, sf001, "vital_msgs")).select("patient_id", "ts", "msg_id").toPandas()
    rows = rows.sort_values(["ts", "msg_id"], ignore_index=True)
    first, second = int(0.6 * len(rows)), int(0.8 * len(rows))
    summary = jobs.train_window_models(spark, sf001, str(tmp_path / "models"), epochs=1).collect()
    assert len(summary) == 6
    for name, part in {"train": rows[:first], "validation": rows[first:second], "test": rows[second:]}.items():
        windows = sum(len(range(0, n - 9, 2)) for n in part.patient_id.value_counts())
        assert {r.n for r in summary if r.split == name} == {windows}
        assert all(0 <= r.min_score <= r.mean_score <= r.max_score for r in summary if r.split == name)


def test_scores_rise_with_variance_and_trend(spark, sf001):
    logs = pd.read_parquet(f"{sf001}/anomaly_logs.parquet").set_index("id")
    units, context = np.array([std for _, std in DEFAULT_BASELINE.values()]), {}
    for id, text in logs.window_data.dropna().items():
        window = np.array(json.loads(text)) / units
        slopes = np.polyfit(np.arange(len(window)), window, 1)[0]
        context[id] = window.var(axis=0).mean(), slopes[np.abs(slopes).argmax()]
    varied, steep = np.percentile(np.abs(list(context.values())), 75, axis=0)
    got = catalog.contextual_severity(spark, sf001).collect()
    assert len(got) == len(logs)
    for r in got:
        if r.id not in context:
            assert r.variance is None and r.trend is None and r.factor == 1
            continue
        variance, trend = context[r.id]
        assert (r.variance, abs(r.trend)) == (pytest.approx(variance, abs=1e-9), pytest.approx(abs(trend), abs=1e-9))
        assert r.adjusted_score == pytest.approx(min(r.anomaly_score * r.factor, 1))
        if abs(variance - varied) > 1e-9 and abs(abs(trend) - steep) > 1e-9:  # rounding decides on the line itself
            assert r.factor == pytest.approx((1.1 if variance > varied else 1) * (1.15 if abs(trend) > steep else 1))


def test_exported_features_have_mean_0_and_width_1(spark, sf001, tmp_path):
    normalized = jobs.extract_features_job(spark, sf001, str(tmp_path / "out"))
    for name, n in (("engineered", None), ("normalized", normalized.count())):
        written = spark.read.option("header", True).csv(str(tmp_path / "out" / name))
        assert written.columns == ["record_id", *FEATURES] and n in (None, written.count())
    figures = written.agg(*[f(F.col(c).cast("double")) for c in FEATURES for f in (F.avg, F.stddev_pop)]).first()
    assert list(figures[::2]) == pytest.approx([0] * len(FEATURES), abs=1e-6)
    assert list(figures[1::2]) == pytest.approx([1] * len(FEATURES), abs=1e-6)


@pytest.mark.parametrize("job", [jobs.train_row_models, jobs.train_window_models, jobs.save_load_models])
def test_training_leaves_no_table_in_memory(spark, data_dir, job):
    def held() -> set:
        return set(spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray())

    before = held()
    job(spark, f"{data_dir}/sf0.001").collect()
    assert held() <= before
