"""Queries over clinical records against pandas and numpy versions of the same figures."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from vitalspark.functions.vitals import MEASURED, NORMAL_RANGES
from vitalspark.operators.features import FEATURES
from vitalspark.plans import catalog


@pytest.fixture(scope="module")
def records(sf001):
    table = pd.read_parquet(f"{sf001}/vital_records.parquet")
    return table.astype({c: float for c in MEASURED}).sort_values(["patient_id", "recorded_at", "record_id"], ignore_index=True)


@pytest.fixture(scope="module")
def made(records):
    """The engineered features, in the order of ``records``."""
    r, f = records, pd.DataFrame(index=records.index)
    f[["HR", "SpO2", "Temp", "SysBP", "DiaBP", "Glucose", "Cholesterol", "Age"]] = r[[
        "heart_rate", "oxygen_saturation", "temperature", "blood_pressure_sys", "blood_pressure_dia", "glucose_level", "cholesterol", "age"]]
    f["MAP"] = (f.SysBP + 2 * f.DiaBP) / 3
    f["PP"] = f.SysBP - f.DiaBP
    f["RPP"] = f.HR * f.SysBP
    f["HRV"] = f.groupby(r.patient_id)["HR"].transform(lambda v: pd.Series(
        [v.iloc[i - 2:i + 3].std() if 2 <= i < len(v) - 2 and v.iloc[i - 2:i + 3].notna().all() else np.nan for i in range(len(v))], v.index))
    f["SpO2_deviation"] = 97.5 - f.SpO2
    f["Temp_deviation"] = (f.Temp - 37).abs()
    return f


def same(got: pd.DataFrame, expected: pd.DataFrame, by: list[str]) -> None:
    """Equal values in the columns of ``expected``, whatever the order of rows, number types and kinds of missing values."""
    got, expected = (d[list(expected.columns)].sort_values(by, ignore_index=True) for d in (got, expected))
    pd.testing.assert_frame_equal(got.astype(expected.dtypes.to_dict()), expected, rtol=1e-7, atol=1e-7)


def by_column(df) -> dict:
    return {r[0]: r for r in df.collect()}


def quartiles(x: pd.Series) -> np.ndarray:
    return np.percentile(x.dropna(), [25, 50, 75])


def test_missing_values_become_means(spark, sf001, records):
    expected = records.fillna({c: records[c].mean() for c in MEASURED})
    same(catalog.fill_missing(spark, sf001).toPandas(), expected[["record_id", "patient_id", *MEASURED]], ["record_id"])


def test_minmax_scaling(spark, sf001, records):
    x = records[list(MEASURED)]
    expected = ((x - x.min()) / (x.max() - x.min())).assign(record_id=records.record_id)
    same(catalog.minmax_scale_vitals(spark, sf001).toPandas(), expected, ["record_id"])


def test_engineered_features(spark, sf001, records, made):
    got = catalog.engineered_features(spark, sf001).toPandas()
    assert list(got.columns) == ["record_id", *FEATURES] and list(made.columns) == list(FEATURES)
    same(got, made.assign(record_id=records.record_id), ["record_id", "HRV"])


def test_feature_statistics_and_variances(spark, sf001, made):
    stats, ranks = by_column(catalog.feature_stats(spark, sf001)), by_column(catalog.variance_ranking(spark, sf001))
    selected = by_column(catalog.select_by_variance(spark, sf001))
    order = sorted(FEATURES, key=lambda f: (-made[f].var(), f))
    for i, name in enumerate(FEATURES):
        x, s = made[name], stats[name]
        assert (s["count"], s.missing_count) == (x.count(), x.isna().sum())
        assert [s.missing_percent, s["mean"], s["std"], s["min"], s.q25, s.median, s.q75, s["max"]] == pytest.approx(
            [100 * x.isna().mean(), x.mean(), x.std(), x.min(), *quartiles(x), x.max()])
        assert [ranks[name].variance, ranks[name].std, ranks[name].cv] == pytest.approx([x.var(), x.std(), x.std() / x.mean()], rel=1e-6)
        assert ranks[name]["rank"] == order.index(name) + 1
        assert selected[name].position == i + 1 and selected[name].selected == (x.var() > 0.01)


def test_redundant_features_are_dropped_greedily(spark, sf001, made):
    r, left, chosen = made.corr().abs(), list(FEATURES), []
    while left:
        first, *rest = left
        chosen.append(first)
        left = [f for f in rest if r.loc[first, f] < 0.8]
    got = by_column(catalog.select_by_correlation(spark, sf001))
    assert [f for f in FEATURES if got[f].selected] == chosen and len(chosen) < len(FEATURES)


def test_heart_rate_outliers_by_both_rules(spark, sf001, records):
    x = records.heart_rate
    low, _, high = quartiles(x)
    spread = 1.5 * (high - low)
    marked = {"iqr": (x < low - spread) | (x > high + spread), "zscore": ((x - x.mean()) / x.std()).abs() > 3}
    got = catalog.flag_outliers(spark, sf001).toPandas()
    for method, rows in marked.items():
        assert rows.any()
        assert sorted(got[got.method == method].record_id) == sorted(records.record_id[rows])


def test_validation_counts_nulls_and_repeats(spark, sf001, records):
    got = by_column(catalog.validate_vital_records(spark, sf001))
    assert set(got) == set(records.columns)
    for name, r in got.items():
        assert (r.null_count, r.row_count, r.duplicate_rows) == (records[name].isna().sum(), len(records), records.duplicated().sum())
        assert r.null_percent == pytest.approx(100 * records[name].isna().mean())
    assert [got[c].kind for c in ("age", "patient_id", "recorded_at")] == ["numeric", "categorical", "other"]


def test_distributions_boxes_and_histograms(spark, sf001, records):
    shapes, boxes = by_column(catalog.distribution_profile(spark, sf001)), by_column(catalog.box_stats(spark, sf001))
    bins = catalog.vital_histograms(spark, sf001).toPandas()
    for name in MEASURED:
        x = records[name].dropna()
        q1, median, q3 = quartiles(x)
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert [shapes[name].iqr, shapes[name].skewness, shapes[name].kurtosis] == pytest.approx([q3 - q1, x.skew(), x.kurt()], rel=1e-6)
        box = boxes[name]
        assert [box.q1, box.median, box.q3, box.lower_whisker, box.upper_whisker] == pytest.approx(
            [q1, median, q3, x[x >= low].min(), x[x <= high].max()])
        assert box.outliers == ((x < low) | (x > high)).sum()
        of = bins[bins.column_name == name].sort_values("bin")
        place = np.minimum(np.floor(30 * (x - x.min()) / (x.max() - x.min())), 29).astype(int)
        assert of["count"].tolist() == np.bincount(place, minlength=30).tolist()
        np.testing.assert_allclose([*of.lower, of.upper.iloc[-1]], np.linspace(x.min(), x.max(), 31))
        if name in NORMAL_RANGES:
            assert (of.normal_low.iloc[0], of.normal_high.iloc[0]) == tuple(NORMAL_RANGES[name])


def test_strong_correlations_come_ranked(spark, sf001, records):
    names = [r.column_name for r in catalog.describe_vitals(spark, sf001).collect()]
    names = [c for c in MEASURED if c in names]
    r = records[names].corr()
    pairs = [(a, b, r.loc[a, b]) for i, a in enumerate(names) for b in names[i + 1:] if abs(r.loc[a, b]) > 0.5]
    pairs.sort(key=lambda p: -abs(p[2]))
    got = catalog.high_correlations(spark, sf001).orderBy("rank").collect()
    assert [(g.col_a, g.col_b) for g in got] == [p[:2] for p in pairs]
    assert [g.r for g in got] == pytest.approx([p[2] for p in pairs])


def test_patient_statistics_and_trends(spark, sf001, records):
    stats = catalog.patient_vital_stats(spark, sf001).toPandas().set_index(["patient_id", "column_name"])
    trends = catalog.vital_trends(spark, sf001).toPandas().set_index(["patient_id", "vital"])
    vitals = ("heart_rate", "oxygen_saturation", "temperature", "blood_pressure_sys", "blood_pressure_dia")
    groups = dict(list(records.groupby("patient_id")))
    assert len(stats) == len(groups) * len(MEASURED)
    assert len(trends) == sum(g[c].notna().any() for g in groups.values() for c in vitals)
    for patient, g in groups.items():
        for name in MEASURED:
            x, s = g[name], stats.loc[(patient, name)]
            np.testing.assert_allclose(s[["mean", "std", "min", "max", "last_value"]].astype(float),
                                       [x.mean(), x.std(), x.min(), x.max(), x.iloc[-1]], rtol=1e-7, atol=1e-6)
        for name in vitals:
            x = g[name].dropna().to_numpy()
            if not len(x):
                continue
            t = trends.loc[(patient, name)]
            assert (t.n, t.last_value, t["mean"]) == (len(x), x[-1], pytest.approx(x.mean()))
            if len(x) < 2:
                assert pd.isna(t.slope) and t.direction is None
                continue
            slope = np.polyfit(np.arange(len(x)), x, 1)[0]
            assert (t.slope, t.strength) == (pytest.approx(slope, abs=1e-8), pytest.approx(abs(slope), abs=1e-8))
            if abs(slope) > 1e-8:
                assert t.direction == ("increasing" if slope > 0 else "decreasing")
