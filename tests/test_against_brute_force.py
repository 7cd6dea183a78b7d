"""Operators against straightforward single-process versions over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitalspark.operators import  profile, sequence
from vitalspark.plans import catalog
from vitalspark.sources import readings
from vitalspark.sources.tables import read_table

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
NUM = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
KEYS = ("HR", "SpO2", "Temperature", "SysBP", "DiaBP")


def _valid(payload):
    if payload is None:
        return None
    try:
        d = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(d, dict) or not isinstance(d.get("patient_id"), str):
        return None
    ts = d.get("timestamp")
    if not isinstance(ts, str) or not ISO.match(ts):
        return None
    t = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    vals = []
    for k in KEYS:
        v = d.get(k)
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, str):
            if not NUM.match(v):
                return None
            v = float(v)
        if not isinstance(v, (int, float)) or math.isnan(v) or math.isinf(v):
            return None
        vals.append(float(v))
    return d["patient_id"], t.astimezone(dt.timezone.utc).replace(tzinfo=None), vals


def test_reading_validation_matches_python(spark, sf001):
    msgs = read_table(spark, sf001, "vital_msgs")
    pdf = msgs.where("topic = 'vitals.readings'").select("msg_id", "payload").toPandas()
    expected = {}
    for mid, p in zip(pdf["msg_id"], pdf["payload"]):
        v = _valid(p)
        if v is not None:
            expected[int(mid)] = v
    got = {r["msg_id"]: r for r in readings.valid_readings(msgs).collect()}
    assert set(got) == set(expected)
    for mid, (pid, ts, vals) in expected.items():
        r = got[mid]
        assert r["patient_id"] == pid and r["ts"] == ts
        assert [r["hr"], r["spo2"], r["temperature"], r["sys_bp"], r["dia_bp"]] == pytest.approx(vals)
    rejected = {r["msg_id"] for r in readings.quarantined_readings(msgs).collect()}
    assert not rejected & set(got) and rejected | set(got) == set(int(m) for m in pdf["msg_id"])


def _python_windows(r: pd.DataFrame, size: int, stride: int):
    out = []
    for pid in sorted(r["patient_id"].unique(), key=lambda s: s.encode()):
        g = r[r["patient_id"] == pid].sort_values(["ts", "msg_id"])
        vals = g[["hr", "spo2", "temperature", "sys_bp", "dia_bp"]].to_numpy()
        for s in range(0, len(g) - size + 1, stride):
            out.append((pid, s, int(g["msg_id"].iloc[s + size - 1]), vals[s:s + size].ravel().tolist()))
    return out


def test_catalog_queries_run_on_odd_rows(spark, data_dir):
    odd = f"{data_dir}/odd"
    for q in (catalog.describe_vitals, catalog.correlation_matrix, catalog.patient_detail, catalog.alert_cooldown,
              catalog.explain_readings, catalog.vital_trends, catalog.kernel_density, catalog.merge_patient_stats):
        q(spark, odd).collect()


def test_running_totals_and_ranks_across_ranges(spark):
    rng = np.random.default_rng(2)
    rows = [(i, None if i % 50 == 0 else int(rng.integers(0, 30)), int(rng.integers(0, 9))) for i in range(2_000)]
    df = spark.createDataFrame(rows, "id long, k int, v int").repartition(7)
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, -r[0]))  # nulls first
    order = [F.col("k"), F.col("id").desc()]
    before = dict(zip([r[0] for r in ordered], np.cumsum([0] + [r[2] for r in ordered]).tolist()))
    assert {r["id"]: r.t for r in sequence.running_total(df, order, F.col("v"), "t").collect()} == before
    assert [r["id"] for r in sequence.ranked(df, order).orderBy("rank").collect()] == [r[0] for r in ordered]
    assert sequence.ranked(df.where("false"), order).count() == 0


def test_density_matches_a_sum_over_all_values(spark, sf001):
    records = read_table(spark, sf001, "vital_records")
    got = {}
    for r in catalog.kernel_density(spark, sf001).collect():
        got.setdefault(r.vital, []).append((r.x, r.density))
    for vital, points in got.items():
        x = records.select(F.col(vital).cast("double")).toPandas()[vital].dropna().to_numpy()
        grid, density = np.array(sorted(points)).T
        h = x.std(ddof=1) * len(x) ** -0.2
        expected = np.array([np.exp(-0.5 * ((g - x) / h) ** 2).mean() / (h * np.sqrt(2 * np.pi)) for g in grid])
        np.testing.assert_allclose(density, expected, atol=1e-3 * expected.max())
        assert np.allclose(grid, np.linspace(x.min(), x.max(), 200))
