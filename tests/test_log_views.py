"""Queries over the anomaly log, the alert file, the message table and baselines against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pandas as pd
import pytest

from vitalspark.functions.vitals import BASELINE_PREFIXES, BASELINE_STATS, READING_VITALS
from vitalspark.plans import catalog
from vitalspark.sources import readings
from vitalspark.sources.tables import read_table

AS_OF = pd.Timestamp("2026-03-31")


def table(folder, name):
    """A stored table whose times are UTC without a zone, as Spark returns them."""
    rows = pd.read_parquet(f"{folder}/{name}.parquet")
    return rows.assign(**{c: rows[c].dt.tz_localize(None) for c in rows.select_dtypes("datetimetz")})


@pytest.fixture(scope="module")
def logs(sf001):
    return table(sf001, "anomaly_logs").sort_values(["timestamp", "id"], ignore_index=True)


@pytest.fixture(scope="module")
def baselines(sf001):
    return table(sf001, "patient_baselines").set_index("patient_id")


@pytest.fixture(scope="module")
def arrived(spark, sf001):
    """Valid readings in order of arrival."""
    found = readings.valid_readings(read_table(spark, sf001, "vital_msgs")).toPandas()
    return found.sort_values(["arrived_at", "msg_id"], ignore_index=True)


@pytest.fixture(scope="module")
def alert_lines(sf001):
    """``(time, line id, fields)`` of each well-formed line of the alert file."""
    found = []
    for row in table(sf001, "alert_log_lines").itertuples():
        try:
            fields = json.loads(row.line)
            at = dt.datetime.fromisoformat(fields["timestamp"])
        except (ValueError, TypeError, KeyError):
            continue
        if isinstance(fields.get("patient_id"), str):
            found.append((pd.Timestamp(at if at.tzinfo is None else at.astimezone(dt.timezone.utc).replace(tzinfo=None)), row.line_id, fields))
    return sorted(found, key=lambda f: f[:2])


def plain(value):
    return None if value is None or isinstance(value, float) and math.isnan(value) else value


def test_search_returns_one_page(spark, sf001, logs):
    hits = logs[(logs.severity == "HIGH") & logs.alert_sent.eq(True) & logs.timestamp.between("2026-03-10", "2026-03-20")][::-1]
    got = catalog.search_anomalies(spark, sf001).orderBy("row_no").collect()
    assert [(r.row_no, r.id) for r in got] == list(enumerate(hits.id[50:100], 1)) and got
    pages = math.ceil(len(hits) / 50)
    assert {(r.total, r.pages, r.has_next, r.has_prev) for r in got} == {(len(hits), pages, pages > 2, True)}


def test_patient_detail(spark, sf001, logs, baselines):
    got = {r.patient_id: r for r in catalog.patient_detail(spark, sf001).collect()}
    groups = dict(list(logs.groupby("patient_id")))
    assert got.keys() == groups.keys()
    for patient, g in groups.items():
        r, levels = got[patient], g.severity.value_counts()
        assert (r.total, r.high_count, r.medium_count, r.low_count) == (len(g), *(levels.get(s, 0) for s in ("HIGH", "MEDIUM", "LOW")))
        assert (r.last_time, r.latest_id, r.recent_ids) == (g.timestamp.iloc[-1], g.id.iloc[-1], g.id.tail(10).tolist())
        assert r.avg_score == pytest.approx(g.anomaly_score.mean(), abs=5.1e-5)
        stored = tuple(plain(v) for v in baselines.loc[patient, list(BASELINE_STATS)]) if patient in baselines.index else None
        assert (None if r.baseline is None else tuple(map(plain, r.baseline))) == stored


def test_baselines_by_vital(spark, sf001, baselines):
    got = catalog.get_baselines(spark, sf001).collect()
    assert len(got) == len(baselines)
    for r in got:
        stored = baselines.loc[r.patient_id]
        for prefix in BASELINE_PREFIXES:
            assert (plain(r[prefix]["mean"]), plain(r[prefix]["std"])) == (plain(stored[f"{prefix}_mean"]), plain(stored[f"{prefix}_std"]))


def test_advice_follows_the_rules(spark, sf001, logs):
    rules = {(r.vital, r.severity): r.advice for r in table(sf001, "advice_rules").itertuples()}
    got = {r.id: r for r in catalog.recommend(spark, sf001).collect()}
    assert got.keys() == set(logs.id)
    for row in logs.itertuples():
        r, rule = got[row.id], rules.get((row.primary_contributor, row.severity))
        assert r.matched == (rule is not None)
        if rule is not None or row.primary_contributor is None:
            assert r.advice == rule
        else:
            assert row.primary_contributor in r.advice


def test_new_log_rows_are_merged_into_statistics(spark, sf001, logs):
    before = table(sf001, "patient_stats").set_index("patient_id")
    new = dict(list(logs[logs.created_at >= "2026-03-21"].groupby("patient_id")))
    got = {r.patient_id: r for r in catalog.merge_patient_stats(spark, sf001).collect()}
    assert got.keys() == set(before.index) | new.keys() and new
    vitals = {"last_hr": "HR", "last_spo2": "SpO2", "last_temperature": "Temperature", "last_sysbp": "SysBP", "last_diabp": "DiaBP"}
    for patient, r in got.items():
        expected = before.loc[patient].to_dict() if patient in before.index else dict.fromkeys(before.columns, 0)
        if patient in new:
            g = new[patient]
            last = g.iloc[-1]
            expected["total_anomalies"] += len(g)
            for s in ("high", "medium", "low"):
                expected[f"{s}_severity_count"] += (g.severity == s.upper()).sum()
            if patient not in before.index or last.timestamp >= expected["latest_anomaly_timestamp"]:
                signs = dict(last.vital_signs)
                expected |= {"latest_severity": last.severity, "last_vital_timestamp": last.timestamp, "latest_anomaly_timestamp": last.timestamp,
                             **{c: signs.get(v) for c, v in vitals.items()}}
            if patient not in before.index:
                expected["first_seen"] = g.timestamp.min()
            expected["last_updated"] = g.created_at.max()
        assert {c: plain(r[c]) for c in before.columns} == {c: plain(v) for c, v in expected.items()}


def test_alerts_of_the_last_day(spark, sf001, alert_lines):
    expected = {id: (at, f["patient_id"], f.get("severity"), f.get("anomaly_score"), f.get("primary_contributor"))
                for at, id, f in alert_lines if AS_OF - pd.Timedelta(days=1) < at <= AS_OF}
    got = {r.line_id: (r.ts, r.patient_id, r.severity, r.anomaly_score, r.primary_contributor) for r in catalog.read_alert_log(spark, sf001).collect()}
    assert got == expected and got


def test_patients_in_cooldown(spark, sf001, alert_lines):
    moment, pause = pd.Timestamp("2026-03-20 12:00"), pd.Timedelta(minutes=30)
    last = {f["patient_id"]: (at, f.get("severity")) for at, _, f in alert_lines if at <= moment}
    got = {r.patient_id: tuple(r)[1:] for r in catalog.cooldown_status(spark, sf001).select(
        "patient_id", "in_cooldown", "last_alert_time", "last_severity", "next_possible_time").collect()}
    assert got == {p: (moment < at + pause, at, severity, at + pause) for p, (at, severity) in last.items()}


def test_trailing_means(spark, sf001, arrived):
    ordered = arrived.sort_values(["patient_id", "ts", "msg_id"])
    means = ordered.groupby("patient_id")[list(READING_VITALS)].rolling(5).mean().droplevel(0)
    expected = means.add_suffix("_mean5").assign(msg_id=ordered.msg_id).sort_values("msg_id", ignore_index=True)
    got = catalog.rolling_mean(spark, sf001).toPandas().sort_values("msg_id", ignore_index=True)
    pd.testing.assert_frame_equal(got[expected.columns], expected, atol=1e-6)


def test_tracked_patients(spark, sf001, arrived, baselines):
    groups = dict(list(arrived.groupby("patient_id")))
    recent = catalog.recent_vitals(spark, sf001).toPandas().sort_values(["patient_id", "pos"])
    status = {r.patient_id: r for r in catalog.tracker_status(spark, sf001).collect()}
    expired = {r.patient_id: (r.last_ts, r.reading_count) for r in catalog.expire_patients(spark, sf001).collect()}
    assert status.keys() == groups.keys() == set(recent.patient_id)
    for patient, of in recent.groupby("patient_id"):
        last = groups[patient].tail(10)
        assert of.pos.tolist() == list(range(1, len(last) + 1)) and of.msg_id.tolist() == last.msg_id.tolist()
        np.testing.assert_array_equal(of[list(READING_VITALS)], last[list(READING_VITALS)])
    for patient, g in groups.items():
        r, n = status[patient], len(g)
        assert (r.reading_count, r.window_fill, r.retained, r.active, r.last_update, r.has_baseline) == (
            n, min(n, 10), min(n, 1000), n >= 10, g.ts.iloc[-1], patient in baselines.index)
    assert expired == {p: (g.ts.max(), len(g)) for p, g in groups.items() if g.ts.max() < AS_OF - pd.Timedelta(days=7)}


def test_legacy_messages_as_vectors(spark, sf001):
    keys = ("heart_rate", "blood_pressure_sys", "blood_pressure_dia", "temperature", "oxygen_saturation", "glucose_level", "cholesterol", "timestamp")
    msgs, expected = table(sf001, "vital_msgs"), {}
    for m in msgs[(msgs.topic == "vitals.legacy") & msgs.payload.notna()].itertuples():
        try:
            fields = json.loads(m.payload)
        except ValueError:
            continue
        expected[m.msg_id] = fields.get("patient_id"), [fields.get(k, 0) for k in keys]
    got = {r.msg_id: r for r in catalog.parse_legacy_msgs(spark, sf001).collect()}
    assert got.keys() == expected.keys() and got
    for id, (patient, values) in expected.items():
        assert got[id].patient_id == patient
        if all(v is None or type(v) in (int, float) and not math.isnan(v) for v in values):
            assert got[id].features == values


def test_published_messages_read_back(spark, sf001):
    names = {"HR": "heart_rate", "SpO2": "oxygen_saturation", "Temperature": "temperature", "SysBP": "blood_pressure_sys", "DiaBP": "blood_pressure_dia"}
    records = table(sf001, "vital_records")
    expected = [(r["record_id"], r["patient_id"], None if pd.isna(r["recorded_at"]) else r["recorded_at"].strftime("%Y-%m-%dT%H:%M:%S.%f"),
                 *[plain(r[c]) for c in names.values()]) for r in records.to_dict("records")]
    got = []
    for r in catalog.publish_readings(spark, sf001).collect():
        value = json.loads(r.value)
        assert value.keys() == {"patient_id", "timestamp", *names} and r.key == value["patient_id"]
        got.append((r.record_id, r.key, value["timestamp"], *[value[k] for k in names]))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
