"""Feed-wide jobs against plain Python over the sf0.01 messages and log."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_against_brute_force import KEYS, NUM, _valid
from vitalspark.plans import catalog
from vitalspark.sources.tables import read_table


@pytest.fixture(scope="module")
def messages(spark, sf001):
    """All messages in order of arrival."""
    return read_table(spark, sf001, "vital_msgs").select(
        "*", F.unix_micros("arrived_at").alias("us")).orderBy("arrived_at", "msg_id").collect()


def micros(t: dt.datetime) -> int:
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def test_feed_health_by_day(spark, sf001, messages):
    days, seen, newest = {}, set(), None
    for m in messages:
        if m.topic != "vitals.readings":
            continue
        day = days.setdefault(dt.date(1970, 1, 1) + dt.timedelta(days=m.us // 86_400_000_000), Counter(delays=[], behind=[]))
        day["messages"] += 1
        day["redelivered"] += m.payload is not None and (m.msg_key, m.payload) in seen
        seen.add((m.msg_key, m.payload))
        reading = _valid(m.payload)
        day["rejected"] += reading is None
        if reading:
            t = micros(reading[1])
            day["delays"].append((m.us - t) / 1e6)
            day["behind"].append(max(0, (newest or t) - t) / 1e6)
            newest = max(newest or t, t)
    got = {r.day: r for r in catalog.feed_health_report(spark, sf001).collect()}
    assert got.keys() == days.keys()
    for day, e in days.items():
        g = got[day]
        assert (g.messages, g.rejected, g.redelivered) == (e["messages"], e["rejected"], e["redelivered"])
        assert (g.delay_p50, g.delay_p99) == pytest.approx(tuple(np.percentile(e["delays"], [50, 99])), abs=1e-6)
        assert g.max_behind == pytest.approx(max(e["behind"]))


def test_repairs_are_certain_and_stored_once(spark, sf001, messages, tmp_path):
    expected = {}
    for m in messages:
        if m.topic != "vitals.readings" or m.payload is None or _valid(m.payload):
            continue
        try:
            fields = json.loads(m.payload)
        except ValueError:
            continue
        repairs = []
        for key in ("patient_id", "timestamp", *KEYS):
            like = [k for k in fields if k.lower() == key.lower()]
            if key not in fields and len(like) == 1:
                fields[key], repairs = fields[like[0]], ["key_case"]
        if found := re.fullmatch(r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)", str(fields.get("timestamp"))):
            fields["timestamp"] = "{2}-{0}-{1}T{3}:00".format(*found.groups())
            repairs.append("time_format")
        if repairs and (reading := _valid(json.dumps(fields))):
            expected[m.msg_id] = (reading[0], micros(reading[1]), reading[2], repairs)
    for _ in range(2):  # run again, it adds nothing
        got = catalog.repair_rejected_readings(spark, sf001, str(tmp_path)).withColumn("us", F.unix_micros("ts")).collect()
        assert {r.msg_id: (r.patient_id, r.us, [r.hr, r.spo2, r.temperature, r.sys_bp, r.dia_bp], r.repairs) for r in got} == expected
        assert len(got) == len(expected)
    assert {tuple(e[3]) for e in expected.values()} >= {("key_case",), ("time_format",)}


def test_history_of_both_producers(spark, sf001, messages):
    names = ("heart_rate", "oxygen_saturation", "temperature", "blood_pressure_sys", "blood_pressure_dia")
    expected: dict[tuple, list[int]] = {}
    for m in messages:
        if m.topic == "vitals.readings":
            if not (reading := _valid(m.payload)):
                continue
            patient, t, vitals = reading[0], micros(reading[1]), reading[2]
        else:
            try:
                fields = json.loads(m.payload or "")
            except ValueError:
                continue
            values = [fields.get(k) for k in (*names, "timestamp")]
            if not isinstance(fields.get("patient_id"), str) or not all(
                    type(v) in (int, float) and v == v or isinstance(v, str) and NUM.match(v) for v in values):
                continue
            patient, t, vitals = fields["patient_id"], round(float(values[-1]) * 1e6), [float(v) for v in values[:-1]]
            vitals[2] = (vitals[2] - 32) * 5 / 9
        expected.setdefault((m.topic, patient.strip(" ").upper(), t, *vitals), []).append(m.msg_id)
    got = catalog.unify_reading_history(spark, sf001).withColumn("us", F.unix_micros("ts")).collect()
    assert {(r.topic, r.patient_id, r.us, r.hr, r.spo2, r.temperature, r.sys_bp, r.dia_bp): (r.msg_id, r.deliveries) for r in got} == {
        key: (ids[0], len(ids)) for key, ids in expected.items()}
    assert len(got) == len(expected)


def test_windows_before_each_anomaly(spark, sf001, messages):
    by_patient: dict[str, list] = {}
    for m in messages:
        if m.topic == "vitals.readings" and (reading := _valid(m.payload)):
            by_patient.setdefault(reading[0], []).append((micros(reading[1]), m.msg_id, reading[2]))
    logs = {r.id: r for r in read_table(spark, sf001, "anomaly_logs").withColumn("us", F.unix_micros("timestamp")).collect()}
    got = catalog.backfill_window_data(spark, sf001).collect()
    assert len(got) == len(logs)
    for r in got:
        log = logs[r.id]
        before = sorted(x for x in by_patient.get(log.patient_id, []) if x[0] <= log.us)[-10:]
        if log.window_data is not None:
            assert (r.source, r.window_data, r.msg_ids) == ("stored", log.window_data, None)
        elif len(before) == 10:
            assert r.source == "filled" and r.msg_ids == [x[1] for x in before] and json.loads(r.window_data) == [x[2] for x in before]
        else:
            assert (r.source, r.window_data, r.msg_ids) == ("missing", None, None)
    assert {r.source for r in got} == {"stored", "filled", "missing"}


def test_trend_of_all_vitals_and_core_features(spark, sf001):
    logs = read_table(spark, sf001, "anomaly_logs").select("patient_id", "timestamp", "id", "vital_signs", "baseline_vitals").collect()
    oldest: dict[str, list] = {}
    for row in sorted(logs, key=lambda r: (r.patient_id, r.timestamp, r.id)):
        oldest.setdefault(row.patient_id, []).append(row)
    got = catalog.all_vitals_trend(spark, sf001).collect()
    assert len(got) == sum(min(100, len(rows)) for rows in oldest.values())
    for r in got:
        row = oldest[r.patient_id][r.pos - 1]
        assert (r.id, r.vitals, r.baseline) == (row.id, row.vital_signs, row.baseline_vitals)
    core, every = catalog.select_core_features(spark, sf001), catalog.engineered_features(spark, sf001)
    assert core.columns == ["record_id", "HR", "SpO2", "Temp", "SysBP", "DiaBP", "HRV", "MAP"]
    assert core.exceptAll(every.select(*core.columns)).count() == 0 and core.count() == every.count()
