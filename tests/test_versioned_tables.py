"""Stored tables that grow run after run, and batches that are replayed."""

from __future__ import annotations

import pytest

from vitalspark.plans import catalog

EARLY, MIDDLE = "2026-03-21T00:00:00Z", "2026-03-26T00:00:00Z"


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("job, start", [
    (catalog.merge_patient_stats, EARLY), (catalog.apply_baseline_requests, None), (catalog.ingest_anomaly_requests, None)])
def test_two_runs_equal_one_over_both_batches(spark, sf001, tmp_path, job, start):
    at_once = rows(job(spark, sf001, str(tmp_path / "once"), start))
    first = rows(job(spark, sf001, str(tmp_path / "twice"), start, MIDDLE))
    assert rows(job(spark, sf001, str(tmp_path / "twice"), MIDDLE)) == at_once != first
    for replayed in ((start, MIDDLE), (MIDDLE, None)):
        assert rows(job(spark, sf001, str(tmp_path / "twice"), *replayed)) == at_once
