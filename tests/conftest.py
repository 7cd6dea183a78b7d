"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from vitalspark.session import build_session

TABLES = ("vital_msgs", "vital_records", "patient_baselines", "anomaly_logs", "patient_stats",
          "api_requests", "alert_log_lines", "advice_rules")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vitalspark-tests-")
    s = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con
