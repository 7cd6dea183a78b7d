"""Reports over the anomaly log: summaries, per-patient lists, pages,
recent and high-severity views, dashboard figures and the incremental
per-patient statistics.

Times are UTC.  Reports that look back from "now" take an explicit
``as_of`` so that they are reproducible.  "Newest first" always means
``timestamp`` descending then ``id`` descending, so ties are deterministic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.times import utc_clock
from vitalspark.functions.vitals import BASELINE_STATS, MESSAGE_KEYS, SEVERITIES
from vitalspark.functions.stats import one_row
from vitalspark.operators.sequence import ranked


def newest_first() -> tuple[Column, Column]:
    return F.col("timestamp").desc(), F.col("id").desc()


def last_key() -> Column:
    """Ordering key of log rows: (timestamp, id)."""
    return F.struct(F.col("timestamp"), F.col("id"))


def _ts(as_of: str) -> Column:
    return F.to_timestamp(F.lit(as_of))


def lookback(logs: DataFrame, as_of: str, hours: float, inclusive_start: bool = True) -> DataFrame:
    """Rows with ``as_of - hours <=`` (or ``<``) timestamp ``<= as_of``."""
    start = _ts(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600))
    lower = F.col("timestamp") >= start if inclusive_start else F.col("timestamp") > start
    return logs.where(lower & (F.col("timestamp") <= _ts(as_of)))


def severity_counts() -> list[Column]:
    return [F.count_if(F.col("severity") == s).alias(f"{s.lower()}_count") for s in ("HIGH", "MEDIUM", "LOW")]


def anomaly_summary(logs: DataFrame, as_of: str, hours: float = 24) -> DataFrame:
    """Totals over the lookback: rows, per-severity counts, alerts sent, mean score (4 dp, 0 if none)."""
    w = lookback(logs, as_of, hours)
    return w.agg(
        F.count(F.lit(1)).alias("total"),
        *severity_counts(),
        F.count_if(F.col("alert_sent")).alias("alerts_sent"),
        F.coalesce(F.bround(F.avg("anomaly_score"), 4), F.lit(0.0)).alias("avg_score"),
    )


def counts_by_severity(logs: DataFrame, as_of: str, hours: float = 24) -> DataFrame:
    """Count per severity over the lookback; all three levels always present."""
    w = lookback(logs, as_of, hours)
    wide = w.agg(*[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITIES])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("severity"), F.col(s).alias("count")) for s in SEVERITIES
    ])))


def patient_list(logs: DataFrame, sort_by: str = "last_seen") -> DataFrame:
    """Per patient: anomaly count, HIGH count, last seen and mean score (4 dp), ranked.

    ``sort_by`` is ``anomaly_count``, ``anomaly_rate`` (the mean score) or
    anything else for last seen; always descending, ties by patient id.
    """
    per = logs.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        F.count_if(F.col("severity") == "HIGH").alias("high_count"),
        F.max("timestamp").alias("last_seen"),
        F.bround(F.avg("anomaly_score"), 4).alias("avg_score"),
    )
    key = {"anomaly_count": "anomaly_count", "anomaly_rate": "avg_score"}.get(sort_by, "last_seen")
    return ranked(per, [F.col(key).desc(), F.col("patient_id")]).select(
        "rank", "patient_id", "anomaly_count", "high_count", "last_seen", "avg_score")


def stats_by_patient(logs: DataFrame) -> DataFrame:
    """The per-patient statistics view, ranked by total descending (ties by patient id)."""
    per = logs.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_anomalies"),
        *severity_counts(),
        F.count_if(F.col("alert_sent")).alias("alert_count"),
        F.avg("anomaly_score").alias("avg_score"),
        F.max("timestamp").alias("last_anomaly_time"),
    )
    return ranked(per, [F.col("total_anomalies").desc(), F.col("patient_id")]).select(
        "rank", "patient_id", "total_anomalies", "high_count", "medium_count", "low_count",
        "alert_count", "avg_score", "last_anomaly_time",
    )


def store_totals(logs: DataFrame, baselines: DataFrame) -> DataFrame:
    """Log rows, HIGH rows and the number of baseline rows, as one row."""
    a = one_row(logs.agg(F.count(F.lit(1)).alias("log_rows"), F.count_if(F.col("severity") == "HIGH").alias("high_rows")))
    n = baselines.count()
    return logs.sparkSession.createDataFrame([(a["log_rows"], a["high_rows"], n)], "log_rows bigint, high_rows bigint, patients bigint")


def dashboard_kpis(logs: DataFrame) -> DataFrame:
    """Headline figures: totals per severity, mean score, 'HH:mm' of the latest row."""
    return logs.agg(
        F.count(F.lit(1)).alias("total"),
        *severity_counts(),
        F.avg("anomaly_score").alias("avg_score"),
        utc_clock(F.max_by("timestamp", last_key())).alias("last_time"),
    )


def vitals_from_map(m: str | Column, names=("hr", "spo2", "temp", "sys_bp", "dia_bp")) -> list[Column]:
    mm = F.col(m) if isinstance(m, str) else m
    return [F.try_element_at(mm, F.lit(k)).alias(n) for k, n in zip(MESSAGE_KEYS, names)]


def dashboard_series(logs: DataFrame, n: int = 20) -> DataFrame:
    """The last ``n`` rows overall, numbered oldest first, with 'HH:mm' labels and vitals.

    ``orderBy(...).limit(n)`` is planned as a top-k: each task keeps ``n``
    rows, so only ``n`` rows per task are shuffled.
    """
    last = logs.orderBy(*newest_first()).limit(n)
    pos = F.row_number().over(Window.orderBy("timestamp", "id"))
    return last.select(
        pos.cast("int").alias("pos"), "id", utc_clock(F.col("timestamp")).alias("label"), "patient_id",
        "anomaly_score", "severity", *vitals_from_map("vital_signs"),
    )


def _ranked(logs: DataFrame, n: int, newest: bool = True) -> DataFrame:
    """Top ``n`` rows per patient; ``row_number <= n`` is planned with a map-side group limit."""
    order = newest_first() if newest else (F.col("timestamp"), F.col("id"))
    w = Window.partitionBy("patient_id").orderBy(*order)
    return logs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def patient_anomalies(logs: DataFrame, limit: int = 100, severity: str | None = None) -> DataFrame:
    """Each patient's newest ``limit`` log rows, optionally of one severity."""
    if severity:
        logs = logs.where(F.col("severity") == severity)
    r = _ranked(logs, limit)
    return r.select("patient_id", F.col("rank").cast("int"), "id", "timestamp", "severity", "anomaly_score")


def patient_history(logs: DataFrame, as_of: str, hours: float = 168, limit: int = 100,
                    severity: str | None = None) -> DataFrame:
    """Each patient's newest ``limit`` rows within the lookback."""
    w = lookback(logs, as_of, hours)
    if severity:
        w = w.where(F.col("severity") == severity)
    r = _ranked(w, limit)
    return r.select("patient_id", F.col("rank").cast("int"), "id", "timestamp", "severity", "anomaly_score", "alert_sent")


def latest_anomalies(logs: DataFrame, as_of: str, hours: float = 24, limit: int = 50) -> DataFrame:
    """The newest ``limit`` rows of the lookback across all patients."""
    top = lookback(logs, as_of, hours).orderBy(*newest_first()).limit(limit)
    rank = F.row_number().over(Window.orderBy(*newest_first()))
    return top.select(rank.cast("int").alias("rank"), "id", "patient_id", "timestamp", "severity", "anomaly_score",
                      "primary_contributor")


def recent_anomalies(logs: DataFrame, as_of: str, hours: float = 24) -> DataFrame:
    """The recent-anomalies view: rows after ``as_of - hours`` up to ``as_of``, newest first."""
    w = lookback(logs, as_of, hours, inclusive_start=False)
    rows = w.select("id", "patient_id", "timestamp", "severity", "anomaly_score", "primary_contributor", "alert_sent")
    return ranked(rows, newest_first()).select("rank", *rows.columns)


def high_severity(logs: DataFrame) -> DataFrame:
    """The high-severity view: every HIGH row, newest first, with its explanation."""
    h = logs.where(F.col("severity") == "HIGH")
    rows = h.select("id", "patient_id", "timestamp", "anomaly_score", "primary_contributor", "explanation")
    return ranked(rows, newest_first()).select("rank", *rows.columns)


def vitals_trend(logs: DataFrame, vital: str = "HR", limit: int = 100) -> DataFrame:
    """The oldest ``limit`` rows per patient with one vital's value and baseline.

    Rows whose ``vital_signs`` lacks the vital are dropped after the limit,
    so ``pos`` keeps its place among the first ``limit`` rows.
    """
    r = _ranked(logs, limit, newest=False)
    cur = F.try_element_at("vital_signs", F.lit(vital))
    return r.where(cur.isNotNull()).select(
        "patient_id", F.col("rank").cast("int").alias("pos"), "id", "timestamp",
        cur.alias("current_value"), F.try_element_at("baseline_vitals", F.lit(vital)).alias("baseline_value"),
    )


def all_vitals_trend(logs: DataFrame, limit: int = 100) -> DataFrame:
    """The oldest ``limit`` rows per patient with all vitals and their baselines."""
    return _ranked(logs, limit, newest=False).select(
        "patient_id", F.col("rank").cast("int").alias("pos"), "id", "timestamp", "severity",
        F.col("vital_signs").alias("vitals"), F.col("baseline_vitals").alias("baseline"))


def search_anomalies(logs: DataFrame, patient_id: str | None = None, severity: str | None = None,
                     only_alerts: bool = False, start_time: str | None = None, end_time: str | None = None,
                     page: int = 1, per_page: int = 50) -> DataFrame:
    """One page of the filtered log, newest first, with total, pages and page flags."""
    f = logs
    if patient_id is not None:
        f = f.where(F.col("patient_id") == patient_id)
    if severity is not None:
        f = f.where(F.col("severity") == severity)
    if only_alerts:
        f = f.where(F.col("alert_sent"))
    if start_time is not None:
        f = f.where(F.col("timestamp") >= _ts(start_time))
    if end_time is not None:
        f = f.where(F.col("timestamp") <= _ts(end_time))
    total = f.count()
    pages = math.ceil(total / per_page) if total else 0
    offset = (page - 1) * per_page
    rows = f.orderBy(*newest_first()).offset(offset).limit(per_page) if offset else f.orderBy(*newest_first()).limit(per_page)
    row_no = F.row_number().over(Window.orderBy(*newest_first()))
    return rows.select(
        row_no.cast("int").alias("row_no"), "id", "patient_id", "timestamp", "severity", "anomaly_score", "alert_sent",
        F.lit(total).cast("long").alias("total"), F.lit(pages).cast("long").alias("pages"),
        F.lit(page < pages).alias("has_next"), F.lit(page > 1).alias("has_prev"),
    )


def patient_detail(logs: DataFrame, baselines: DataFrame, recent: int = 10) -> DataFrame:
    """Per patient: counts, last time, mean score (4 dp), stored baseline, latest id, last ``recent`` ids.

    Counts come from a partially aggregated group-by; the last rows from a
    per-patient top-k; both meet in a join of two per-patient tables.
    """
    agg = logs.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total"),
        *severity_counts(),
        F.max("timestamp").alias("last_time"),
        F.bround(F.avg("anomaly_score"), 4).alias("avg_score"),
        F.max_by("id", last_key()).alias("latest_id"),
    )
    last = _ranked(logs.select("patient_id", "timestamp", "id"), recent).groupBy("patient_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("timestamp", "id"))), lambda e: e["id"]).alias("recent_ids")
    )
    b = baselines.select("patient_id", F.struct(*BASELINE_STATS).alias("baseline")).dropDuplicates(["patient_id"])
    return agg.join(b, "patient_id", "left").join(last, "patient_id", "left").select(
        "patient_id", "total", "high_count", "medium_count", "low_count", "last_time", "avg_score", "baseline",
        "latest_id", "recent_ids",
    )


STAT_COLUMNS = (
    "patient_id", "total_anomalies", "high_severity_count", "medium_severity_count", "low_severity_count",
    "latest_severity", "anomaly_rate", "last_hr", "last_spo2", "last_temperature", "last_sysbp", "last_diabp",
    "last_vital_timestamp", "latest_anomaly_timestamp", "first_seen", "last_updated",
)


def merge_patient_stats(stats: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Fold newly logged rows into the per-patient statistics snapshot.

    New rows are aggregated per patient first (partial aggregation), then
    merged with the snapshot in one full outer join.  Counters add up; the
    latest values move only when the newest new row, by (timestamp, id), is
    not older than the stored latest anomaly.
    """
    last = F.max_by(F.struct("severity", "vital_signs", "timestamp"), last_key())
    n = new_rows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("severity") == "HIGH").alias("_h"),
        F.count_if(F.col("severity") == "MEDIUM").alias("_m"),
        F.count_if(F.col("severity") == "LOW").alias("_l"),
        last.alias("_last"),
        F.min("timestamp").alias("_first"),
        F.max("created_at").alias("_updated"),
    )
    s = stats.select(*[F.col(c).alias(f"s_{c}") if c != "patient_id" else F.col(c) for c in STAT_COLUMNS],
                     F.lit(True).alias("_stored"))
    j = s.join(n, "patient_id", "full_outer")
    has_s = F.col("_stored").isNotNull()
    has_n = F.col("_n").isNotNull()
    take = has_n & (~has_s | (F.col("_last.timestamp") >= F.col("s_latest_anomaly_timestamp")))
    vit = F.col("_last.vital_signs")

    def pick(new: Column, old: str) -> Column:
        return F.when(take, new).otherwise(F.col(f"s_{old}"))

    def add(old: str, new: str) -> Column:
        return (F.coalesce(F.col(f"s_{old}"), F.lit(0)) + F.coalesce(F.col(new), F.lit(0))).cast("long")

    return j.select(
        "patient_id",
        F.when(has_n, add("total_anomalies", "_n")).otherwise(F.col("s_total_anomalies")).alias("total_anomalies"),
        F.when(has_n, add("high_severity_count", "_h")).otherwise(F.col("s_high_severity_count")).alias("high_severity_count"),
        F.when(has_n, add("medium_severity_count", "_m")).otherwise(F.col("s_medium_severity_count")).alias("medium_severity_count"),
        F.when(has_n, add("low_severity_count", "_l")).otherwise(F.col("s_low_severity_count")).alias("low_severity_count"),
        pick(F.col("_last.severity"), "latest_severity").alias("latest_severity"),
        F.when(has_s, F.col("s_anomaly_rate")).otherwise(F.lit(0.0)).alias("anomaly_rate"),
        *[pick(F.try_element_at(vit, F.lit(k)), f"last_{p}").alias(f"last_{p}")
          for k, p in zip(MESSAGE_KEYS, ("hr", "spo2", "temperature", "sysbp", "diabp"))],
        pick(F.col("_last.timestamp"), "last_vital_timestamp").alias("last_vital_timestamp"),
        pick(F.col("_last.timestamp"), "latest_anomaly_timestamp").alias("latest_anomaly_timestamp"),
        F.when(has_s, F.col("s_first_seen")).otherwise(F.col("_first")).alias("first_seen"),
        F.when(has_n, F.col("_updated")).otherwise(F.col("s_last_updated")).alias("last_updated"),
    )


# Reference SQL (DuckDB, tables registered as views) for the packaged reports,
# at the reporting moment 2026-03-31 00:00 UTC.
LAST_DAY_SUMMARY_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE severity = 'HIGH') AS high_count,
       count(*) FILTER (WHERE severity = 'MEDIUM') AS medium_count,
       count(*) FILTER (WHERE severity = 'LOW') AS low_count,
       count(*) FILTER (WHERE alert_sent) AS alerts_sent,
       coalesce(round_even(avg(anomaly_score), 4), 0.0) AS avg_score
FROM anomaly_logs
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-30 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
"""

LAST_DAY_COUNTS_BY_SEVERITY_SQL = """
SELECT s.severity, count(l.id) AS count
FROM (VALUES ('LOW'), ('MEDIUM'), ('HIGH')) s(severity)
LEFT JOIN anomaly_logs l ON l.severity = s.severity
  AND l."timestamp" >= TIMESTAMPTZ '2026-03-30 00:00:00+00' AND l."timestamp" <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
GROUP BY s.severity
"""

PATIENTS_BY_LAST_SEEN_SQL = """
SELECT row_number() OVER (ORDER BY last_seen DESC, patient_id) AS rank, *
FROM (SELECT patient_id, count(*) AS anomaly_count,
             count(*) FILTER (WHERE severity = 'HIGH') AS high_count,
             max("timestamp") AS last_seen, round_even(avg(anomaly_score), 4) AS avg_score
      FROM anomaly_logs GROUP BY patient_id)
"""

PATIENT_STATISTICS_VIEW_SQL = """
SELECT row_number() OVER (ORDER BY total_anomalies DESC, patient_id) AS rank, *
FROM (SELECT patient_id, count(*) AS total_anomalies,
             count(*) FILTER (WHERE severity = 'HIGH') AS high_count,
             count(*) FILTER (WHERE severity = 'MEDIUM') AS medium_count,
             count(*) FILTER (WHERE severity = 'LOW') AS low_count,
             count(*) FILTER (WHERE alert_sent) AS alert_count,
             avg(anomaly_score) AS avg_score, max("timestamp") AS last_anomaly_time
      FROM anomaly_logs GROUP BY patient_id)
"""

STORE_TOTALS_SQL = """
SELECT (SELECT count(*) FROM anomaly_logs) AS log_rows,
       (SELECT count(*) FROM anomaly_logs WHERE severity = 'HIGH') AS high_rows,
       (SELECT count(*) FROM patient_baselines) AS patients
"""

DASHBOARD_HEADLINE_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE severity = 'HIGH') AS high_count,
       count(*) FILTER (WHERE severity = 'MEDIUM') AS medium_count,
       count(*) FILTER (WHERE severity = 'LOW') AS low_count,
       avg(anomaly_score) AS avg_score,
       strftime(timezone('UTC', arg_max("timestamp", ("timestamp", id))), '%H:%M') AS last_time
FROM anomaly_logs
"""

NEWEST_PER_PATIENT_SQL = """
SELECT patient_id, CAST(rank AS INTEGER) AS rank, id, "timestamp", severity, anomaly_score
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY "timestamp" DESC, id DESC) AS rank
      FROM anomaly_logs)
WHERE rank <= 100
"""

LATEST_LAST_DAY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank,
       id, patient_id, "timestamp", severity, anomaly_score, primary_contributor
FROM anomaly_logs
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-30 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
ORDER BY "timestamp" DESC, id DESC
LIMIT 50
"""

RECENT_VIEW_SQL = """
SELECT row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS rank,
       id, patient_id, "timestamp", severity, anomaly_score, primary_contributor, alert_sent
FROM anomaly_logs
WHERE "timestamp" > TIMESTAMPTZ '2026-03-30 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
"""

HIGH_SEVERITY_VIEW_SQL = """
SELECT row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS rank,
       id, patient_id, "timestamp", anomaly_score, primary_contributor, explanation
FROM anomaly_logs WHERE severity = 'HIGH'
"""

LAST_WEEK_PER_PATIENT_SQL = """
SELECT patient_id, CAST(rank AS INTEGER) AS rank, id, "timestamp", severity, anomaly_score, alert_sent
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY "timestamp" DESC, id DESC) AS rank
      FROM anomaly_logs
      WHERE "timestamp" >= TIMESTAMPTZ '2026-03-24 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2026-03-31 00:00:00+00')
WHERE rank <= 100
"""

HEART_RATE_TREND_SQL = """
SELECT patient_id, CAST(pos AS INTEGER) AS pos, id, "timestamp", vital_signs['HR'] AS current_value,
       baseline_vitals['HR'] AS baseline_value
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY "timestamp", id) AS pos FROM anomaly_logs)
WHERE pos <= 100 AND vital_signs['HR'] IS NOT NULL
"""

DASHBOARD_SERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp", id) AS INTEGER) AS pos, id,
       strftime(timezone('UTC', "timestamp"), '%H:%M') AS label, patient_id, anomaly_score, severity,
       vital_signs['HR'] AS hr, vital_signs['SpO2'] AS spo2, vital_signs['Temperature'] AS temp,
       vital_signs['SysBP'] AS sys_bp, vital_signs['DiaBP'] AS dia_bp
FROM (SELECT * FROM anomaly_logs ORDER BY "timestamp" DESC, id DESC LIMIT 20)
"""
