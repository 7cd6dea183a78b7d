"""Named queries over a folder of stored tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a lazy DataFrame (some first fit a few statistics).
Reports that look back from a moment use the fixed reporting moments
below, so that their results are reproducible; the operators they call
take any moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.vitals import MEASURED, MODEL_VITALS, READING_VITALS
from vitalspark.models.common import save_json
from vitalspark.operators import alerts, baselines, clean, daily_report, features, feed, profile, reports, scoring, windows
from vitalspark.sources import alert_log, readings, requests
from vitalspark.session import new_run_folder
from vitalspark.sources.tables import read_table, stored, table_path
from vitalspark.sources.versions import VersionedTable

# Reporting moments used by the packaged reports.
REPORT_AS_OF = "2026-03-31T00:00:00Z"
COOLDOWN_AS_OF = "2026-03-20T12:00:00Z"
STATS_SNAPSHOT_AT = "2026-03-21T00:00:00Z"
#: Bytes of landed messages that one micro-batch of a live job takes. One task holds a patient's share of them in memory.
LIVE_BATCH = 256 * 1024 * 1024
SEARCH_WINDOW = ("2026-03-10T00:00:00Z", "2026-03-20T00:00:00Z")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vital_records")


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "anomaly_logs")


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return readings.valid_readings(read_table(spark, folder, "vital_msgs"))


def _parsed_once(spark: SparkSession, folder: str) -> DataFrame:
    """The readings as a stored table, for queries that read them several times."""
    return stored(_readings(spark, folder), new_run_folder(spark, "readings"))


def _between(df: DataFrame, moment: str, since: str | None, until: str | None) -> DataFrame:
    """Rows from ``since`` on and before ``until``; None sets no bound."""
    for bound, inside in ((since, lambda at: F.col(moment) >= at), (until, lambda at: F.col(moment) < at)):
        df = df if bound is None else df.where(inside(F.to_timestamp(F.lit(bound))))
    return df


def _updated(spark: SparkSession, out: str | None, purpose: str) -> VersionedTable:
    return VersionedTable(spark, out or new_run_folder(spark, purpose))


def _backlog_and_arrivals(spark: SparkSession, folder: str, arrived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``arrived`` readings but for the last day of arrivals, and that day's readings as a stream."""
    from vitalspark.streaming import landing

    recent = F.col("arrived_at") > F.lit(arrived.agg(F.max("arrived_at") - F.make_dt_interval(F.lit(1))).first()[0]).cast("timestamp")
    msgs = landing.message_stream(spark, table_path(folder, "vital_msgs"), max_bytes_per_trigger=LIVE_BATCH).where(recent)
    return arrived.where(~recent), readings.classify_readings(msgs).where(F.col("reason").isNull())


# ---------------------------------------------------------------- records: cleaning

def fill_missing(spark, folder):
    r = _records(spark, folder)
    f = clean.fill_missing(r)
    return f.select("record_id", "patient_id", "recorded_at",
                    *[F.col(c).cast("double").alias(c) for c in MEASURED], "label")


def drop_incomplete_records(spark, folder):
    return clean.drop_incomplete(_records(spark, folder))


def dedupe_records(spark, folder):
    return clean.dedupe(_records(spark, folder))


def standardize_vitals(spark, folder):
    return clean.standardize(_records(spark, folder))


def minmax_scale_vitals(spark, folder):
    return clean.minmax_scale(_records(spark, folder))


def iqr_outlier_filter(spark, folder):
    return clean.iqr_outlier_filter(_records(spark, folder))


def zscore_outlier_filter(spark, folder):
    return clean.zscore_outlier_filter(_records(spark, folder))


def impute_and_scale(spark, folder):
    """Scales the vitals and saves the fitted means and scales for new data and streams."""
    records = _records(spark, folder)
    model = clean.fit_impute_scale(records)
    save_json(spark, {"kind": "impute_scale", **model.params()}, f"{new_run_folder(spark, 'normalizer')}/scaler")
    return model.transform(records, ("record_id",))


def split_features_target(spark, folder):
    return clean.split_features_target(_records(spark, folder), "label", ("record_id",))


def ordered_split(spark, folder):
    s = clean.ordered_split(_records(spark, folder).select("record_id", "recorded_at"))
    return s.select("position", "record_id", "split")


# ---------------------------------------------------------------- records: features and profiles

def engineered_features(spark, folder):
    return features.engineered_features(_records(spark, folder))


def validate_vital_records(spark, folder):
    return profile.validate_dataset(_records(spark, folder))


def describe_vitals(spark, folder):
    return profile.describe(_records(spark, folder))


def distribution_profile(spark, folder):
    return profile.distribution_profile(_records(spark, folder))


def feature_stats(spark, folder):
    made = stored(features.engineered_features(_records(spark, folder)), new_run_folder(spark, "features"))
    return profile.feature_stats(made, features.FEATURES)


def select_core_features(spark, folder):
    made = features.engineered_features(_records(spark, folder))
    return made.select("record_id", *features.select_core(made).columns)


def variance_ranking(spark, folder):
    return profile.variance_ranking(features.engineered_features(_records(spark, folder)), features.FEATURES)


def select_by_variance(spark, folder):
    return features.select_by_variance(features.engineered_features(_records(spark, folder)))


def select_by_correlation(spark, folder):
    return features.select_by_correlation(features.engineered_features(_records(spark, folder)))


def abnormal_ranges(spark, folder):
    return profile.abnormal_ranges(_records(spark, folder))


def correlation_matrix(spark, folder):
    return profile.correlation_matrix(_records(spark, folder))


def high_correlations(spark, folder):
    return profile.high_correlations(profile.correlation_matrix(_records(spark, folder)))


def patient_vital_stats(spark, folder):
    return profile.patient_vital_stats(_records(spark, folder))


def hrv_per_patient(spark, folder):
    return profile.hrv_per_patient(_records(spark, folder))


def vital_trends(spark, folder):
    return profile.vital_trends(_records(spark, folder))


def percentile_ranges(spark, folder):
    return profile.percentile_ranges(_records(spark, folder))


def normality_score(spark, folder):
    return features.normality_score(_records(spark, folder))


def normality_summary(spark, folder):
    return profile.normality_summary(_records(spark, folder))


def vital_histograms(spark, folder):
    return profile.histogram(_records(spark, folder))


def box_stats(spark, folder):
    return profile.box_stats(_records(spark, folder))


def kernel_density(spark, folder):
    return profile.kernel_density(_records(spark, folder))


def approx_vital_quantiles(spark, folder):
    return profile.approx_quantiles(_records(spark, folder))


def flag_outliers(spark, folder):
    return features.flag_outliers(_records(spark, folder))


def roc_auc_by_label(spark, folder):
    """AUC of ``1 - normality`` against reviewer labels."""
    r = _records(spark, folder).where(F.col("label").isNotNull())
    cols = features.normality_columns()
    normality = sum(cols.values(), F.lit(0)) / F.lit(float(len(cols)))
    return scoring.roc_auc(r.select((F.lit(1.0) - normality).alias("score"), "label"), "score", "label")


# ---------------------------------------------------------------- messages and readings

def quarantine_vital_msgs(spark, folder):
    return readings.quarantined_readings(read_table(spark, folder, "vital_msgs"))


def parse_legacy_msgs(spark, folder):
    return readings.parse_legacy(read_table(spark, folder, "vital_msgs"))


def feed_health_report(spark, folder):
    return feed.feed_health(read_table(spark, folder, "vital_msgs"))


def repair_rejected_readings(spark, folder, out=None):
    """Appends repaired readings to the table at ``out``, once, and keeps the rest in quarantine beside it; returns the repaired ones."""
    out = out or new_run_folder(spark, "repaired")
    checked = stored(feed.repair_readings(read_table(spark, folder, "vital_msgs")), new_run_folder(spark, "repairs"))
    VersionedTable(spark, f"{out}/quarantine").replace("repair", lambda _: checked.where("reason is not null").select(
        "msg_id", "msg_key", "arrived_at", F.col("first_reason").alias("reason")))
    fixed = checked.where("reason is null").select(*readings.READING_COLUMNS, "repairs")
    return VersionedTable(spark, f"{out}/readings").append("repair", fixed)


def unify_reading_history(spark, folder):
    return stored(feed.unified_history(read_table(spark, folder, "vital_msgs")), new_run_folder(spark, "reading-history"))


def attach_baseline(spark, folder):
    patients = _readings(spark, folder).select("patient_id").distinct()
    return baselines.attach_baseline(patients, read_table(spark, folder, "patient_baselines"))


def explain_readings(spark, folder):
    r = _parsed_once(spark, folder)
    b = baselines.attach_baseline(r.select("patient_id").distinct(), read_table(spark, folder, "patient_baselines"))
    return baselines.explain_readings(r, b)


def learn_baselines(spark, folder):
    return baselines.learn_baselines(_readings(spark, folder))


def deviation_contributors(spark, folder):
    r = _parsed_once(spark, folder)
    explained = baselines.explain_readings(r, baselines.learn_baselines(r))
    return baselines.deviation_contributors(explained)


def baseline_refresh_job(spark, folder):
    learned = baselines.learn_baselines(_readings(spark, folder))
    refreshed = baselines.refresh_baselines(learned, read_table(spark, folder, "patient_baselines"), REPORT_AS_OF)
    return stored(refreshed, new_run_folder(spark, "baselines"))


def rolling_hrv(spark, folder):
    return features.rolling_hrv(_readings(spark, folder))


def rolling_mean(spark, folder):
    return features.rolling_mean(_readings(spark, folder))


def sliding_windows(spark, folder):
    return windows.sliding_windows(_parsed_once(spark, folder), size=10, stride=1)


def training_windows(spark, folder):
    return windows.sliding_windows(_parsed_once(spark, folder), size=10, stride=2)


def window_stats(spark, folder):
    return windows.window_stats(_parsed_once(spark, folder))


def stream_windows(spark, folder):
    """Windows of all readings: of the backlog as a table, and of the last day's arrivals through the keyed state of the stream."""
    from vitalspark.streaming import windows as live_windows

    run = new_run_folder(spark, "live-windows")
    backlog, arriving = _backlog_and_arrivals(spark, folder, _parsed_once(spark, folder))
    windows.stream_windows_batch(backlog).write.parquet(f"{run}/backlog")
    live_windows.buffers_after(backlog).write.parquet(f"{run}/start")
    start = spark.read.parquet(f"{run}/start")
    emitted = live_windows.stream_windows(arriving.select("msg_id", "patient_id", "arrived_at", *READING_VITALS), start=start)
    emitted.writeStream.option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start(f"{run}/out").awaitTermination()
    schema = live_windows.WINDOW_OUTPUT
    return spark.read.schema(schema).parquet(f"{run}/backlog").unionByName(spark.read.schema(schema).parquet(f"{run}/out"))


def daily_vital_report(spark, folder):
    """The nightly report's first run, over all days."""
    path = new_run_folder(spark, "daily-report")
    daily_report.refresh_days(_readings(spark, folder), path, run=1)
    return daily_report.latest_days(spark, path)


def recent_vitals(spark, folder):
    return baselines.recent_vitals(_readings(spark, folder))


def tracker_status(spark, folder):
    return baselines.tracker_status(_readings(spark, folder), read_table(spark, folder, "patient_baselines"))


def tracker_totals(spark, folder):
    return baselines.tracker_totals(_readings(spark, folder))


def expire_patients(spark, folder):
    return baselines.expire_patients(_readings(spark, folder), REPORT_AS_OF, days=7)


# ---------------------------------------------------------------- anomaly log reports

def anomaly_summary(spark, folder):
    return reports.anomaly_summary(_logs(spark, folder), REPORT_AS_OF, 24)


def counts_by_severity(spark, folder):
    return reports.counts_by_severity(_logs(spark, folder), REPORT_AS_OF, 24)


def patient_list(spark, folder):
    return reports.patient_list(_logs(spark, folder))


def stats_by_patient(spark, folder):
    return reports.stats_by_patient(_logs(spark, folder))


def merge_patient_stats(spark, folder, out=None, since=STATS_SNAPSHOT_AT, until=None):
    """Merges the rows logged from ``since`` to ``until`` into the statistics stored at ``out``, once; returns the newest snapshot.

    The first run starts from the table ``patient_stats``.
    """
    new = _between(_logs(spark, folder), "created_at", since, until)
    return _updated(spark, out, "patient-stats").replace(f"logged {since} to {until}", lambda before: reports.merge_patient_stats(
        read_table(spark, folder, "patient_stats") if before is None else before, new))


def store_totals(spark, folder):
    return reports.store_totals(_logs(spark, folder), read_table(spark, folder, "patient_baselines"))


def dashboard_kpis(spark, folder):
    return reports.dashboard_kpis(_logs(spark, folder))


def dashboard_series(spark, folder):
    return reports.dashboard_series(_logs(spark, folder), 20)


def patient_detail(spark, folder):
    return reports.patient_detail(_logs(spark, folder), read_table(spark, folder, "patient_baselines"))


def get_baselines(spark, folder):
    return baselines.nested_baselines(read_table(spark, folder, "patient_baselines"))


def search_anomalies(spark, folder):
    return reports.search_anomalies(_logs(spark, folder), severity="HIGH", only_alerts=True,
                                    start_time=SEARCH_WINDOW[0], end_time=SEARCH_WINDOW[1], page=2, per_page=50)


def patient_anomalies(spark, folder):
    return reports.patient_anomalies(_logs(spark, folder), 100)


def latest_anomalies(spark, folder):
    return reports.latest_anomalies(_logs(spark, folder), REPORT_AS_OF, 24, 50)


def patient_history(spark, folder):
    return reports.patient_history(_logs(spark, folder), REPORT_AS_OF, 168, 100)


def vitals_trend(spark, folder):
    return reports.vitals_trend(_logs(spark, folder), "HR", 100)


def all_vitals_trend(spark, folder):
    return reports.all_vitals_trend(_logs(spark, folder), 100)


def backfill_window_data(spark, folder, out=None):
    """Completes the log's window data from the readings and stores it as the next version of the log at ``out``."""
    logs = _logs(spark, folder)
    found = feed.windows_before(logs.where("window_data is null"), _parsed_once(spark, folder))
    source = F.when(F.col("window_data").isNotNull(), "stored").when(F.col("msg_ids").isNotNull(), "filled").otherwise("missing")
    whole = logs.join(found, "id", "left").withColumn("source", source).withColumn(
        "window_data", F.coalesce("window_data", F.to_json("window"))).drop("window")
    done = _updated(spark, out, "anomaly-log").replace("window data", lambda _: whole)
    return done.select("id", "patient_id", "timestamp", "source", "msg_ids", "window_data")


def recent_anomalies(spark, folder):
    return reports.recent_anomalies(_logs(spark, folder), REPORT_AS_OF, 24)


def high_severity_anomalies(spark, folder):
    return reports.high_severity(_logs(spark, folder))


# ---------------------------------------------------------------- scores

def classify_severity(spark, folder):
    return scoring.classify_severity(_logs(spark, folder))


def combine_scores(spark, folder):
    return scoring.combine_scores(_logs(spark, folder))


def calibrate_threshold(spark, folder):
    return scoring.calibrate_threshold(_logs(spark, folder))


def risk_distribution(spark, folder):
    return scoring.risk_distribution(_logs(spark, folder))


def score_summary(spark, folder):
    return scoring.score_summary(_logs(spark, folder))


def model_agreement(spark, folder):
    return scoring.model_agreement(_logs(spark, folder))


# ---------------------------------------------------------------- alerts

def alert_cooldown(spark, folder):
    """Decides which logged anomalies raise an alert, and appends those to an alert log."""
    run = new_run_folder(spark, "alerts")
    decided = stored(alerts.alert_cooldown(_logs(spark, folder), cooldown_minutes=30, threshold="MEDIUM"), f"{run}/decisions")
    sent = _logs(spark, folder).join(decided.where("alert_sent").select("id"), "id", "left_semi")
    alert_log.write_alert_log(sent, f"{run}/alert_log")
    return decided


def cooldown_bursts(spark, folder):
    return alerts.cooldown_bursts(_logs(spark, folder))


def alert_policy_backtest(spark, folder):
    return alerts.policy_backtest(_logs(spark, folder))


def alert_messages(spark, folder):
    logs = _logs(spark, folder)
    sent = alerts.alert_cooldown(logs).where(F.col("alert_sent")).select("id")
    return alerts.alert_messages(logs.join(sent, "id", "left_semi"))


def recommend(spark, folder):
    return alerts.recommend(_logs(spark, folder), read_table(spark, folder, "advice_rules"))


def read_alert_log(spark, folder):
    return alert_log.read_alert_log(read_table(spark, folder, "alert_log_lines"), REPORT_AS_OF, 24)


def cooldown_status(spark, folder):
    parsed = alert_log.parse_alert_lines(read_table(spark, folder, "alert_log_lines"))
    return alerts.cooldown_status(parsed, COOLDOWN_AS_OF, 30)


# ---------------------------------------------------------------- requests

def ingest_anomaly_requests(spark, folder, out=None, since=None, until=None):
    """Appends anomalies posted from ``since`` to ``until`` to the log stored at ``out``, once, and refused requests,
    with the reason, to a quarantine beside it; returns the log."""
    out, batch = out or new_run_folder(spark, "ingest"), f"posted {since} to {until}"
    posted = _between(read_table(spark, folder, "api_requests"), "received_at", since, until)
    VersionedTable(spark, f"{out}/quarantine").append(batch, requests.rejected_anomaly_requests(posted))
    return VersionedTable(spark, f"{out}/anomaly_log").append(batch, requests.ingest_anomalies(posted))


def apply_baseline_requests(spark, folder, out=None, since=None, until=None):
    """Applies the requests received from ``since`` to ``until`` to the baselines stored at ``out``, once; returns the newest snapshot.

    The first run starts from the table ``patient_baselines``.
    """
    received = _between(read_table(spark, folder, "api_requests"), "received_at", since, until)
    return _updated(spark, out, "baselines").replace(f"received {since} to {until}", lambda before: requests.final_baselines(
        requests.apply_baseline_requests(read_table(spark, folder, "patient_baselines") if before is None else before, received)))


def baseline_request_outcomes(spark, folder):
    applied = requests.apply_baseline_requests(read_table(spark, folder, "patient_baselines"),
                                               read_table(spark, folder, "api_requests"))
    return requests.request_outcomes(applied)


# ---------------------------------------------------------------- models, jobs and transfer

from vitalspark.plans.jobs import (
    autoencoder_anomaly_scores,
    contextual_severity,
    detect_batch,
    eda_report_job,
    export_to_database,
    extract_features_job,
    forest_anomaly_scores,
    holdout_evaluation,
    publish_readings,
    save_load_models,
    train_row_models,
    train_window_models,
    window_scores,
)


# ---------------------------------------------------------------- streams

def _land(spark, folder):
    from vitalspark.streaming import landing

    run = new_run_folder(spark, "landing")
    stream = landing.message_stream(spark, table_path(folder, "vital_msgs"))
    landing.land_readings(stream, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return run


def land_vital_stream(spark, folder):
    """Runs the landing stream over the message table and returns the landed readings."""
    from vitalspark.streaming import landing

    run = _land(spark, folder)
    return landing.landed_readings(spark, f"{run}/out").select(
        "msg_id", "patient_id", "ts", *READING_VITALS)


def _live_models(spark, arrived):
    from vitalspark.plans.jobs import fit_window_models, load_models

    path = new_run_folder(spark, "window-models")
    fit_window_models(arrived, path).collect()
    return load_models(spark, path)


def _live_run(spark, folder):
    """The live job started from a stored backlog; it takes the last day of arrivals as a stream."""
    from vitalspark.streaming import detection

    run, arrived = new_run_folder(spark, "live"), _parsed_once(spark, folder)
    models = _live_models(spark, arrived)
    backlog, arriving = _backlog_and_arrivals(spark, folder, arrived)
    q = detection.run_live_job(arriving, read_table(spark, folder, "patient_baselines"),
                               read_table(spark, folder, "advice_rules"), detection.model_bundle(*models), f"{run}/out",
                               f"{run}/checkpoint", stats_seed=read_table(spark, folder, "patient_stats"), backlog=backlog)
    q.awaitTermination()
    return f"{run}/out"


def live_log_matches_batch(spark, folder):
    """Per full window, whether the live job's log says what a batch computation says."""
    from vitalspark.streaming import replay

    arrived = _parsed_once(spark, folder)
    return stored(replay.live_log_matches_batch(
        arrived, read_table(spark, folder, "patient_baselines"), read_table(spark, folder, "advice_rules"),
        _live_models(spark, arrived), new_run_folder(spark, "replay")), new_run_folder(spark, "live-against-batch"))


def stream_vital_detection(spark, folder):
    """Runs the live job over the message table as a stream; returns the anomaly log it wrote."""
    return spark.read.parquet(f"{_live_run(spark, folder)}/anomaly_log")


def stream_metrics(spark, folder):
    """Runs the live job and reports its running counts over everything it scored."""
    from vitalspark.streaming import detection

    return detection.stream_metrics(spark, _live_run(spark, folder))


def legacy_stream_scoring(spark, folder):
    """Runs the legacy topic as a stream through models fitted on its history; returns the flagged messages it published."""
    from vitalspark.streaming import landing, legacy

    run = new_run_folder(spark, "legacy")
    models = legacy.fit_legacy_models(stored(legacy.legacy_frame(read_table(spark, folder, "vital_msgs")), f"{run}/history"))
    messages = landing.message_stream(spark, table_path(folder, "vital_msgs"))
    legacy.run_legacy_job(messages, models, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return legacy.published(spark, f"{run}/out")
