"""End-to-end jobs: model training recipes, batch detection, feature export,
the profiling report, score context, publishing and database transfer.

Jobs that write take an output folder; when none is given they write to a
fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.vitals import BASELINE_PREFIXES, DEFAULT_BASELINE, MODEL_VITALS, READING_VITALS, grade, grade_code
from vitalspark.models.autoencoder import Autoencoder, AutoencoderModel
from vitalspark.models.common import load_json, save_json
from vitalspark.models.forest import IsolationForest, IsolationForestModel
from vitalspark.operators import clean, features, profile, scoring, windows
from vitalspark.operators.clean import ImputeScaleModel, fit_impute_scale
from vitalspark.session import new_run_folder
from vitalspark.sources import readings
from vitalspark.sources.tables import read_table, stored

log = logging.getLogger(__name__)

RECORD_SCHEMA = (
    "record_id bigint, patient_id string, recorded_at timestamp, age bigint, heart_rate double, "
    "blood_pressure_sys double, blood_pressure_dia double, temperature double, oxygen_saturation double, "
    "glucose_level double, cholesterol double, label bigint"
)


def model_input(records: DataFrame) -> tuple[DataFrame, ImputeScaleModel]:
    """Distinct records with the five vitals mean-imputed and scaled (fit on those rows)."""
    distinct = records.dropDuplicates(["record_id"])
    scaler = fit_impute_scale(distinct, MODEL_VITALS)
    scaled = scaler.transform(distinct, keep=("record_id", "label"))
    return scaled, scaler


# ---------------------------------------------------------------- model queries

def forest_anomaly_scores(spark: SparkSession, folder: str, n_trees: int = 100, contamination: float = 0.05,
                          seed: int = 42) -> DataFrame:
    """Isolation-forest scores of every distinct record (score = -raw, higher is more anomalous)."""
    scaled, _ = model_input(read_table(spark, folder, "vital_records"))
    scaled = scaled.cache()
    model = IsolationForest(MODEL_VITALS, "record_id", n_trees=n_trees, contamination=contamination, seed=seed).fit(scaled)
    return model.transform(scaled).select("record_id", "raw_score", "score", "is_anomaly")


def autoencoder_anomaly_scores(spark: SparkSession, folder: str, epochs: int = 50, seed: int = 42) -> DataFrame:
    """Reconstruction-error scores of every distinct record from a 5-8-4-8-5 autoencoder."""
    scaled, _ = model_input(read_table(spark, folder, "vital_records"))
    model = Autoencoder(MODEL_VITALS, id_col="record_id", hidden=8, encoding=4, epochs=epochs,
                        batch_size=32, learning_rate=0.001, seed=seed).fit(scaled)
    for h in model.history:
        log.info("autoencoder epoch %s loss %s val_loss %s", h["epoch"], h["loss"], h["val_loss"])
    return model.transform(scaled).select("record_id", "mse", "threshold", "score", "is_anomaly")


def training_history(model: AutoencoderModel) -> DataFrame:
    """Training and validation loss per epoch as a table."""
    from pyspark.sql import SparkSession as _S

    spark = _S.getActiveSession()
    return spark.createDataFrame([(h["epoch"], h["loss"], h["val_loss"]) for h in model.history],
                                 "epoch int, loss double, val_loss double")


# ---------------------------------------------------------------- training recipes

def save_models(spark, folder: str, scaler: ImputeScaleModel, forest: IsolationForestModel,
                network: AutoencoderModel) -> None:
    save_json(spark, {"kind": "impute_scale", **scaler.params()}, f"{folder}/scaler")
    forest.save(spark, f"{folder}/forest")
    network.save(spark, f"{folder}/autoencoder")


def load_models(spark, folder: str) -> tuple[ImputeScaleModel, IsolationForestModel, AutoencoderModel]:
    d = load_json(spark, f"{folder}/scaler")
    scaler = ImputeScaleModel(d["mean"], d["scale"])
    return scaler, IsolationForestModel.load(spark, f"{folder}/forest"), AutoencoderModel.load(spark, f"{folder}/autoencoder")


def train_row_models(spark: SparkSession, folder: str, out: str | None = None, epochs: int = 50,
                     seed: int = 42) -> DataFrame:
    """Row recipe: fill gaps, drop duplicates, drop IQR outliers, standardize, split 80/20 in
    time order, fit forest and autoencoder on the training part, save both with the scaler.

    Returns score summaries per model and split.
    """
    scaled, (scaler, forest, network) = fit_row_models(read_table(spark, folder, "vital_records"), epochs, seed)
    save_models(spark, out or new_run_folder(spark, "row-models"), scaler, forest, network)
    scored = network.transform(forest.transform(scaled).withColumnRenamed("score", "forest_score")
                               .drop("is_anomaly", "raw_score"))
    return _summaries(scored.withColumnRenamed("score", "autoencoder_score"), "split")


def fit_row_models(records: DataFrame, epochs: int = 50, seed: int = 42
                   ) -> tuple[DataFrame, tuple[ImputeScaleModel, IsolationForestModel, AutoencoderModel]]:
    """The cleaned, scaled and split records of the row recipe, and the models fitted on their training part."""
    filled = clean.fill_missing(records, MODEL_VITALS)
    deduped = stored(clean.dedupe(filled), new_run_folder(records.sparkSession, "clean-records"))
    kept = deduped.where(clean.iqr_keep_flag(deduped, MODEL_VITALS))
    split = clean.ordered_split(kept, (0.8,), ("train", "test"))
    train = split.where(F.col("split") == "train")
    scaler = fit_impute_scale(train, MODEL_VITALS)
    scaled = stored(scaler.transform(split, keep=("record_id", "split", "label")), new_run_folder(records.sparkSession, "scaled-records"))
    forest = IsolationForest(MODEL_VITALS, "record_id", seed=seed).fit(scaled.where(F.col("split") == "train"))
    network = Autoencoder(MODEL_VITALS, id_col="record_id", epochs=epochs, seed=seed).fit(
        scaled.where(F.col("split") == "train"))
    return scaled, (scaler, forest, network)


def _summaries(scored: DataFrame, by: str) -> DataFrame:
    long = scored.select(by, F.explode(F.array(
        F.struct(F.lit("isolation_forest").alias("model"), F.col("forest_score").alias("s")),
        F.struct(F.lit("autoencoder").alias("model"), F.col("autoencoder_score").alias("s")),
    )).alias("_m")).select(by, "_m.model", "_m.s")
    return long.groupBy("model", by).agg(
        F.count("s").alias("n"), F.min("s").alias("min_score"), F.avg("s").alias("mean_score"),
        F.max("s").alias("max_score"), F.stddev_pop("s").alias("std_score"),
        F.count_if(F.col("s") >= 0.5).alias("anomaly_count"),
    )


def train_window_models(spark: SparkSession, folder: str, out: str | None = None, epochs: int = 30,
                        seed: int = 42) -> DataFrame:
    """Window recipe: ordered 60/20/20 split of the readings, scale on train, 10-reading windows
    at stride 2, fit both models on the flattened windows, evaluate per split and save."""
    arrived = stored(readings.valid_readings(read_table(spark, folder, "vital_msgs")), new_run_folder(spark, "readings"))
    return fit_window_models(arrived, out or new_run_folder(spark, "window-models"), epochs, seed)


def fit_window_models(arrived: DataFrame, out: str, epochs: int = 30, seed: int = 42) -> DataFrame:
    """The window recipe for ``arrived`` readings, which are read several times; store them first."""
    spark = arrived.sparkSession
    ordered = clean.ordered_split(
        arrived.withColumnRenamed("ts", "recorded_at").withColumnRenamed("msg_id", "record_id"),
        (0.6, 0.2), ("train", "validation", "test"),
    ).withColumnRenamed("recorded_at", "ts").withColumnRenamed("record_id", "msg_id")
    scaler = fit_impute_scale(ordered.where(F.col("split") == "train"), READING_VITALS)
    scaled = stored(scaler.transform(ordered, keep=("msg_id", "patient_id", "ts", "split")),
                    new_run_folder(spark, "scaled-readings"))
    parts = []
    for name in ("train", "validation", "test"):
        w = windows.sliding_windows(scaled.where(F.col("split") == name), size=10, stride=2)
        parts.append(w.withColumn("split", F.lit(name)).withColumn("_wid", F.concat_ws(":", F.lit(name), "window_id")))
    win = parts[0].unionByName(parts[1]).unionByName(parts[2])
    win = stored(win.withColumn("wid", F.xxhash64("_wid")), new_run_folder(spark, "windows"))
    train = win.where(F.col("split") == "train")
    forest = IsolationForest([], "wid", vector_col="vector", seed=seed).fit(train)
    network = Autoencoder(id_col="wid", vector_col="vector", input_dim=50, hidden=8, encoding=16, epochs=epochs,
                          seed=seed).fit(train)
    save_models(spark, out, scaler, forest, network)
    scored = network.transform(forest.transform(win).withColumnRenamed("score", "forest_score")
                               .drop("is_anomaly", "raw_score"), F.col("vector"))
    return _summaries(scored.withColumnRenamed("score", "autoencoder_score"), "split")


def detect(records: DataFrame, scaler: ImputeScaleModel, forest: IsolationForestModel, network: AutoencoderModel,
           low: float = 0.33, medium: float = 0.67) -> DataFrame:
    """Scale, score with both models, combine 50/50 and grade every record."""
    scaled = scaler.transform(records, keep=("record_id",))
    f = forest.transform(scaled).select("record_id", *MODEL_VITALS, F.col("score").alias("forest_score"))
    a = network.transform(f).select("record_id", "forest_score", F.col("score").alias("autoencoder_score"))
    combined = scoring.combine(F.col("autoencoder_score"), F.col("forest_score"))
    level = grade(combined, low, medium)
    return a.select("record_id", "forest_score", "autoencoder_score", combined.alias("anomaly_score"),
                    level.alias("severity"), grade_code(level).alias("severity_code"),
                    level.isin("MEDIUM", "HIGH").alias("is_anomaly"))


def detection_totals(detected: DataFrame) -> DataFrame:
    """Samples, anomalies (MEDIUM or HIGH) and high-risk rows."""
    return detected.agg(F.count(F.lit(1)).alias("samples"), F.count_if("is_anomaly").alias("anomalies"),
                        F.count_if(F.col("severity") == "HIGH").alias("high_risk"))


def detect_batch(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Batch detection over all records with saved models (trained by the row recipe if absent).

    Every row carries the totals of the run: samples, anomalies and high-risk rows.
    """
    if models is None:
        models = new_run_folder(spark, "row-models")
        train_row_models(spark, folder, models).collect()
    records = read_table(spark, folder, "vital_records").dropDuplicates(["record_id"])
    detected = stored(detect(records, *load_models(spark, models)), new_run_folder(spark, "detections"))
    totals = detection_totals(detected).first().asDict()
    return detected.select("*", *[F.lit(n).cast("long").alias(f"total_{name}") for name, n in totals.items()])


def holdout_evaluation(spark: SparkSession, folder: str, epochs: int = 50, seed: int = 42) -> DataFrame:
    """Fit both models on the oldest 60% of the records and measure how well they, and their
    average, find the labelled anomalies among the newest 20%."""
    split = clean.ordered_split(stored(read_table(spark, folder, "vital_records").dropDuplicates(["record_id"]), new_run_folder(spark, "records")))
    scaler = fit_impute_scale(split.where("split = 'train'"), MODEL_VITALS)
    scaled = stored(scaler.transform(split, keep=("record_id", "split", "label")), new_run_folder(spark, "holdout"))
    train, test = scaled.where("split = 'train'"), scaled.where("split = 'test' and label in (0, 1)")
    forest = IsolationForest(MODEL_VITALS, "record_id", seed=seed).fit(train)
    network = Autoencoder(MODEL_VITALS, id_col="record_id", epochs=epochs, seed=seed).fit(train)
    by_forest = forest.transform(test).select("record_id", "label", *MODEL_VITALS, F.col("score").alias("isolation_forest"))
    both = network.transform(by_forest).select("record_id", "label", "isolation_forest", F.col("score").alias("autoencoder"))
    scored = stored(both.withColumn("combined", (F.col("isolation_forest") + F.col("autoencoder")) / 2), new_run_folder(spark, "holdout-scores"))
    return scoring.detection_quality(scored, ("autoencoder", "isolation_forest", "combined"))


def score_windows(ready: DataFrame, scaler: ImputeScaleModel, forest: IsolationForestModel, network: AutoencoderModel,
                  log_above: float = 0.5) -> DataFrame:
    """Scores, grade and status of flat reading windows (column ``window``), as the live job computes them."""
    n = len(READING_VITALS)
    mean = F.array(*[F.lit(scaler.centre[c]).cast("double") for c in READING_VITALS])
    scale = F.array(*[F.lit(scaler.scale[c]).cast("double") for c in READING_VITALS])
    scaled = ready.withColumn("vector", F.transform("window", lambda x, i: (x - F.get(mean, i % n)) / F.get(scale, i % n)))
    by_forest = forest.transform(scaled).withColumnRenamed("score", "isolation_forest_score")
    both = network.transform(by_forest, F.col("vector")).withColumnRenamed("score", "autoencoder_score")
    score = (F.col("autoencoder_score") + F.col("isolation_forest_score")) / 2
    return both.withColumn("anomaly_score", score).select(
        "msg_id", "patient_id", "ts", "autoencoder_score", "isolation_forest_score", "anomaly_score",
        grade("anomaly_score").alias("severity"),
        F.when(F.col("anomaly_score") > log_above, "anomaly_detected").otherwise("normal").alias("status"))


def window_scores(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Score and grade every 10-reading window with saved models (trained by the window recipe if absent)."""
    arrived = stored(readings.valid_readings(read_table(spark, folder, "vital_msgs")), new_run_folder(spark, "readings"))
    if models is None:
        models = new_run_folder(spark, "window-models")
        fit_window_models(arrived, models).collect()
    ready = windows.stream_windows_batch(arrived, keep=("ts",)).where("status = 'ready'")
    return score_windows(ready, *load_models(spark, models))


def save_load_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save, reload and re-score: reports each model's parameters and the largest
    score difference between the fitted and the reloaded model (0 when exact)."""
    path = new_run_folder(spark, "round-trip")
    records = read_table(spark, folder, "vital_records")
    _, fitted = fit_row_models(records, epochs=5)
    save_models(spark, path, *fitted)
    scaler, forest, network = reloaded = load_models(spark, path)
    distinct = stored(records.dropDuplicates(["record_id"]), new_run_folder(spark, "records"))
    first, second = detect(distinct, *fitted), detect(distinct, *reloaded)
    diff = first.alias("a").join(second.alias("b"), "record_id").agg(
        F.max(F.abs(F.col("a.forest_score") - F.col("b.forest_score"))).alias("forest"),
        F.max(F.abs(F.col("a.autoencoder_score") - F.col("b.autoencoder_score"))).alias("autoencoder"),
    ).first()
    rows = [("scaler", k, str(v)) for k, v in scaler.params().items()]
    rows += [("isolation_forest", k, str(v)) for k, v in forest.describe().items()]
    rows += [("autoencoder", k, str(v)) for k, v in network.describe().items()]
    rows += [("isolation_forest", "max_reload_difference", str(diff["forest"])),
             ("autoencoder", "max_reload_difference", str(diff["autoencoder"]))]
    return spark.createDataFrame(rows, "model string, parameter string, value string")


# ---------------------------------------------------------------- export and report jobs

def extract_features_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read records with a declared schema, derive the feature table, normalize it, and write
    both tables as CSV with headers plus the normalizer's parameters; returns the normalized table."""
    out = out or new_run_folder(spark, "features")
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{folder.rstrip('/')}/vital_records.parquet")
    feats = features.engineered_features(records).cache()
    normalizer = fit_impute_scale(feats, features.FEATURES)
    normalized = normalizer.transform(feats, keep=("record_id",))
    feats.write.mode("overwrite").option("header", True).csv(f"{out}/engineered")
    normalized.write.mode("overwrite").option("header", True).csv(f"{out}/normalized")
    save_json(spark, {"kind": "impute_scale", **normalizer.params()}, f"{out}/normalizer")
    return normalized


def eda_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate, profile distributions, count abnormal ranges and correlate the records,
    writing each report table as Parquet; returns the list of tables with row counts."""
    out = out or new_run_folder(spark, "eda-report")
    records = read_table(spark, folder, "vital_records")
    tables = {
        "validation": profile.validate_dataset(records),
        "distributions": profile.distribution_profile(records),
        "abnormal_ranges": profile.abnormal_ranges(records),
        "correlations": profile.correlation_matrix(records),
    }
    tables["high_correlations"] = profile.high_correlations(tables["correlations"])
    rows = []
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        rows.append((name, f"{out}/{name}", spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


def window_context(logs: DataFrame) -> DataFrame:
    """Variance and steepest least-squares trend of the vitals over each logged window (``window_data``).

    ``window_data`` is a JSON array of readings, each an array of the five
    vitals in fixed order; rows without it get NULLs.  Vitals count in units
    of their usual standard deviation: ``variance`` is their mean variance,
    ``trend`` the slope per reading that is farthest from 0.
    """
    rows = F.from_json(F.col("window_data"), "array<array<double>>")
    steps = F.size("_window").cast("double")
    centre = (steps - 1) / 2

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    variances, slopes = [], []
    for i, prefix in enumerate(BASELINE_PREFIXES):
        values = F.transform("_window", lambda r: F.get(r, F.lit(i)) / F.lit(float(DEFAULT_BASELINE[prefix][1])))
        mean = total(values) / steps
        variances.append(total(F.transform(values, lambda x: (x - mean) * (x - mean))) / steps)
        slopes.append(total(F.transform(values, lambda x, at: (at - centre) * x)) * 12 / (steps * (steps * steps - 1)))
    steepest = F.array_max(F.array(*[F.struct(F.abs(s).alias("size"), s.alias("slope")) for s in slopes]))["slope"]
    ok = F.size("_window") >= 2
    return logs.withColumn("_window", rows).select(
        *logs.columns, F.when(ok, sum(variances) / len(variances)).alias("variance"), F.when(ok, steepest).alias("trend"))


def contextual_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Logged scores raised 10% for a high variance of the vitals and 15% for a steep trend
    within the logged window, then graded again."""
    logs = stored(window_context(read_table(spark, folder, "anomaly_logs").select("id", "anomaly_score", "window_data")).drop("window_data"),
                  new_run_folder(spark, "window-context"))
    out = scoring.contextual_severity(logs, "anomaly_score", "variance", "trend")
    return out.select("id", "anomaly_score", "variance", "trend", "base_level", "factor", "adjusted_score",
                      "adjusted_level")


def publish_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Exported records as keyed JSON reading messages in the current topic format."""
    from vitalspark.sources.publish import reading_messages, write_messages

    messages = reading_messages(read_table(spark, folder, "vital_records"))
    write_messages(messages, new_run_folder(spark, "topic"))
    return messages


def export_to_database(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Copy the anomaly log and baselines to a database in parallel partitions and read them back."""
    from vitalspark.sources.jdbc import embedded_database_url, round_trip

    url = url or embedded_database_url(spark)
    return round_trip(spark, url, {
        "anomaly_logs": (read_table(spark, folder, "anomaly_logs"), "id"),
        "patient_baselines": (read_table(spark, folder, "patient_baselines"), None),
    })
