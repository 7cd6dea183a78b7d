"""The old stateless scoring path for legacy-topic messages.

Each message becomes the eight-value legacy vector, is scored by an
isolation forest (and optionally an autoencoder) bound to the first seven
values by name, and only forest-flagged messages are published, as JSON with
the number of the message in the stream so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitalspark.models.autoencoder import Autoencoder, AutoencoderModel
from vitalspark.models.forest import IsolationForest, IsolationForestModel
from vitalspark.operators.clean import ImputeScaleModel, fit_impute_scale
from vitalspark.operators.sequence import ranked
from vitalspark.sources.readings import LEGACY_FEATURES, parse_legacy

SCORED_FEATURES = LEGACY_FEATURES[:7]
SCORES = ("isolation_forest_score", "isolation_forest_anomaly", "autoencoder_error", "autoencoder_anomaly")


POSITION = ("kafka_partition", "kafka_offset", "arrived_at")


def legacy_frame(msgs: DataFrame) -> DataFrame:
    """Parsed legacy messages, a table or a stream, with one column per vector slot plus the place in the topic."""
    parsed = parse_legacy(msgs, POSITION)
    cols = [F.col("features")[i].alias(name) for i, name in enumerate(LEGACY_FEATURES)]
    return parsed.select("msg_id", "patient_id", "event_time", *POSITION, *cols)


def fit_legacy_models(history: DataFrame, with_autoencoder: bool = True, epochs: int = 50, seed: int = 42):
    """Fit the scaler, forest and optional autoencoder on past legacy messages."""
    scaler = fit_impute_scale(history, SCORED_FEATURES)
    scaled = scaler.transform(history, keep=("msg_id",)).cache()
    forest = IsolationForest(SCORED_FEATURES, "msg_id", contamination=0.1, seed=seed).fit(scaled)
    network = (Autoencoder(SCORED_FEATURES, id_col="msg_id", epochs=epochs, seed=seed).fit(scaled)
               if with_autoencoder else None)
    return scaler, forest, network


def score_legacy(frame: DataFrame, scaler: ImputeScaleModel, forest: IsolationForestModel,
                 network: AutoencoderModel | None = None) -> DataFrame:
    """Scores and flags of legacy messages (works on a stream too)."""
    scaled = frame.select("*", *[e.alias(f"_s_{c}") for c, e in scaler.expressions().items()])
    vector = F.array(*[F.col(f"_s_{c}") for c in SCORED_FEATURES])
    out = scaled.withColumn("isolation_forest_score", forest.raw_score_column(frame.sparkSession, vector))
    out = out.withColumn("isolation_forest_anomaly", F.col("isolation_forest_score") < F.lit(forest.threshold))
    if network is not None:
        out = out.withColumn("autoencoder_error", network.mse_column(frame.sparkSession, vector))
        out = out.withColumn("autoencoder_anomaly", F.col("autoencoder_error") > F.lit(network.threshold))
    else:
        out = out.withColumn("autoencoder_error", F.lit(None).cast("double")).withColumn(
            "autoencoder_anomaly", F.lit(None).cast("boolean"))
    return out.select("msg_id", "patient_id", "event_time", *POSITION, *SCORES)


def publish_batch(scored: DataFrame, batch_id: int, out: str) -> None:
    """Number a micro-batch's messages after those of all batches before it, and publish the flagged ones.

    Everything goes to folders of the batch, so a batch that runs again
    replaces what it wrote, and neither messages nor numbers repeat.
    """
    spark = scored.sparkSession
    before = 0
    if batch_id:
        counts = spark.read.schema("n long, batch_id int").parquet(f"{out}/counts").where(F.col("batch_id") < batch_id)
        before = counts.agg(F.sum("n")).first()[0] or 0
    scored = scored.persist()  # numbering reads it twice
    numbered = ranked(scored, ["arrived_at", "msg_id"], "message_no").withColumn("message_no", F.col("message_no") + before)
    seen = Observation()
    flagged = numbered.observe(seen, F.count(F.lit(1)).alias("n")).where("isolation_forest_anomaly").drop("arrived_at")
    flagged.write.mode("overwrite").parquet(f"{out}/flagged/batch_id={batch_id}")
    written = spark.read.schema(flagged.schema).parquet(f"{out}/flagged/batch_id={batch_id}")
    written.select(F.to_json(F.struct(*written.columns)).alias("value")).write.mode("overwrite").text(f"{out}/topic/batch_id={batch_id}")
    spark.createDataFrame([(seen.get.get("n", 0),)], "n long").write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}")
    scored.unpersist()


def run_legacy_job(messages: DataFrame, models: tuple, out: str, checkpoint: str, available_now: bool = True):
    """Start scoring a stream of landed messages; returns the streaming query."""
    w = score_legacy(legacy_frame(messages), *models).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: publish_batch(batch, batch_id, out))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def published(spark: SparkSession, out: str) -> DataFrame:
    """What the job has published at ``out`` so far."""
    return spark.read.parquet(f"{out}/flagged").drop("batch_id")
