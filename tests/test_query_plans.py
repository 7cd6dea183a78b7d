"""Work that is done once, and joins that stay away from the driver, whatever the size of the tables."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from vitalspark.llm.simhash import near_links
from vitalspark.session import new_run_folder
from vitalspark.streaming.legacy import SCORES, publish_batch


def plan(df) -> str:
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        df.explain("extended")
    return shown.getvalue()


def test_lists_shared_by_fingerprints_are_not_broadcast(spark):
    prints = spark.createDataFrame([(1, 0), (2, 1), (3, -1)], "id long, bits long")
    assert "strategy=merge" in plan(near_links(prints))


def test_legacy_messages_are_scored_once(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(value):
        scored.add(1)
        return float(value)

    score = score.asNondeterministic()
    messages = spark.range(50).select(
        F.col("id").alias("msg_id"), F.lit("p").alias("patient_id"), F.timestamp_seconds("id").alias("arrived_at"),
        score("id").alias(SCORES[0]), (F.col("id") % 2 == 0).alias(SCORES[1]))
    out = new_run_folder(spark, "legacy-test")
    publish_batch(messages, 0, out)
    assert scored.value == 50
    assert spark.read.parquet(f"{out}/flagged").count() == 25
