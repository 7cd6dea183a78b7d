"""Each stage of the corpus pipeline, and the whole of it, on small made-up documents with clashing columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, counts string, kept string, label int, of int, _read string"


def made_up_prose(rng: random.Random, n: int) -> str:
    words = "the harbour of this town lies in a bay and boats go out to sea when wind turns north while people walk along walls".split()
    return " ".join(rng.choice(words) + str(rng.randrange(9)) * (rng.random() < 0.3) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Prose of quality 1, junk of quality 0, copies, and odd rows; every third document is labelled."""
    rng, path = random.Random(5), str(tmp_path_factory.mktemp("corpus"))
    texts = [made_up_prose(rng, rng.randrange(30, 200)) for _ in range(120)]
    junk = ["$$$ ### " * rng.randrange(5, 60) + "BUY!!! " * 20 for _ in range(60)]
    every = texts + junk + texts[:20] + [None, "", " \n"]
    rows = [(i, t, "en", [None, "web", "books"][i % 3], 0, "clash", "clash", 7, 7, "clash") for i, t in enumerate(every)]
    rows += [(None, texts[3], None, "web", 0, "clash", None, 7, 7, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(180) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_do_their_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.good_quality(spark, docs, folder)
    ids = {r.doc_id for r in good.collect()}
    assert ids >= set(range(120)) and not ids & set(range(120, 180))
    ruled = corpus_pipeline.pass_rules(spark, docs, folder)
    ids = {r.doc_id for r in ruled.collect()}
    assert ids >= set(range(120)) and not ids & {*range(120, 180), 200, 201, 202}
    prose = docs.where("doc_id < 120 or doc_id between 180 and 199 or doc_id is null")
    single = corpus_pipeline.without_near_copies(spark, prose, folder)
    assert sorted(r.doc_id for r in single.collect()) == list(range(120))
    mixed = corpus_pipeline.mixed(spark, prose, folder)
    assert mixed.select("source").distinct().count() == 3
    for stage in (good, ruled, single, mixed):
        assert stage.columns == docs.columns and stage.where("n_chars != 0 or label != 7 or counts != 'clash'").count() == 0
    tokens = corpus_pipeline.token_ids(spark, docs, folder).where("doc_id in (200, 201)").collect()
    assert [r.n_tokens for r in tokens] == [0, 0]


def test_whole_pipeline_and_an_empty_table(spark, folder, tmp_path):
    done = corpus_pipeline.run(spark, folder)
    assert 0 < done.select("doc_id").distinct().count() <= 120 and done.where("doc_id >= 120 or n_tokens = 0").count() == 0
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
