"""The text operators with production settings, each over a folder of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import (
    bpe,
    fill_in_middle,
    mixing,
    quality_model,
    quality_rules,
    setsketch,
    shards,
    simhash,
    token_counts,
    url_filter,
    whitening,
)
from vitalspark.llm.common import materialize, send_few_texts
from vitalspark.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SHARDS = 24
ALLOWED, BLOCKED = ("example.net/en/", "org/fr/"), ("net/", "example.com/de/")


def tokenizer(spark: SparkSession, folder: str | None = None) -> bpe.Tokenizer:
    """The tokenizer whose rank file lies in ``folder``, or in the folder that TOKENIZER_DIR names."""
    send_few_texts(spark)
    return bpe.Tokenizer(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weights 1, 2 and 3 takes of each document."""
    return mixing.Mix(read_table(spark, folder, "documents").select("doc_id", "source", "text")).summary()


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by encoded length, with totals for every context limit."""
    docs = read_table(spark, folder, "documents").select("text")
    return token_counts.length_histogram(docs, F.size(tokenizer(spark).encode(F.col("text"))))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's URL judged by site rules, else by its spelling."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    model = url_filter.fit_known_unwanted(pages, url_filter.known_unwanted(F.col("url")))
    return url_filter.judge_urls(pages, model, ALLOWED, BLOCKED).select("page_id", "host", "path", "rule", "verdict", "score")


def encoded(docs: DataFrame, tokens: bpe.Tokenizer) -> DataFrame:
    """``doc_id``, token count, digests of the ids and of the decoded bytes, and the ids."""
    ids = docs.select("doc_id", tokens.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(tokens.decode(F.col("ids")), 256).alias("decoded_sha256"), "ids")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of what they decode to."""
    return encoded(read_table(spark, folder, "documents"), tokenizer(spark)).drop("ids")


def is_held_out(id: Column) -> Column:
    """A third of the documents, whose labels no model learns from."""
    return F.crc32(id.cast("string")) % 3 == 1


def learned_quality(spark: SparkSession, folder: str) -> quality_model.QualityModel:
    """The quality model learned from all labels but the held-out third."""
    labels = read_table(spark, folder, "labels")
    return quality_model.fit_quality(read_table(spark, folder, "documents"), labels.where(~is_held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likelihood to be of good quality, and the verdict at 0.5."""
    scored = read_table(spark, folder, "documents").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), learned_quality(spark, folder).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot, with near equal bytes in all shards and equal texts together."""
    text = F.coalesce("text", F.lit(""))
    sized = materialize(read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("content")), "shards")
    sharded = shards.shard_evenly(sized, SHARDS, F.col("size"), F.col("content"), F.col("doc_id"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether the quality rules keep it."""
    judged = quality_rules.judge(read_table(spark, folder, "documents").select("doc_id", "lang", "text"))
    return judged.select("doc_id", *[F.col("counts")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first 32 whitened components."""
    return whitening.whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    send_few_texts(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = docs.withColumn("cut", fill_in_middle.cuts(F.col("text"), F.col("doc_id")))
    moved = cut.select("doc_id", "cut", fill_in_middle.transformed(F.col("text"), F.col("cut")).alias("output"))
    both = moved.select("*", fill_in_middle.restored(F.col("output"), F.col("cut")["form"]).alias("restored"))
    cut_up = F.col("cut")["form"] != fill_in_middle.PLAIN
    return both.select(
        "doc_id", "cut.n", "cut.form", F.when(cut_up, F.col("cut")["low"]).alias("prefix_chars"),
        F.when(cut_up, F.col("cut")["high"] - F.col("cut")["low"]).alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def shingle_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts with nearly the same five-word shingles, and whether it is the one to keep."""
    return setsketch.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
