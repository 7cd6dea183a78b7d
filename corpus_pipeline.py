"""From raw documents to token ids: quality model, quality rules, near-duplicates, mixing, encoding.

Each stage takes what its predecessor kept, as a stored table with the
columns of ``documents``, and passes on rows of the same columns, whatever
further columns there are and what they are called.  The last one returns
token ids.  Ids may repeat or be null: such rows are documents of their own.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import queries
from vitalspark.llm.common import materialize
from vitalspark.llm.mixing import Mix
from vitalspark.llm.quality_rules import keeps
from vitalspark.llm.simhash import near_duplicates
from vitalspark.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learned from the labels, does not reject.

    Null and empty texts are scored like any other; equal texts share their fate.
    """
    return docs.where(queries.learned_quality(spark, folder).score(F.col("text")) >= 0.5)


def pass_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep. Null, empty and blank texts go, as they have no words."""
    return docs.where(keeps(F.col("text"), F.col("lang") if "lang" in docs.columns else None))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: one with the smallest id, or any if none has an id.

    Rows are told apart by a stored number, since ids may repeat or be null.
    """
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(numbered, id="_row").join(numbered.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))["_row"].alias("_row"))
    copies = groups.select("_row").join(first, "_row", "left_anti")
    return numbered.join(copies, "_row", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the shares that the sources' weights ask for, repeated or left out, and shuffled.

    A null source is a source of its own.  Texts without words have no size, so they take no share.
    """
    return Mix(docs).rows(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each row, their number, and digests of the ids and of the text that they decode to.

    A null text counts as empty and has no tokens.  Repeated rows are encoded each.
    """
    return queries.encoded(docs, queries.tokenizer(spark))


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", pass_rules),
    ("near-duplicates", without_near_copies),
    ("mixing", mixed),
    ("encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``, storing what each one returns."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
