"""Column helpers and the cut of lineage that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.session import new_run_folder

#: A word is a run of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambda functions inside ``body`` use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def send_few_texts(spark: SparkSession, rows: int = 2_000) -> None:
    """Let the session hand at most ``rows`` texts at a time to Python; its usual 10,000 whole texts take much memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's shared checkpoint folder and read it back.

    Later steps then start from stored files: they repeat no earlier work
    and survive the loss of any executor.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_key_data(rows: DataFrame, keyed: DataFrame, key: str, copies: str, parts: int = 10_000) -> DataFrame:
    """``rows`` joined on ``key`` to ``keyed``, which has one row per key and in ``copies`` its number of rows.

    Keys that hold more than one in ``parts`` rows, at most ``parts`` keys,
    are broadcast, so that no task gathers the rows of a frequent key.  The
    others are joined by an exchange.  Both tables should be stored, as both
    are read more than once.
    """
    total = keyed.agg(F.sum(copies)).first()[0] or 0
    frequent = F.col(copies) * parts > total
    hot, rest = keyed.where(frequent).drop(copies), keyed.where(~frequent).drop(copies)
    return rows.join(F.broadcast(hot), key).unionByName(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rest, key))
