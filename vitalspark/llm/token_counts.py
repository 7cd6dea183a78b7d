"""Token counts of a corpus from an exact histogram of encoded lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def length_histogram(docs: DataFrame, n_tokens: Column) -> DataFrame:
    """One row per distinct document length, with what any context limit needs.

    Columns: ``n_tokens``; ``documents`` of that length; ``documents_from``
    and ``tokens_from``: documents at least that long and their tokens;
    ``tokens_truncated``: all tokens left when every document is cut to that
    length; ``share_up_to``: share of documents at most that long.  A null
    length counts as 0.  An empty table gives no row.

    Documents are counted by length before the shuffle, so the running sums
    see one row per distinct length and not the documents.
    """
    counted = docs.select(F.coalesce(n_tokens, F.lit(0)).cast("long").alias("n_tokens")).groupBy("n_tokens").agg(
        F.count("*").alias("documents"))
    longest_first = W.orderBy(F.desc("n_tokens"))
    sums = counted.select(
        "n_tokens", "documents",
        F.sum("documents").over(longest_first).alias("documents_from"),
        F.sum(F.col("n_tokens") * F.col("documents")).over(longest_first).alias("tokens_from"))
    everything = W.orderBy(F.desc("n_tokens")).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    total = F.last("tokens_from").over(everything)
    n = F.last("documents_from").over(everything)
    return sums.select(
        "*",
        (total - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("tokens_truncated"),
        ((n - F.col("documents_from") + F.col("documents")) / n).alias("share_up_to"))


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Per context limit: documents longer than it, and all tokens left after cutting documents to it."""
    asked = histogram.sparkSession.createDataFrame([(int(x),) for x in limits], "context_limit long")
    at = F.explode(F.array(*[F.lit(int(x)).cast("long") for x in limits])).alias("context_limit")
    found = histogram.select("n_tokens", "documents", at).groupBy("context_limit").agg(
        F.sum(F.when(F.col("n_tokens") > F.col("context_limit"), F.col("documents")).otherwise(0)).alias("documents_cut"),
        F.sum(F.least("n_tokens", "context_limit") * F.col("documents")).alias("tokens_left"))
    return asked.distinct().join(found, "context_limit", "left").na.fill(0, ["documents_cut", "tokens_left"])


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents do not exceed, as one row."""
    return histogram.where(F.col("share_up_to") >= share).agg(F.min("n_tokens").alias("n_tokens"))
