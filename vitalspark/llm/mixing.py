"""Mixing the sources of a corpus to target weights.

A source's documents fall into blocks of about equal size, permuted by a hash
of the document id.  Each source has an exact quota of block draws.  A
splitting tree deals all quotas out to the output shards: every node halves
its range of shards and draws the left half's share of its blocks from all
sources at once, without replacement (multivariate hypergeometric).  So each
shard is a fair sample of the whole mix, no draw is used twice, and the same
seed gives the same mix on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from vitalspark.llm.common import WORD, materialize, with_key_data
from vitalspark.operators.sequence import ranked

#: Quotas that the splitting tree deals out at most.  Of more sources, the rare ones share quotas.
MAX_QUOTAS = 100_000
BLOCK_WORDS, BLOCK_DOCS = 100_000, 1_000
SHARD_BLOCKS = 64
FILL_TRIES = 32
#: Shards that one task plans.
SHARDS_A_TASK = 256


def word_count(text: Column) -> Column:
    """Words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """``sources (source_size, weight, ...)`` with ``target``: all their words, shared out by weight.

    No target exceeds ``max_repeats`` times its source's size; the other
    sources share the excess by weight.
    """
    most, level = F.col("source_size") * F.lit(float(max_repeats)), 0.0
    while True:  # the words for each unit of weight rise as more sources are found full
        full = most <= level * F.col("weight")
        words, taken, weight = sources.agg(F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (words - (taken or 0.0)) / weight if weight else math.inf
        if level <= before * (1 + 1e-12) or not weight:
            return sources.withColumn("target", F.least(most, F.lit(level) * F.col("weight")))


def _key(source: Column) -> Column:
    """A source's name as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def shard_quotas(quotas: np.ndarray, n_shards: int, seed: int, first: int, last: int) -> Iterator[tuple]:
    """For the shards from ``first`` up to ``last``: number, first draw of each source, draws of each source."""
    nodes = [(0, n_shards, np.zeros_like(quotas), quotas)]
    while nodes:
        lo, hi, start, held = nodes.pop()
        if hi <= first or lo >= last:
            continue
        if hi - lo == 1:
            yield lo, start, held
            continue
        middle = (lo + hi) // 2
        share = int(held.sum()) * (middle - lo) // (hi - lo)
        drawn = np.random.default_rng([seed, lo, hi]).multivariate_hypergeometric(held, share)
        nodes += [(middle, hi, start + drawn, held - drawn), (lo, middle, start, drawn)]


def _fill(block: pd.DataFrame) -> pd.DataFrame:
    """Documents of one block that fill the words still missing: in random order, each one that fits.

    Of ``FILL_TRIES`` orders, the one that comes closest counts.
    """
    block = block.sort_values("id")
    ids, sizes, missing = block["id"].to_numpy(), block["size"].to_numpy(), float(block["missing"].iloc[0])
    best, taken = missing, []
    for attempt in range(FILL_TRIES):
        left, some, spare = missing, [], None
        for i in np.random.default_rng([attempt, int(ids[0]) & 0xFFFF]).permutation(len(ids)):
            if sizes[i] <= left:
                some.append(i)
                left -= sizes[i]
            elif spare is None or sizes[i] < sizes[spare]:
                spare = i
        if spare is not None and sizes[spare] - left < left:
            some.append(spare)
            left = sizes[spare] - left
        if left < best:
            best, taken = left, some
    return pd.DataFrame({"source_no": block["source_no"].iloc[:1].to_numpy(), "block": block["block"].iloc[:1].to_numpy(), "ids": [ids[taken].tolist()]})


class Mix:
    """The plan of a mix: which documents it takes, how often, and into which shards.

    ``docs`` needs an id (long), a source (string) and a text.  ``weights``
    repeat over the sources in code point order, null last.  A document is
    taken whole and at most ``max_repeats`` times.  Null texts have size 0.
    Rows that share an id are taken alike.  An empty table gives an empty mix.
    """

    def __init__(self, docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, id: str = "doc_id",
                 source: str = "source", text: str = "text", seed: int = 7):
        self.spark, self.seed = docs.sparkSession, seed
        self._id, self._source = id, source
        self.sizes = materialize(docs.select(F.col(id).cast("long").alias("id"), F.col(source).alias("source"),
                                             word_count(F.col(text)).alias("size")), "mixing")
        found = self.sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
        number = (F.col("rank") - 1).cast("int")
        weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), number % len(weights) + 1)
        numbered = materialize(ranked(found, [F.col("source").asc_nulls_last()]).select(
            number.alias("source_no"), _key(F.col("source")).alias("source_key"), "source_size", "docs", weight.alias("weight")), "mixing")
        blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / BLOCK_WORDS), F.ceil(F.col("docs") / BLOCK_DOCS))
        #: One row per source: number, key, words, documents, target words and blocks.
        self.sources = with_targets(numbered, max_repeats).drop("weight").withColumn("blocks", blocks.cast("long"))
        self.few = numbered.count() <= MAX_QUOTAS
        self.copies = self._draw()

    def _in_blocks(self, docs: DataFrame, id: Column, source: Column) -> DataFrame:
        """``docs`` with its source's plan and its block. Up to ``MAX_QUOTAS`` sources are broadcast, of more only the frequent ones."""
        keyed = docs.withColumn("source_key", _key(source))
        joined = keyed.join(F.broadcast(self.sources.drop("docs")), "source_key") if self.few else with_key_data(
            keyed, self.sources, "source_key", "docs")
        return joined.withColumn("block", F.pmod(F.xxhash64(id, F.lit(self.seed)), "blocks")).drop("source_key")

    def _draw(self) -> DataFrame:
        """Per block: the shards that get a copy of it, and the ids taken the last time if that is only a part."""
        docs = self._in_blocks(self.sizes, F.col("id"), F.col("source"))
        blocks = docs.groupBy("source_no", "block").agg(F.sum("size").alias("words"), F.first("target").alias("target"),
                                                        F.first("source_size").alias("source_size"))
        ordered = W.partitionBy("source_no").orderBy("block")
        passes = F.floor(F.col("target") / F.nullif("source_size", F.lit(0)) + 1e-12)
        wanted = F.col("target") - passes * F.col("source_size")
        # Of the last pass over a source: the block in which the words run out.
        edges = materialize(blocks.withColumn("to", F.sum("words").over(ordered)).select(
            "source_no", "block", (wanted - F.col("to") + F.col("words")).alias("missing"), "words").where(
            "missing > 0 and missing <= words"), "mixing")
        parts = docs.where("size > 0").groupBy("source_no", "block", "id").agg(F.sum("size").alias("size")).join(
            edges.drop("words"), ["source_no", "block"])
        parts = parts.groupBy("source_no", "block").applyInPandas(_fill, "source_no int, block long, ids array<long>")

        whole = self.sources.join(edges.select("source_no", F.col("block").alias("last_block")), "source_no", "left")
        quota = F.coalesce(passes * F.col("blocks") + F.coalesce(F.col("last_block") + 1, F.lit(0)), F.lit(0))
        draws = self._dealt(materialize(whole.select("source_no", "blocks", quota.cast("long").alias("quota")), "mixing"))
        shards = draws.groupBy("source_no", F.expr("draw % blocks").alias("block")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("draw", "shard"))), lambda d: d["shard"]).alias("shards"),
            F.max(F.expr("draw = quota - 1")).alias("last"))
        return materialize(shards.join(parts, ["source_no", "block"], "left").select(
            "source_no", "block", "shards", F.expr("if(last, ids, null)").alias("ids")), "mixing")

    def _dealt(self, quotas: DataFrame) -> DataFrame:
        """Each draw of each source with its shard: ``source_no, blocks, quota, draw, shard``.

        Beyond ``MAX_QUOTAS`` sources, those with few draws share quotas.  The
        draws of a shared quota are put in random order and dealt out like
        those of one source, which gives every shard the same chances.
        """
        total = quotas.agg(F.sum("quota")).first()[0] or 0
        alone = F.lit(True) if self.few else F.col("quota") * (MAX_QUOTAS // 2) > total
        pooled = quotas.withColumn("pool", F.when(alone, F.col("source_no")).otherwise(-1 - F.col("source_no") % max(1, MAX_QUOTAS // 2)))
        held = sorted(pooled.groupBy("pool").agg(F.sum("quota")).collect())  # at most MAX_QUOTAS rows
        pools, sizes = np.array([p for p, _ in held], np.int64), np.array([n for _, n in held], np.int64)
        n_shards, seed = max(1, math.ceil(total / SHARD_BLOCKS)), self.seed

        def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for task in frame["id"]:
                    for shard, start, count in shard_quotas(sizes, n_shards, seed, task * SHARDS_A_TASK, (task + 1) * SHARDS_A_TASK):
                        some = np.flatnonzero(count)
                        yield pd.DataFrame({"pool": pools[some], "shard": shard, "start": start[some], "count": count[some]})

        tasks = math.ceil(n_shards / SHARDS_A_TASK)
        dealt = self.spark.range(0, tasks, 1, min(tasks, 10_000)).mapInPandas(deal, "pool long, shard long, start long, count long")
        places = dealt.select("pool", "shard", F.explode(F.expr("sequence(start, start + count - 1)")).alias("place"))
        columns = ["source_no", "blocks", "quota", "draw", "shard"]
        draws = places.withColumnRenamed("place", "draw").join(F.broadcast(pooled.where("pool >= 0")), "pool").select(*columns)
        if self.few:
            return draws
        rare = pooled.where("pool < 0 and quota > 0").withColumn("draw", F.explode(F.expr("sequence(0, quota - 1)")))
        order = W.partitionBy("pool").orderBy(F.xxhash64("source_no", "draw", F.lit(seed)), "source_no", "draw")
        shared = rare.withColumn("place", (F.row_number().over(order) - 1).cast("long")).join(places, ["pool", "place"])
        return draws.unionByName(shared.select(*columns))

    def _taken(self, docs: DataFrame, id: Column, source: Column) -> DataFrame:
        part = F.col("ids").isNotNull() & ~F.coalesce(F.array_contains("ids", id), F.lit(False))
        shards = F.when(part, F.slice("shards", 1, F.size("shards") - 1)).otherwise(F.col("shards"))
        return self._in_blocks(docs, id, source).join(self.copies, ["source_no", "block"], "left").withColumn(
            "shards", F.coalesce(shards, F.array().cast("array<long>")))

    def summary(self) -> DataFrame:
        """Per document: id, ``size``, ``source_size``, ``target`` (its source's), ``taken`` words and the ``shards`` of its copies."""
        return self._taken(self.sizes, F.col("id"), F.col("source")).select(
            F.col("id").alias(self._id), "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"), "shards")

    def rows(self, docs: DataFrame) -> DataFrame:
        """The mixed rows: ``docs`` with its own columns, each row as often as taken, shard by shard, shuffled inside shards."""
        packed = docs.select(F.struct("*").alias("row"))
        copies = self._taken(packed, F.col("row")[self._id].cast("long"), F.col("row")[self._source]).select(
            "row", F.posexplode("shards").alias("copy", "shard"))
        order = F.xxhash64(F.col("row")[self._id], "copy", F.lit(self.seed + 2))
        return copies.withColumn("order", order).repartitionByRange("shard", "order").sortWithinPartitions("shard", "order").select("row.*")
