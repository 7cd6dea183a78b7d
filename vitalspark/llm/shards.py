"""Even shards by histogram sort.

Rows are ordered by a key.  The driver looks for the keys at which the shards
should end: all partitions count the exact bytes between candidate boundaries,
the candidates around each end are refined, and so on until the ends are
close enough.  Only then do rows move, once.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Bits of the key that a group of equal contents shares, bits that tell its rows apart, and bits refined at a time.
GROUP_BITS, ROW_BITS, STEP = 36, 27, 9
#: Parts of a shard's size by which an end may miss its place; and by which it may, to leave a group whole.
TOLERANCE, GROUP_SLACK = 0.002, 0.04
#: Rows numbered by one task.
ROWS_A_TASK = 20_000


def _key(group: Column, row: Column) -> Column:
    """63 bits: first the group's hash, then the row's."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(group), 64 - GROUP_BITS), ROW_BITS).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(row), 64 - ROW_BITS))


def shard_ends(keys: DataFrame, n_shards: int) -> list[int]:
    """The keys at which shards 1, 2, ... begin, from ``keys (key, size)``.

    A round brings at most ``n_shards * 2 ** STEP`` sums to the driver,
    however many rows there are.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    share = total / n_shards
    ends: dict[int, int] = {}
    open_ = {i: (0, 0) for i in range(1, n_shards)}  # shard: prefix of the key that holds its end, bytes below it
    for bits in range(STEP, GROUP_BITS + ROW_BITS + 1, STEP):
        if not open_:
            break
        cell = F.shiftright("key", GROUP_BITS + ROW_BITS - bits)
        prefixes = sorted({p for p, _ in open_.values()})
        found = keys.where(F.shiftright(cell, STEP).isin(prefixes)).groupBy(cell.alias("cell")).agg(F.sum("size").alias("size")).collect()
        cells: dict[int, list] = {}
        for r in sorted(found):
            cells.setdefault(r["cell"] >> STEP, []).append(r)
        slack = share * (GROUP_SLACK if bits == GROUP_BITS else TOLERANCE)
        for i, (prefix, below) in list(open_.items()):
            inside = cells.get(prefix, [])
            sums = list(accumulate((r["size"] for r in inside), initial=below))
            at = min(bisect_right(sums, i * share), len(inside)) - 1
            if at < 0:
                ends[i] = prefix << GROUP_BITS + ROW_BITS - bits + STEP
                del open_[i]
                continue
            low, high = i * share - sums[at], sums[at + 1] - i * share
            if min(low, high) <= slack or bits == GROUP_BITS + ROW_BITS:
                ends[i] = inside[at]["cell"] + (high < low) << GROUP_BITS + ROW_BITS - bits
                del open_[i]
            else:
                open_[i] = inside[at]["cell"], sums[at]
    return [ends[i] for i in sorted(ends)]


def shard_evenly(rows: DataFrame, n_shards: int, size: Column, group: Column, row: Column) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards - 1``) and ``slot`` (its gapless place there, from 0).

    Shards are near equal in the sum of ``size``.  Rows with equal ``group``
    share a shard, except where leaving a group whole would make a shard's
    size miss its share by more than ``GROUP_SLACK``; such a group is cut
    between rows.  ``row`` tells rows of a group apart.  Nulls count as a
    value like any other.  Fewer rows than shards leave some shards empty.
    Input columns named ``shard`` or ``slot`` are replaced.
    """
    ends = shard_ends(rows.select(_key(group, row).alias("key"), size.cast("long").alias("size")), n_shards)
    shard = F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda e: e <= _key(group, row))) if ends else F.lit(0)
    kept = [F.col(c) for c in rows.columns if c not in ("shard", "slot")]
    n_parts = rows.count() // (n_shards * ROWS_A_TASK) + 1
    dealt = rows.select(F.struct(*kept).alias("row"), shard.alias("shard"),
                        F.pmod(F.xxhash64(row), F.lit(n_parts)).alias("part"), F.xxhash64(row, group).alias("order"))
    counts = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
    first = counts.select("shard", "part", (F.sum("n").over(W.partitionBy("shard").orderBy("part")) - F.col("n")).alias("first"))
    place = F.row_number().over(W.partitionBy("shard", "part").orderBy("order"))
    return dealt.withColumn("place", place).join(first, ["shard", "part"]).select(
        "row.*", "shard", (F.col("first") + F.col("place") - 1).alias("slot"))
