"""Positions and row frames within a key, without sending a whole key to one task.

Per-patient ordered work (rolling features, 10-reading windows, trends)
needs each row's position in its patient's sequence.  A plain window
``partitionBy(patient).orderBy(ts)`` sorts all of a patient's rows in one
task, so a single busy patient (or a global order with no key at all)
becomes one task.  Here the order is split twice:

1. Rows are numbered inside (key, bucket) sub-groups, where ``bucket`` is
   a coarse order-preserving key such as the hour of the timestamp.  A
   small table of sub-group counts, prefix-summed per key, gives each
   sub-group its offset, so a key's rows are numbered by many tasks.
2. Frames of a few neighbouring rows are evaluated inside fixed-size
   position chunks (``pos div chunk_rows``); the few rows a frame needs
   from the neighbouring chunk are copied into it.  No task sees more than
   ``chunk_rows`` plus the frame width rows of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.session import new_run_folder
from vitalspark.sources.tables import stored

# Sentinel bucket range for rows whose time is NULL: they sort after every
# real hour and are spread by their tie-break id.
NULL_BUCKET_BASE = 10**15
DEFAULT_CHUNK_ROWS = 1_000_000


def time_bucket(ts: str | Column, tiebreak: str | Column | None = None, seconds: int = 3600,
                null_spread: int = 1_000_000) -> Column:
    """Order-preserving bucket of a timestamp (NULL times last).

    Rows with a NULL time get buckets above every real one, split by
    ``tiebreak // null_spread`` so that they do not all land in one bucket.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    real = F.floor(F.unix_micros(t) / F.lit(seconds * 1_000_000)).cast("long")
    if tiebreak is None:
        nulls = F.lit(NULL_BUCKET_BASE)
    else:
        tb = F.col(tiebreak) if isinstance(tiebreak, str) else tiebreak
        nulls = F.lit(NULL_BUCKET_BASE) + F.floor(tb / F.lit(null_spread)).cast("long")
    return F.when(t.isNull(), nulls).otherwise(real)


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                   pos_col: str = "pos", count_col: str | None = None) -> DataFrame:
    """Add the 0-based position of each row within ``keys`` in ``order``.

    ``bucket`` must not decrease along ``order`` within a key.  With
    ``count_col`` the key's total row count is added too.  Ties in ``order``
    get distinct positions in an unspecified order.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    per_key = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = counts.select(
        *keys,
        "_bucket",
        F.coalesce(
            F.sum("_n").over(per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        *( [F.sum("_n").over(Window.partitionBy(*keys)).alias(count_col)] if count_col else [] ),
    )
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    numbered = b.withColumn("_local", F.row_number().over(local) - 1)
    return (
        numbered.join(offsets, on=[*keys, "_bucket"], how="inner")
        .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_offset", "_local")
    )


def framed(df: DataFrame, keys: Sequence[str], pos_col: str, before: int, after: int,
           chunk_rows: int = DEFAULT_CHUNK_ROWS) -> tuple[DataFrame, Window]:
    """Prepare ``df`` for frame functions spanning ``before`` rows back and ``after`` ahead.

    Returns the prepared frame and the window spec to use over it.  Rows
    are grouped in chunks of ``chunk_rows`` positions; each chunk also
    receives copies of the rows its frames need from neighbouring chunks
    (marked ``_own = false``).  Evaluate window expressions over the
    returned spec, then keep ``_own`` rows with :func:`own_rows`.
    """
    if chunk_rows <= max(before, after):
        raise ValueError("chunk_rows must exceed the frame width")
    pos = F.col(pos_col)
    chunk = F.floor(pos / F.lit(chunk_rows)).cast("long")
    within = pos - chunk * F.lit(chunk_rows)
    targets = [F.struct(chunk.alias("_chunk"), F.lit(True).alias("_own"))]
    if before > 0:
        targets.append(F.when(within >= F.lit(chunk_rows - before),
                              F.struct((chunk + 1).alias("_chunk"), F.lit(False).alias("_own"))))
    if after > 0:
        targets.append(F.when(within < F.lit(after),
                              F.struct((chunk - 1).alias("_chunk"), F.lit(False).alias("_own"))))
    copies = df.select("*", F.inline(F.filter(F.array(*targets), lambda t: t.isNotNull())))
    spec = Window.partitionBy(*keys, "_chunk").orderBy(pos_col)
    return copies, spec


def own_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("_own")).drop("_own", "_chunk")


def prefix_max(df: DataFrame, keys: Sequence[str], pos_col: str, value: str, out: str,
               chunk_rows: int = DEFAULT_CHUNK_ROWS, inclusive: bool = True) -> DataFrame:
    """Running maximum of ``value`` within ``keys`` in position order, with or without the row itself.

    Computed inside position chunks, then each chunk adds the carry from
    earlier chunks, taken from a small per-chunk table.
    """
    keys = list(keys)
    chunk = F.floor(F.col(pos_col) / F.lit(chunk_rows)).cast("long")
    c = df.withColumn("_pm_chunk", chunk)
    local = c.withColumn(
        "_pm_local",
        F.max(value).over(Window.partitionBy(*keys, "_pm_chunk").orderBy(pos_col)
                          .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)),
    )
    per_chunk = c.groupBy(*keys, "_pm_chunk").agg(F.max(value).alias("_pm_m"))
    carry = per_chunk.select(
        *keys, "_pm_chunk",
        F.max("_pm_m").over(Window.partitionBy(*keys).orderBy("_pm_chunk")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_pm_carry"),
    )
    return (
        local.join(carry, [*keys, "_pm_chunk"])
        .withColumn(out, F.greatest("_pm_local", "_pm_carry"))
        .drop("_pm_chunk", "_pm_local", "_pm_carry")
    )


def running_total(df: DataFrame, order: Sequence[str | Column], value: Column, out: str) -> DataFrame:
    """Add the sum of ``value`` over all rows before this one in ``order``, across the whole table.

    Rows are cut into ranges of ``order``, which are stored so that they stay
    the same for every later step.  Each range is summed up in its own task
    and starts from the total of the ranges before it, so no task sees the
    whole order.
    """
    cut = stored(
        df.withColumn("_value", value).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        new_run_folder(df.sparkSession, "ranges"),
    )
    before = (Window.unboundedPreceding, -1)
    totals = cut.groupBy("_range").agg(F.sum("_value").alias("_total"))
    starts = totals.select(
        "_range", F.coalesce(F.sum("_total").over(Window.orderBy("_range").rowsBetween(*before)), F.lit(0)).alias("_start"))
    within = F.sum("_value").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(*before))
    return (
        cut.join(F.broadcast(starts), "_range")  # one row per range
        .withColumn(out, F.col("_start") + F.coalesce(within, F.lit(0)))
        .drop("_range", "_value", "_start")
    )


def ranked(df: DataFrame, order: Sequence[str | Column], out: str = "rank") -> DataFrame:
    """Number all rows from 1 in ``order`` without gathering them in one task."""
    return running_total(df, order, F.lit(1), out).withColumn(out, F.col(out) + 1)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a batch input over more tasks when its scan yields too few.

    CPU-heavy row work (JSON parsing) runs in as many tasks as the scan
    has splits; a single large file can give one split.  This only adds a
    shuffle when the scan has fewer than ``min_partitions`` partitions
    (default: the cluster's parallelism); a large input split into many
    files is left as it is, and streams are never touched.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def sorted_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], fn, schema: str,
                partitions: int | None = None) -> DataFrame:
    """Run ``fn`` over each partition's rows sorted by ``keys`` then ``order``.

    Rows of one key land in one partition (hash partitioning on the keys),
    so ``fn`` can carry state from row to row and reset it when the key
    changes; it receives an iterator of pandas batches and yields pandas
    frames matching ``schema``.
    """
    keys = list(keys)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, *keys).sortWithinPartitions(*keys, *order).mapInPandas(fn, schema)
