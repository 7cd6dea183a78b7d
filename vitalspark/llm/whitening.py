"""Embedding whitening: uncorrelated components of unit variance.

Equal vectors are grouped first.  Each distinct vector takes part in the
means and covariances with its number of copies as weight, is whitened once,
and its result is joined back to all its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import materialize, with_key_data


def grid_vector(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Entries of a vector as whole steps of ``1 / steps`` above ``-offset`` (array of longs).

    Null for a null or empty vector and for one with null, NaN or infinite entries.
    """
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _summed(df: DataFrame, made, kind: str) -> np.ndarray:
    """Element-wise sum of the equally long arrays that ``made`` returns for the batches of ``df (x, copies)``.

    Each task adds up its own first.  The length depends on the vectors' dimensions only.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = made(_matrix(batch.column(0)), batch.column(1).to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = df.mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in cells.orderBy("cell").collect()], dtype=np.int64 if kind == "long" else float)


def weighted_covariance(df: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance, with divisor ``n``, of the vectors of ``df (x, copies)``, each counted ``copies`` times."""

    def product(x: np.ndarray, copies: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ (centred * copies[:, None])).ravel()

    return _summed(df, product, "double").reshape(len(mean), -1) / n


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = 32) -> DataFrame:
    """One row per vector and component: its id, ``component, n, deviation, whitened, explained, identity_error``.

    Vectors are put on a grid (``grid_vector``); rows whose vector that
    leaves null are dropped, and the ``n`` others are all fitted.  Components
    are the unit eigenvectors of their covariance, numbered from 1 by falling
    variance; those without variance are left out, as nothing can scale them
    to one.  So a table of equal vectors gives no rows, like an empty one.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sum)^2``,
    null where a long cannot hold it.  ``explained`` is the component's
    share of the total variance, and ``identity_error`` how far the
    covariance of all whitened vectors is from the identity at most.
    Repeated ids stay apart, a null id stays null, and other columns are
    ignored.  Vectors of unequal length are an error.
    """
    x = grid_vector(F.col(vector))
    key = F.struct(F.xxhash64(F.lit(1), "x").alias("a"), F.xxhash64(F.lit(2), "x").alias("b"))  # 128 bits stand for x in the join
    kept = vectors.select(F.col(id).alias("id"), x.alias("x")).where("x is not null")
    distinct = materialize(kept.groupBy("x").agg(F.count("*").alias("copies")), "vectors")
    n, shortest, longest = distinct.agg(F.sum("copies"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} entries")
    if not n:
        return _nothing(vectors, id)
    total = _summed(distinct, lambda x, copies: copies @ x, "long")
    values, axes = np.linalg.eigh(weighted_covariance(distinct, n, total / n))
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > len(values) * np.finfo(float).eps * values.max()]
    if not (order := order[:components]):
        return _nothing(vectors, id)
    scaled = axes[:, order] / np.sqrt(values[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            from_mean = n * _matrix(batch.column(0)) - total  # whole numbers, so exact
            white = (from_mean / n) @ scaled
            widest = int(np.abs(from_mean).max())
            if widest * widest * from_mean.shape[1] >= 1 << 63:
                from_mean = from_mean.astype(object)
            squares = [s if s < 1 << 63 else None for s in map(int, (from_mean * from_mean).sum(1))]
            sizes = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(sizes), pa.array(white.ravel())), batch.column(1), pa.array(squares, pa.int64()),
                 batch.column(2)], ["white", "copies", "deviation", "key"])

    schema = "white array<double>, copies long, deviation long, key struct<a: long, b: long>"
    whitened = materialize(distinct.select("x", "copies", key.alias("key")).mapInArrow(project, schema), "whitened")
    weighted = whitened.select("white", "copies")
    mean = _summed(weighted, lambda y, copies: copies @ y, "double") / n
    error = float(np.abs(weighted_covariance(weighted, n, mean) - np.eye(len(order))).max())
    rows = materialize(kept.select("id", key.alias("key")), "vector-keys")
    shares = F.array(*[F.lit(float(values[i] / values.sum())) for i in order])
    return with_key_data(rows, whitened, "key", "copies").select("id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        F.col("id").alias(id), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error"))


def _nothing(vectors: DataFrame, id: str) -> DataFrame:
    return vectors.limit(0).select(id, *[F.lit(None).cast(kind).alias(name) for name, kind in (
        ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"),
        ("identity_error", "double"))])
