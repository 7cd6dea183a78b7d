"""Whitened vectors against a direct computation over all rows."""

from __future__ import annotations

import numpy as np
import pytest

from vitalspark.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, key string"


def test_equals_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [1, 2, 3, 4, 5, 6]).astype(np.float32)
    vectors[200:] = vectors[7]  # a third of all rows are copies
    rows = [(i, v.tolist(), 1, "clash") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, ""), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, ""), (902, [float("nan")] * 6, 1, ""), (903, [float("-inf")] * 6, 1, ""), (904, [], 1, "")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=4).toPandas()

    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    white = found.pivot(index="vec_id", columns="component", values="whitened").sort_index()
    assert list(white.index) == list(range(n)) and list(white.columns) == [1, 2, 3, 4]
    wanted = centred @ axes[:, :4] / np.sqrt(values[:4])
    signs = np.sign((white.to_numpy() * wanted).sum(0))
    np.testing.assert_allclose(white.to_numpy() * signs, wanted, atol=1e-8)
    assert (found.sort_values(["vec_id", "component"])["deviation"].to_numpy()[::4] == ((n * x - total) ** 2).sum(1)).all()
    np.testing.assert_allclose(found.drop_duplicates("component").sort_values("component")["explained"], (values / values.sum())[:4])
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9


def test_repeated_ids_constant_and_missing_vectors(spark):
    rows = [(1, [0.0, 1.0], 1, ""), (1, [0.0, 3.0], 1, ""), (None, [0.0, 2.0], 1, "")]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()  # the first dimension does not vary: one component
    assert sorted((str(r.vec_id), r.component, round(abs(r.whitened), 6)) for r in found) == [("1", 1, 1.224745)] * 2 + [("None", 1, 0.0)]
    for nothing in ([], [(1, None, 1, "")], [(1, [2.0, 2.0], 1, "")] * 3):
        assert whiten(spark.createDataFrame(nothing, SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="2 to 3 entries"):
        whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, ""), (2, [1.0, 2.0, 3.0], 1, "")], SCHEMA))


def test_deviation_beyond_a_long_is_null(spark):
    found = whiten(spark.createDataFrame([(1, [1e15], 1, ""), (2, [-1e15], 1, "")], SCHEMA)).collect()
    assert [r.deviation for r in found] == [None, None] and {round(abs(r.whitened), 6) for r in found} == {1.0}
