"""Aggregate expressions whose Spark defaults differ from the statistics wanted.

* ``percentile`` interpolates linearly between closest ranks (like NumPy's
  default); its buffer holds one entry per distinct value, which for vital
  signs recorded at fixed resolution stays small.  Continuous values need
  :func:`exact_quantiles`, whose memory is bounded.
* Pearson correlation is written over ``regr_*`` so that a constant column or
  fewer than two complete pairs gives NULL instead of raising.
* Skewness and kurtosis get the small-sample bias corrections.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values of one range from which the driver picks quantiles; ranges with more are narrowed down first.
PICKED_FROM = 10_000


def exact_percentiles(c: Column, probs: list[float]) -> Column:
    """Array of interpolated percentiles of the non-null values of ``c``."""
    return F.percentile(c, F.array(*[F.lit(float(p)) for p in probs]))


def exact_quantiles(df: DataFrame, wanted: Mapping[str, tuple[Column, Sequence[float]]]) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of several columns at once: per name, one value per probability; None without values.

    ``wanted`` maps names to a column of doubles, whose nulls are skipped, and
    probabilities.  Each round looks for all of them in the same two passes:
    approximate quantiles bracket the wanted ranks with a margin, and exact
    counts tell which bracket a rank lies in, or that it is a bracket's edge.
    A round leaves a few thousandths of the rows, so two or three suffice at
    any size.  ``df`` is read several times; store it if it is costly to make.
    """
    sizes = one_row(df.agg(*[F.count(c).alias(name) for name, (c, _) in wanted.items()]))
    found: dict[tuple[str, int], float] = {}
    ranges = {(name, None, None): (0, sizes[name], sorted({r for p in probs for r in _ranks(p, sizes[name])}))
              for name, (_, probs) in wanted.items() if sizes[name]}  # open range: (rows up to it, rows in it, ranks)

    def inside(name: str, low: float | None, high: float | None) -> Column:
        c = wanted[name][0]
        return F.when((F.lit(True) if low is None else c > low) & (F.lit(True) if high is None else c < high), c)

    while wide := [key for key, (_, n, _) in ranges.items() if n > PICKED_FROM]:
        shares = [sorted({min(1.0, max(0.0, (r - ranges[key][0]) / ranges[key][1] + d)) for r in ranges[key][2] for d in (-1e-3, 1e-3)}) for key in wide]
        edges = [sorted(set(e)) for e in df.agg(*[F.percentile_approx(inside(*key), s, 10_000) for key, s in zip(wide, shares)]).first()]
        counts = iter(df.agg(*[F.count_if(test) for key, of in zip(wide, edges) for e in of
                               for test in (wanted[key[0]][0] < e, wanted[key[0]][0] == e)]).first())
        for (name, low, high), of in zip(wide, edges):
            start, n, ranks = ranges.pop((name, low, high))
            bounds = [(low, start)]  # each edge with the rows up to it
            for edge in of:
                less, equal = next(counts), next(counts)
                found |= {(name, r): edge for r in ranks if less <= r < less + equal}
                _open(ranges, name, bounds[-1], edge, less, [r for r in ranks if bounds[-1][1] <= r < less])
                bounds.append((edge, less + equal))
            _open(ranges, name, bounds[-1], high, start + n, [r for r in ranks if r >= bounds[-1][1]])
    picked = df.agg(*[F.sort_array(F.collect_list(inside(*key))) for key in ranges]).first() if ranges else []
    for (name, _, _), (start, _, ranks), values in zip(ranges, ranges.values(), picked):
        found |= {(name, r): values[r - start] for r in ranks}

    def interpolated(name: str, p: float) -> float | None:
        if not sizes[name]:
            return None
        at, (first, last) = p * (sizes[name] - 1), _ranks(p, sizes[name])
        low, high = found[name, first], found[name, last]
        return low if low == high else low + (at - first) * (high - low)

    return {name: [interpolated(name, p) for p in probs] for name, (_, probs) in wanted.items()}


def _ranks(p: float, n: int) -> tuple[int, int]:
    return math.floor(p * (n - 1)), math.ceil(p * (n - 1))


def _open(ranges: dict, name: str, after: tuple, high: float | None, less: int, ranks: list[int]) -> None:
    if ranks:
        ranges[name, after[0], high] = (after[1], less - after[1], ranks)


def pearson(y: Column, x: Column) -> Column:
    """Pearson r over rows where both are non-null; NULL when undefined."""
    return F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    )


def pearson_n(y: Column, x: Column) -> Column:
    return F.regr_count(y, x)


def corrected_skewness(c: Column) -> Column:
    """Adjusted Fisher-Pearson skewness G1; NULL under 3 values, 0 if constant."""
    n = F.count(c).cast("double")
    g1 = F.skewness(c)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.var_pop(c) == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def corrected_kurtosis(c: Column) -> Column:
    """Bias-corrected excess kurtosis G2; NULL under 4 values, 0 if constant."""
    n = F.count(c).cast("double")
    g2 = F.kurtosis(c)
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(F.var_pop(c) == 0, F.lit(0.0))
        .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )


def one_row(df) -> dict:
    """Collect a one-row aggregate (fitted statistics) to the driver as a dict."""
    rows = df.take(2)
    if len(rows) != 1:
        raise ValueError(f"expected a one-row aggregate, got {len(rows)} rows")
    return rows[0].asDict()
