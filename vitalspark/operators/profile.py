"""Profiling of the exported records: validation, summaries, distributions,
correlations, ranges and per-patient statistics.

Global summaries are single aggregation passes (Spark splits each into
map-side partial and final aggregation); their wide one-row result is
reshaped to one row per column with ``inline``.  Exact percentiles use
``percentile``, whose buffer holds distinct values: vital signs are
recorded at fixed resolution, so it stays small.  For unbounded domains
use :func:`approx_quantiles`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.stats import (
    corrected_kurtosis,
    corrected_skewness,
    exact_percentiles,
    exact_quantiles,
    one_row,
    pearson,
)
from vitalspark.functions.vitals import MEASURED, MODEL_VITALS, NORMAL_RANGES, NORMALITY_VITALS, clean_double
from vitalspark.operators.features import normality_columns
from vitalspark.operators.sequence import time_bucket, with_positions


def _reshape(agg_df: DataFrame, structs: list[Column]) -> DataFrame:
    """One aggregation row holding several structs -> one row per struct."""
    names = [f"_s{i}" for i in range(len(structs))]
    wide = agg_df.agg(*[s.alias(n) for s, n in zip(structs, names)]) if structs else agg_df
    return wide.select(F.inline(F.array(*[F.col(n) for n in names])))


def _summary_fields(c: str) -> list[Column]:
    x = clean_double(c)
    q = exact_percentiles(x, [0.25, 0.5, 0.75])
    return [
        F.lit(c).alias("column_name"),
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        q[0].alias("q25"),
        q[1].alias("median"),
        q[2].alias("q75"),
        F.max(x).alias("max"),
    ]


def describe(records: DataFrame, columns: Sequence[str] = MEASURED) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column."""
    return _reshape(records, [F.struct(*_summary_fields(c)) for c in columns])


def distribution_profile(records: DataFrame, columns: Sequence[str] = MEASURED) -> DataFrame:
    """:func:`describe` plus IQR and bias-corrected skewness and excess kurtosis."""
    structs = []
    for c in columns:
        x = clean_double(c)
        q = exact_percentiles(x, [0.25, 0.75])
        structs.append(F.struct(
            *_summary_fields(c),
            (q[1] - q[0]).alias("iqr"),
            corrected_skewness(x).alias("skewness"),
            corrected_kurtosis(x).alias("kurtosis"),
        ))
    return _reshape(records, structs)


def feature_stats(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summary of each feature column with missing count and percent of all rows.

    ``features`` are read several times; store them first.
    """
    quartiles = exact_quantiles(features, {c: (clean_double(c), [0.25, 0.5, 0.75]) for c in columns})
    rows = F.count(F.lit(1))
    structs = []
    for c in columns:
        x = clean_double(c)
        q = [F.lit(v).cast("double") for v in quartiles[c]]
        missing = rows - F.count(x)
        structs.append(F.struct(
            F.lit(c).alias("feature"),
            F.count(x).alias("count"),
            missing.alias("missing_count"),
            (F.lit(100.0) * missing / rows).alias("missing_percent"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            q[0].alias("q25"),
            q[1].alias("median"),
            q[2].alias("q75"),
            F.max(x).alias("max"),
        ))
    return _reshape(features, structs)


def variance_ranking(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sample variance, std and ``cv = std / mean`` (0 when the mean is 0), ranked by variance."""
    r = one_row(features.agg(
        *[F.var_samp(clean_double(c)).alias(f"{c}__v") for c in columns],
        *[F.avg(clean_double(c)).alias(f"{c}__m") for c in columns],
    ))
    rows = []
    for c in columns:
        v, m = r[f"{c}__v"], r[f"{c}__m"]
        sd = math.sqrt(v) if v is not None else None
        cv = None if sd is None or m is None else (0.0 if m == 0 else sd / m)
        rows.append([c, v, sd, cv])
    rows.sort(key=lambda t: (t[1] is None, -(t[1] or 0.0), t[0]))
    out = [(c, v, sd, cv, i + 1) for i, (c, v, sd, cv) in enumerate(rows)]
    return features.sparkSession.createDataFrame(out, "feature string, variance double, std double, cv double, rank int")


def abnormal_ranges(records: DataFrame, ranges: dict[str, tuple[float, float]] = NORMAL_RANGES,
                    columns: Sequence[str] = MEASURED) -> DataFrame:
    """Per vital: counts strictly below and above its range and their share of all rows."""
    rows = F.count(F.lit(1))
    structs = []
    for c in columns:
        lo, hi = ranges[c]
        x = clean_double(c)
        below, above = F.count_if(x < F.lit(lo)), F.count_if(x > F.lit(hi))
        structs.append(F.struct(
            F.lit(c).alias("vital"),
            F.lit(float(lo)).alias("low"),
            F.lit(float(hi)).alias("high"),
            below.alias("below"),
            above.alias("above"),
            (below + above).alias("total_abnormal"),
            (F.lit(100.0) * (below + above) / rows).alias("percent"),
        ))
    return _reshape(records, structs)


def pair_rows(df: DataFrame, columns: Sequence[str], diagonal: bool = True) -> DataFrame:
    """One row per (record, unordered column pair) with both values present.

    Grouping these rows by pair turns a d x d correlation into one small
    aggregate per pair, computed with map-side partial aggregation.
    """
    pairs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i or (j == i and not diagonal):
                continue
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  clean_double(a).alias("x"), clean_double(b).alias("y")))
    return (
        df.select(F.explode(F.array(*pairs)).alias("_p"))
        .select("_p.*")
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def pairwise_correlation(df: DataFrame, columns: Sequence[str], diagonal: bool = True) -> DataFrame:
    """``col_a, col_b, n, r`` for every unordered pair (col_a before col_b in ``columns``)."""
    return pair_rows(df, columns, diagonal).groupBy("col_a", "col_b").agg(
        F.count(F.lit(1)).alias("n"), pearson(F.col("y"), F.col("x")).alias("r")
    )


def correlation_matrix(records: DataFrame, columns: Sequence[str] = MEASURED) -> DataFrame:
    """Pearson r for every ordered pair of columns on pairwise-complete rows (d x d rows).

    Each unordered pair is aggregated once and mirrored, so r(a, b) = r(b, a)
    exactly; r is NULL with fewer than two complete rows or a constant column.
    Pairs without any complete row get n = 0.
    """
    spark = records.sparkSession
    upper = pairwise_correlation(records, columns)

    def pair(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("col_a"), F.col(b).alias("col_b"), "n", "r")

    mirrored = upper.select(F.inline(F.array_distinct(F.array(pair("col_a", "col_b"), pair("col_b", "col_a")))))
    grid = spark.createDataFrame([(a, b) for a in columns for b in columns], "col_a string, col_b string")
    return grid.join(F.broadcast(mirrored), ["col_a", "col_b"], "left").select(
        "col_a", "col_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r")


def high_correlations(matrix: DataFrame, columns: Sequence[str] = MEASURED, threshold: float = 0.5) -> DataFrame:
    """Upper-triangle pairs with ``|r| > threshold``, ranked by ``|r|`` (ties in column order)."""
    order = {c: i for i, c in enumerate(columns)}
    pairs = [
        (r["col_a"], r["col_b"], r["r"])
        for r in matrix.collect()
        if order[r["col_a"]] < order[r["col_b"]] and r["r"] is not None and abs(r["r"]) > threshold
    ]
    pairs.sort(key=lambda t: (-abs(t[2]), order[t[0]], order[t[1]]))
    out = [(a, b, r, i + 1) for i, (a, b, r) in enumerate(pairs)]
    return matrix.sparkSession.createDataFrame(out, "col_a string, col_b string, r double, rank int")


def patient_vital_stats(records: DataFrame, columns: Sequence[str] = MEASURED) -> DataFrame:
    """Per patient and column: mean, sample std, min, max and the value on the patient's last row.

    The last row is the greatest (``recorded_at`` NULLs last, ``record_id``);
    it is found with ``max_by`` inside the aggregation, so a busy patient is
    combined from partial aggregates instead of being sorted in one task.
    """
    last_key = F.struct(F.col("recorded_at").isNull(), F.col("recorded_at"), F.col("record_id"))
    aggs = []
    for c in columns:
        x = clean_double(c)
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
            F.max_by(x, last_key).alias("last_value"),
        ).alias(c))
    wide = records.groupBy("patient_id").agg(*aggs)
    return wide.select("patient_id", F.inline(F.array(*[F.col(c) for c in columns])))


def hrv_per_patient(records: DataFrame, column: str = "heart_rate") -> DataFrame:
    """Sample std of heart rate per patient; NULL under two values."""
    x = clean_double(column)
    return records.groupBy("patient_id").agg(F.count(x).alias("n"), F.stddev_samp(x).alias("hrv"))


def vital_trends(records: DataFrame, vitals: Sequence[str] = MODEL_VITALS, bucket_seconds: int = 3600) -> DataFrame:
    """Least-squares slope of each vital on its measurement order, per patient.

    Values are numbered 0..n-1 after dropping NULLs, in (``recorded_at``
    NULLs last, ``record_id``) order.  ``direction`` is 'increasing' for a
    positive slope, else 'decreasing'; ``strength = |slope|``.
    """
    stack = F.explode(F.array(*[
        F.struct(F.lit(v).alias("vital"), clean_double(v).alias("value")) for v in vitals
    ]))
    long = (
        records.select("patient_id", "recorded_at", "record_id", stack.alias("_v"))
        .select("patient_id", "recorded_at", "record_id", "_v.vital", "_v.value")
        .where(F.col("value").isNotNull())
    )
    numbered = with_positions(
        long,
        ["patient_id", "vital"],
        [F.col("recorded_at").asc_nulls_last(), F.col("record_id")],
        time_bucket("recorded_at", "record_id", bucket_seconds),
        pos_col="_pos",
    )
    pos = F.col("_pos").cast("double")
    agg = numbered.groupBy("patient_id", "vital").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col("value"), pos).alias("slope"),
        F.max_by("value", "_pos").alias("last_value"),
        F.avg("value").alias("mean"),
    )
    return agg.select(
        "patient_id",
        "vital",
        "n",
        "slope",
        F.when(F.col("slope") > 0, "increasing").when(F.col("slope").isNotNull(), "decreasing").alias("direction"),
        F.abs("slope").alias("strength"),
        "last_value",
        "mean",
    )


def percentile_ranges(records: DataFrame, vitals: Sequence[str] = MODEL_VITALS,
                      ranges: dict[str, tuple[float, float]] = NORMAL_RANGES) -> DataFrame:
    """p5, p95, mean and sample std of each vital beside its normal range."""
    structs = []
    for v in vitals:
        x = clean_double(v)
        q = exact_percentiles(x, [0.05, 0.95])
        structs.append(F.struct(
            F.lit(v).alias("vital"),
            q[0].alias("p5"),
            q[1].alias("p95"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.lit(float(ranges[v][0])).alias("normal_low"),
            F.lit(float(ranges[v][1])).alias("normal_high"),
        ))
    return _reshape(records, structs)


def normality_summary(records: DataFrame, ranges: dict[str, tuple[float, float]] = NORMAL_RANGES,
                      vitals: Sequence[str] = NORMALITY_VITALS) -> DataFrame:
    """Rows fully normal, partly normal and fully abnormal, and normal rows per vital."""
    cols = normality_columns(ranges, vitals)
    total = sum(cols.values(), F.lit(0))
    scored = records.select(total.alias("_t"), *[c.alias(f"_n_{v}") for v, c in cols.items()])
    rows = F.count(F.lit(1))
    alln = F.count_if(F.col("_t") == len(vitals))
    none = F.count_if(F.col("_t") == 0)
    partial = rows - alln - none
    return scored.agg(
        rows.alias("rows"),
        alln.alias("all_normal"),
        partial.alias("partial"),
        none.alias("none_normal"),
        (F.lit(100.0) * alln / rows).alias("all_normal_pct"),
        (F.lit(100.0) * partial / rows).alias("partial_pct"),
        (F.lit(100.0) * none / rows).alias("none_normal_pct"),
        *[F.sum(f"_n_{v}").cast("long").alias(f"normal_{v}") for v in vitals],
    )


def _long_values(records: DataFrame, columns: Sequence[str], name: str = "column_name") -> DataFrame:
    """One row per (column, non-null value) of the wide table."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias(name), clean_double(c).alias("value")) for c in columns]))
    return records.select(stack.alias("_v")).select(f"_v.{name}", "_v.value").where(F.col("value").isNotNull())


def histogram(records: DataFrame, columns: Sequence[str] = MEASURED, bins: int = 30,
              ranges: dict[str, tuple[float, float]] = NORMAL_RANGES) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max per column (last bin closed).

    Empty bins are included with count 0; a constant column puts every value in bin 0.
    """
    spark = records.sparkSession
    mm = one_row(records.agg(*[F.struct(F.min(clean_double(c)), F.max(clean_double(c))).alias(c) for c in columns]))
    bin_expr = None
    for c in columns:
        lo, hi = mm[c][0], mm[c][1]
        if lo is None:
            continue
        x = F.col("value")
        b = F.lit(0) if hi == lo else F.least(F.floor(F.lit(float(bins)) * (x - F.lit(lo)) / F.lit(hi - lo)), F.lit(bins - 1))
        cond = F.col("column_name") == c
        bin_expr = F.when(cond, b) if bin_expr is None else bin_expr.when(cond, b)
    grid = []
    for c in columns:
        lo, hi = mm[c][0], mm[c][1]
        for k in range(bins):
            if lo is None:
                grid.append((c, k, None, None, ranges[c][0], ranges[c][1]))
            else:
                w = (hi - lo) / bins
                grid.append((c, k, lo + k * w, lo + (k + 1) * w, float(ranges[c][0]), float(ranges[c][1])))
    grid_df = spark.createDataFrame(
        grid, "column_name string, bin int, lower double, upper double, normal_low double, normal_high double"
    )
    if bin_expr is None:
        return grid_df.select("column_name", "bin", "lower", "upper", F.lit(0).cast("long").alias("count"),
                              "normal_low", "normal_high")
    counts = (
        _long_values(records, columns)
        .select("column_name", bin_expr.cast("int").alias("bin"))
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return grid_df.join(F.broadcast(counts), ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "normal_low", "normal_high",
    )


def box_stats(records: DataFrame, columns: Sequence[str] = MEASURED) -> DataFrame:
    """Quartiles, whiskers at the farthest values within 1.5 IQR, and the outlier count."""
    q = one_row(records.agg(*[exact_percentiles(clean_double(c), [0.25, 0.5, 0.75]).alias(c) for c in columns]))
    structs = []
    for c in columns:
        x = clean_double(c)
        if q[c] is None or q[c][0] is None:
            nul = F.lit(None).cast("double")
            structs.append(F.struct(F.lit(c).alias("column_name"), nul.alias("q1"), nul.alias("median"), nul.alias("q3"),
                                    nul.alias("iqr"), nul.alias("lower_whisker"), nul.alias("upper_whisker"),
                                    F.lit(0).cast("long").alias("outliers")))
            continue
        q1, med, q3 = q[c]
        iqr = q3 - q1
        lo_f, hi_f = F.lit(q1 - 1.5 * iqr), F.lit(q3 + 1.5 * iqr)
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.lit(q1).alias("q1"),
            F.lit(med).alias("median"),
            F.lit(q3).alias("q3"),
            F.lit(iqr).alias("iqr"),
            F.min(F.when(x >= lo_f, x)).alias("lower_whisker"),
            F.max(F.when(x <= hi_f, x)).alias("upper_whisker"),
            F.count_if((x < lo_f) | (x > hi_f)).alias("outliers"),
        ))
    return _reshape(records, structs)


def kernel_density(records: DataFrame, vitals: Sequence[str] = MODEL_VITALS, points: int = 200,
                   cutoff: float = 8.0) -> DataFrame:
    """Gaussian kernel density on an equal grid from min to max, Scott's bandwidth ``s * n^(-1/5)``.

    Values are first counted in bins of a sixteenth of the bandwidth, which
    changes the density by less than a thousandth of its peak.  Each bin, standing at the
    mean of its values, then adds to the grid points within ``cutoff``
    bandwidths; the kernel beyond is below 1e-13 of its peak.  Rows are never
    multiplied, and the number of bins hardly grows with them.
    """
    spark = records.sparkSession
    st = one_row(records.agg(*[
        F.struct(F.count(clean_double(v)).alias("n"), F.stddev_samp(clean_double(v)).alias("s"),
                 F.min(clean_double(v)).alias("lo"), F.max(clean_double(v)).alias("hi")).alias(v)
        for v in vitals
    ]))
    grid, contrib, width = [], None, F.lit(None).cast("double")
    for v in vitals:
        n, s, lo, hi = st[v]["n"], st[v]["s"], st[v]["lo"], st[v]["hi"]
        ok = n and n >= 2 and s and s > 0
        step = (hi - lo) / (points - 1) if lo is not None else 0.0
        for k in range(points):
            grid.append((v, k, None if lo is None else lo + k * step))
        if not ok:
            continue
        h = s * n ** (-0.2)
        width = F.when(F.col("column_name") == v, F.lit(h / 16)).otherwise(width)
        x = F.col("value")
        if step > 0:
            k_lo = F.greatest(F.ceil((x - F.lit(cutoff * h) - F.lit(lo)) / F.lit(step)), F.lit(0))
            k_hi = F.least(F.floor((x + F.lit(cutoff * h) - F.lit(lo)) / F.lit(step)), F.lit(points - 1))
        else:
            k_lo, k_hi = F.lit(0), F.lit(points - 1)
        ks = F.when(k_lo <= k_hi, F.sequence(k_lo.cast("int"), k_hi.cast("int")))
        norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
        cond = F.col("column_name") == v
        part = F.struct(ks.alias("ks"), F.lit(lo).alias("lo"), F.lit(step).alias("step"), F.lit(h).alias("h"),
                        F.lit(norm).alias("norm"))
        contrib = F.when(cond, part) if contrib is None else contrib.when(cond, part)
    grid_df = spark.createDataFrame(grid, "vital string, k int, x double")
    if contrib is None:
        return grid_df.withColumn("density", F.lit(None).cast("double"))
    binned = _long_values(records, vitals).groupBy("column_name", F.floor(F.col("value") / width).alias("bin")).agg(
        F.count("value").alias("n"), F.avg("value").alias("value"))
    long = binned.withColumn("_p", contrib).where(F.col("_p").isNotNull())
    pts = long.select("column_name", "value", "n", "_p.lo", "_p.step", "_p.h", "_p.norm", F.explode("_p.ks").alias("k"))
    g = F.col("lo") + F.col("k") * F.col("step")
    u = (g - F.col("value")) / F.col("h")
    dens = pts.groupBy(F.col("column_name").alias("vital"), "k").agg(
        (F.sum(F.col("n") * F.exp(F.lit(-0.5) * u * u)) * F.first("norm")).alias("density")
    )
    valid = {v for v in vitals if st[v]["n"] and st[v]["n"] >= 2 and st[v]["s"]}
    return grid_df.join(F.broadcast(dens), ["vital", "k"], "left").select(
        "vital", "k", "x",
        F.when(F.col("vital").isin(list(valid)) if valid else F.lit(False), F.coalesce("density", F.lit(0.0))).alias("density"),
    )


def approx_quantiles(records: DataFrame, columns: Sequence[str] = MEASURED,
                     probs: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95), accuracy: int = 10000) -> DataFrame:
    """Quantiles with bounded memory: rank error at most ``n / accuracy``; ``n`` is exact."""
    structs = []
    for c in columns:
        x = clean_double(c)
        q = F.percentile_approx(x, [float(p) for p in probs], accuracy)
        for i, p in enumerate(probs):
            structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"),
                                    F.count(x).alias("n"), q[i].alias("value")))
    return _reshape(records, structs)


def validate_dataset(records: DataFrame) -> DataFrame:
    """Type, kind, NULL count and percent per column, with row and duplicate-row counts.

    NaN counts as NULL.  Duplicates are rows minus distinct whole rows
    (NULLs equal), computed with a partially aggregated distinct.
    """
    fields = records.schema.fields
    row_count = records.count()
    distinct_rows = records.dropDuplicates().count()
    nulls = one_row(records.agg(*[
        F.count_if(clean_double(f.name).isNull() if f.dataType.typeName() in ("double", "float") else F.col(f.name).isNull()).alias(f.name)
        for f in fields
    ]))
    rows = []
    for f in fields:
        t = f.dataType.simpleString().lower()
        kind = "numeric" if f.dataType.typeName() in ("long", "integer", "double", "float", "short", "byte") or t.startswith("decimal") else (
            "categorical" if t == "string" else "other")
        nc = nulls[f.name]
        rows.append((f.name, t, kind, nc, 100.0 * nc / row_count if row_count else None, row_count, row_count - distinct_rows))
    return records.sparkSession.createDataFrame(
        rows, "column_name string, data_type string, kind string, null_count bigint, null_percent double, "
              "row_count bigint, duplicate_rows bigint",
    )


# Reference SQL (DuckDB, tables registered as views) for the record profiles.
_MEASURED_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v "
    f"FROM vital_records" for c in MEASURED
)

MEASURED_SUMMARY_SQL = f"""
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM ({_MEASURED_UNION}) GROUP BY column_name
"""

RANGE_BREACHES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS vital, {float(NORMAL_RANGES[c][0])} AS low, {float(NORMAL_RANGES[c][1])} AS high, "
    f"count(*) FILTER (WHERE {c} < {NORMAL_RANGES[c][0]}) AS below, "
    f"count(*) FILTER (WHERE {c} > {NORMAL_RANGES[c][1]}) AS above, "
    f"count(*) FILTER (WHERE {c} < {NORMAL_RANGES[c][0]} OR {c} > {NORMAL_RANGES[c][1]}) AS total_abnormal, "
    f"100.0 * count(*) FILTER (WHERE {c} < {NORMAL_RANGES[c][0]} OR {c} > {NORMAL_RANGES[c][1]}) / count(*) AS percent "
    f"FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c} FROM vital_records)"
    for c in MEASURED
)

HEART_RATE_VARIABILITY_SQL = """
SELECT patient_id, count(hr) AS n, stddev_samp(hr) AS hrv
FROM (SELECT patient_id, CASE WHEN isnan(heart_rate) THEN NULL ELSE heart_rate END AS hr FROM vital_records)
GROUP BY patient_id
"""

VITAL_PERCENTILE_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS vital, quantile_cont(v, 0.05) AS p5, quantile_cont(v, 0.95) AS p95, avg(v) AS mean, "
    f"stddev_samp(v) AS std, {float(NORMAL_RANGES[c][0])} AS normal_low, {float(NORMAL_RANGES[c][1])} AS normal_high "
    f"FROM (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM vital_records)"
    for c in MODEL_VITALS
)

NORMALITY_SUMMARY_SQL = f"""
WITH s AS (SELECT {' + '.join(f"(CASE WHEN NOT isnan({c}) AND {c} BETWEEN {NORMAL_RANGES[c][0]} AND {NORMAL_RANGES[c][1]} THEN 1 ELSE 0 END)" for c in NORMALITY_VITALS)} AS t,
                  {', '.join(f"(CASE WHEN NOT isnan({c}) AND {c} BETWEEN {NORMAL_RANGES[c][0]} AND {NORMAL_RANGES[c][1]} THEN 1 ELSE 0 END) AS n_{c}" for c in NORMALITY_VITALS)}
           FROM vital_records)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE t = 7) AS all_normal,
       count(*) - count(*) FILTER (WHERE t = 7) - count(*) FILTER (WHERE t = 0) AS partial,
       count(*) FILTER (WHERE t = 0) AS none_normal,
       100.0 * count(*) FILTER (WHERE t = 7) / count(*) AS all_normal_pct,
       100.0 * (count(*) - count(*) FILTER (WHERE t = 7) - count(*) FILTER (WHERE t = 0)) / count(*) AS partial_pct,
       100.0 * count(*) FILTER (WHERE t = 0) / count(*) AS none_normal_pct,
       {', '.join(f"CAST(sum(n_{c}) AS BIGINT) AS normal_{c}" for c in NORMALITY_VITALS)}
FROM s
"""

_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2 "
    f"AND var_pop(x) FILTER (WHERE y IS NOT NULL) > 0 AND var_pop(y) FILTER (WHERE x IS NOT NULL) > 0 "
    f"THEN corr(y, x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) END AS r "
    f"FROM (SELECT CASE WHEN isnan(CAST({a} AS DOUBLE)) THEN NULL ELSE CAST({a} AS DOUBLE) END AS x, "
    f"CASE WHEN isnan(CAST({b} AS DOUBLE)) THEN NULL ELSE CAST({b} AS DOUBLE) END AS y FROM vital_records)"
    for a in MEASURED for b in MEASURED
)
PAIRWISE_CORRELATION_SQL = f"SELECT * FROM ({_PAIRS})"
