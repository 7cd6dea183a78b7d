"""Derived features: hemodynamics, target deviations, rolling heart-rate
variability, the normality score and feature selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.stats import exact_percentiles, one_row, pearson
from vitalspark.functions.vitals import NORMAL_RANGES, NORMALITY_VITALS, READING_VITALS, clean_double
from vitalspark.operators.sequence import DEFAULT_CHUNK_ROWS, framed, own_rows, time_bucket, with_positions

# Renamed base measurements (feature name, record column), in feature order.
BASE_FEATURES = (
    ("HR", "heart_rate"),
    ("SpO2", "oxygen_saturation"),
    ("Temp", "temperature"),
    ("SysBP", "blood_pressure_sys"),
    ("DiaBP", "blood_pressure_dia"),
    ("Glucose", "glucose_level"),
    ("Cholesterol", "cholesterol"),
    ("Age", "age"),
)
FEATURES = (
    "HR", "SpO2", "Temp", "SysBP", "DiaBP", "Glucose", "Cholesterol", "Age",
    "MAP", "PP", "RPP", "HRV", "SpO2_deviation", "Temp_deviation",
)
CORE_FEATURES = ("HR", "SpO2", "Temp", "SysBP", "DiaBP", "HRV", "MAP")


def mean_arterial_pressure(sys_bp: Column, dia_bp: Column) -> Column:
    return (sys_bp + 2 * dia_bp) / 3


def pulse_pressure(sys_bp: Column, dia_bp: Column) -> Column:
    return sys_bp - dia_bp


def rate_pressure_product(hr: Column, sys_bp: Column) -> Column:
    return hr * sys_bp


def centered_std(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                 value: str, n: int = 5, out: str = "hrv", chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Sample std of ``value`` over a centered frame of ``n`` rows within ``keys``.

    The frame spans ``n // 2`` rows before and ``(n - 1) // 2`` after; the
    result is NULL unless all ``n`` rows exist and have a value.
    """
    before, after = n // 2, (n - 1) // 2
    pos = with_positions(df, keys, order, bucket, pos_col="_pos")
    copies, spec = framed(pos, keys, "_pos", before, after, chunk_rows)
    frame = spec.rowsBetween(-before, after)
    v = F.col(value)
    res = copies.withColumn(
        out, F.when(F.count(v).over(frame) == n, F.stddev_samp(v).over(frame))
    )
    return own_rows(res).drop("_pos")


def engineered_features(records: DataFrame, hrv_window: int = 5, bucket_seconds: int = 3600,
                        chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The 14-column feature table, one row per record (repeats included).

    HRV is the centered rolling sample std of heart rate within each
    patient, ordered by ``recorded_at`` (NULLs last) then ``record_id``.
    """
    base = records.select(
        "record_id",
        "patient_id",
        "recorded_at",
        *[clean_double(src).alias(name) for name, src in BASE_FEATURES],
    )
    with_hrv = centered_std(
        base,
        ["patient_id"],
        [F.col("recorded_at").asc_nulls_last(), F.col("record_id")],
        time_bucket("recorded_at", "record_id", bucket_seconds),
        "HR",
        hrv_window,
        "HRV",
        chunk_rows,
    )
    sys_bp, dia_bp, hr = F.col("SysBP"), F.col("DiaBP"), F.col("HR")
    return with_hrv.select(
        "record_id",
        *[name for name, _ in BASE_FEATURES],
        mean_arterial_pressure(sys_bp, dia_bp).alias("MAP"),
        pulse_pressure(sys_bp, dia_bp).alias("PP"),
        rate_pressure_product(hr, sys_bp).alias("RPP"),
        "HRV",
        (F.lit(97.5) - F.col("SpO2")).alias("SpO2_deviation"),
        F.abs(F.col("Temp") - F.lit(37.0)).alias("Temp_deviation"),
    )


def select_core(features: DataFrame) -> DataFrame:
    """Those present of HR, SpO2, Temp, SysBP, DiaBP, HRV, MAP, in that order."""
    return features.select(*[c for c in CORE_FEATURES if c in features.columns])


def rolling_hrv(readings: DataFrame, n: int = 5, bucket_seconds: int = 3600,
                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Centered rolling sample std of heart rate per patient, ordered by (ts, msg_id)."""
    res = centered_std(
        readings.select("msg_id", "patient_id", "ts", "hr"),
        ["patient_id"],
        [F.col("ts"), F.col("msg_id")],
        time_bucket("ts", "msg_id", bucket_seconds),
        "hr",
        n,
        "hrv",
        chunk_rows,
    )
    return res.select("msg_id", "patient_id", "ts", "hrv")


def rolling_mean(readings: DataFrame, n: int = 5, bucket_seconds: int = 3600,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Trailing ``n``-reading mean of each vital per patient; NULL for the first ``n - 1``."""
    pos = with_positions(
        readings.select("msg_id", "patient_id", "ts", *READING_VITALS),
        ["patient_id"],
        [F.col("ts"), F.col("msg_id")],
        time_bucket("ts", "msg_id", bucket_seconds),
        pos_col="_pos",
    )
    copies, spec = framed(pos, ["patient_id"], "_pos", n - 1, 0, chunk_rows)
    frame = spec.rowsBetween(-(n - 1), 0)
    full = F.count(F.lit(1)).over(frame) == n
    res = copies.select(
        "msg_id", "_own", "_chunk",
        *[F.when(full, F.avg(v).over(frame)).alias(f"{v}_mean{n}") for v in READING_VITALS],
    )
    return own_rows(res)


def normality_columns(ranges: dict[str, tuple[float, float]] = NORMAL_RANGES,
                      vitals: Sequence[str] = NORMALITY_VITALS) -> dict[str, Column]:
    """Per vital 1 when inside its inclusive normal range, else 0 (NULL or NaN give 0)."""
    out = {}
    for v in vitals:
        lo, hi = ranges[v]
        x = clean_double(v)
        out[v] = F.when(x.between(F.lit(lo), F.lit(hi)), F.lit(1)).otherwise(F.lit(0))
    return out


def normality_score(records: DataFrame, ranges: dict[str, tuple[float, float]] = NORMAL_RANGES,
                    vitals: Sequence[str] = NORMALITY_VITALS) -> DataFrame:
    """``record_id, in_range, normality``: share of the vitals inside the normal ranges (1 = normal)."""
    cols = normality_columns(ranges, vitals)
    in_range = sum(cols.values(), F.lit(0))
    return records.select(
        "record_id",
        in_range.cast("int").alias("in_range"),
        (in_range / F.lit(float(len(vitals)))).alias("normality"),
    )


def select_by_variance(features: DataFrame, threshold: float = 0.01,
                       columns: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: position, sample variance and whether it exceeds ``threshold``."""
    r = one_row(features.agg(*[F.var_samp(clean_double(c)).alias(c) for c in columns]))
    rows = [(c, i + 1, r[c], r[c] is not None and r[c] > threshold) for i, c in enumerate(columns)]
    return features.sparkSession.createDataFrame(
        rows, "feature string, position int, variance double, selected boolean"
    )


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> dict[tuple[str, str], tuple[int, float | None]]:
    """(n, r) for every pair of distinct columns, pairwise-complete, computed on the cluster."""
    from vitalspark.operators.profile import pairwise_correlation

    out = {}
    for row in pairwise_correlation(df, columns, diagonal=False).collect():
        out[(row["col_a"], row["col_b"])] = out[(row["col_b"], row["col_a"])] = (row["n"], row["r"])
    return out


def select_by_correlation(features: DataFrame, max_correlation: float = 0.8,
                          columns: Sequence[str] = FEATURES) -> DataFrame:
    """Greedy redundancy removal over the d x d correlation matrix.

    Take the first remaining feature, keep it, and keep among the later
    remaining ones only those with ``|r| < max_correlation`` to it (an
    undefined r drops the later one); repeat.  The matrix is computed on
    the cluster in one pass; the greedy walk runs on its d x d result.
    """
    pairs = correlation_pairs(features, columns)
    remaining = list(columns)
    selected = set()
    while remaining:
        first = remaining.pop(0)
        selected.add(first)
        keep = []
        for other in remaining:
            r = pairs.get((first, other), (0, None))[1]
            if r is not None and abs(r) < max_correlation:
                keep.append(other)
        remaining = keep
    rows = [(c, i + 1, c in selected) for i, c in enumerate(columns)]
    return features.sparkSession.createDataFrame(rows, "feature string, position int, selected boolean")


def flag_outliers(records: DataFrame, column: str = "heart_rate", methods: Sequence[str] = ("iqr", "zscore"),
                  key: str = "record_id") -> DataFrame:
    """Rows whose value is an outlier, one row per (method, row).

    ``iqr``: strictly outside ``1.5 * IQR`` beyond the quartiles.
    ``zscore``: ``|x - mean| / sample std > 3``; none when the std is 0.
    NULL and NaN values are skipped; an unknown method gives no rows.
    """
    x = clean_double(column)
    r = one_row(records.agg(
        exact_percentiles(x, [0.25, 0.75]).alias("q"),
        F.avg(x).alias("m"),
        F.stddev_samp(x).alias("s"),
    ))
    parts = []
    if "iqr" in methods and r["q"] is not None:
        q25, q75 = r["q"]
        iqr = q75 - q25
        cond = (x < F.lit(q25 - 1.5 * iqr)) | (x > F.lit(q75 + 1.5 * iqr))
        parts.append(records.where(cond).select(F.lit("iqr").alias("method"), key, x.alias(column)))
    if "zscore" in methods and r["s"]:
        cond = F.abs((x - F.lit(r["m"])) / F.lit(r["s"])) > 3
        parts.append(records.where(cond).select(F.lit("zscore").alias("method"), key, x.alias(column)))
    if not parts:
        return records.sparkSession.createDataFrame([], f"method string, {key} bigint, {column} double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB, tables registered as views): the normality score of each record.
_IN_RANGE = " + ".join(
    f"(CASE WHEN NOT isnan({c}) AND {c} BETWEEN {NORMAL_RANGES[c][0]} AND {NORMAL_RANGES[c][1]} THEN 1 ELSE 0 END)"
    for c in NORMALITY_VITALS
)
NORMALITY_SCORE_SQL = f"""
SELECT record_id, CAST({_IN_RANGE} AS INTEGER) AS in_range, ({_IN_RANGE}) / 7.0 AS normality FROM vital_records
"""
