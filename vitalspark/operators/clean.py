"""Cleaning, scaling and splitting of the exported clinical records.

Every fit is one aggregation pass whose few statistics are brought to the
driver and applied back as literals, so the transform is a plain
projection that also works on streams.  NaN is treated as missing
throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vitalspark.functions.stats import exact_percentiles, one_row
from vitalspark.functions.vitals import MEASURED, MODEL_VITALS, clean_double
from vitalspark.operators.sequence import ranked

RECORD_COLUMNS = (
    "record_id",
    "patient_id",
    "recorded_at",
    "age",
    "heart_rate",
    "blood_pressure_sys",
    "blood_pressure_dia",
    "temperature",
    "oxygen_saturation",
    "glucose_level",
    "cholesterol",
    "label",
)


def _lit(value) -> Column:
    return F.lit(value).cast("double")


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Mean of the non-null, non-NaN values of each column."""
    return one_row(df.agg(*[F.avg(clean_double(c)).alias(c) for c in columns]))


def fill_missing(records: DataFrame, columns: Sequence[str] = MEASURED, strategy: str = "mean") -> DataFrame:
    """Replace missing measurements by the column mean (or median).

    Measured columns come out as doubles; a column without any value stays
    NULL.  ``strategy='drop'`` removes incomplete rows instead; any other
    strategy leaves the table unchanged.
    """
    if strategy == "drop":
        return drop_incomplete(records)
    if strategy == "mean":
        fill = column_means(records, columns)
    elif strategy == "median":
        fill = one_row(records.agg(*[F.median(clean_double(c)).alias(c) for c in columns]))
    else:
        return records
    return records.select(
        *[F.coalesce(clean_double(c), _lit(fill[c])).alias(c) if c in fill else F.col(c) for c in records.columns]
    )


def drop_incomplete(records: DataFrame) -> DataFrame:
    """Keep rows where no column is NULL and no double column is NaN."""
    cond = F.lit(True)
    for f in records.schema.fields:
        c = F.col(f.name)
        cond = cond & c.isNotNull()
        if f.dataType.typeName() in ("double", "float"):
            cond = cond & ~F.isnan(c)
    return records.where(cond)


def dedupe(records: DataFrame) -> DataFrame:
    """Whole-row distinct; NULLs equal NULLs and NaN equals NaN.

    A hash aggregate on all columns: copies collapse in the map-side
    partial aggregation, so a row repeated many times never reaches one
    reducer in bulk.
    """
    return records.dropDuplicates()


class Scaling:
    """Fitted per-column centre and scale: ``(x - centre) / scale``."""

    def __init__(self, centre: dict[str, float | None], scale: dict[str, float | None]):
        self.centre = centre
        self.scale = scale

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        cols = [F.col(k) for k in keep]
        for c in self.centre:
            m, s = self.centre[c], self.scale[c]
            if m is None or s is None:
                cols.append(F.lit(None).cast("double").alias(c))
            else:
                cols.append(((clean_double(c) - _lit(m)) / _lit(s)).alias(c))
        return df.select(*cols)


def fit_standardize(df: DataFrame, columns: Sequence[str] = MEASURED) -> Scaling:
    """Mean and population std of the non-null values; a zero std becomes 1."""
    aggs = []
    for c in columns:
        x = clean_double(c)
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
    r = one_row(df.agg(*aggs))
    centre = {c: r[f"{c}__m"] for c in columns}
    scale = {c: (None if r[f"{c}__s"] is None else (r[f"{c}__s"] or 1.0)) for c in columns}
    return Scaling(centre, scale)


def standardize(records: DataFrame, columns: Sequence[str] = MEASURED, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Standardize to mean 0 and population std 1; NULL stays NULL."""
    return fit_standardize(records, columns).transform(records, keep)


def minmax_scale(records: DataFrame, columns: Sequence[str] = MEASURED, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """``(x - min) / (max - min)``, or 0 for a constant column; NULL stays NULL."""
    aggs = []
    for c in columns:
        x = clean_double(c)
        aggs += [F.min(x).alias(f"{c}__lo"), F.max(x).alias(f"{c}__hi")]
    r = one_row(records.agg(*aggs))
    cols = [F.col(k) for k in keep]
    for c in columns:
        lo, hi = r[f"{c}__lo"], r[f"{c}__hi"]
        x = clean_double(c)
        if lo is None:
            cols.append(F.lit(None).cast("double").alias(c))
        elif hi == lo:
            cols.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
        else:
            cols.append(((x - _lit(lo)) / _lit(hi - lo)).alias(c))
    return records.select(*cols)


def iqr_fences(df: DataFrame, columns: Sequence[str], threshold: float = 1.5) -> dict[str, tuple[float, float] | None]:
    """Inclusive fences ``q25 - t*IQR`` and ``q75 + t*IQR`` per column."""
    r = one_row(df.agg(*[exact_percentiles(clean_double(c), [0.25, 0.75]).alias(c) for c in columns]))
    out = {}
    for c in columns:
        q = r[c]
        if q is None or q[0] is None:
            out[c] = None
        else:
            iqr = q[1] - q[0]
            out[c] = (q[0] - threshold * iqr, q[1] + threshold * iqr)
    return out


def iqr_keep_flag(records: DataFrame, columns: Sequence[str] = MEASURED, threshold: float = 1.5) -> Column:
    """TRUE when every non-null value lies inside its column's fences."""
    fences = iqr_fences(records, columns, threshold)
    keep = F.lit(True)
    for c, f in fences.items():
        if f is None:
            continue
        x = clean_double(c)
        keep = keep & (x.isNull() | x.between(_lit(f[0]), _lit(f[1])))
    return keep


def iqr_outlier_filter(records: DataFrame, columns: Sequence[str] = MEASURED, threshold: float = 1.5) -> DataFrame:
    """``record_id, kept``: kept rows have every measurement inside the IQR fences."""
    return records.select("record_id", iqr_keep_flag(records, columns, threshold).alias("kept"))


def zscore_keep_flag(records: DataFrame, columns: Sequence[str] = MEASURED, threshold: float = 1.5) -> Column:
    aggs = []
    for c in columns:
        x = clean_double(c)
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
    r = one_row(records.agg(*aggs))
    keep = F.lit(True)
    for c in columns:
        m, s = r[f"{c}__m"], r[f"{c}__s"]
        if m is None or not s:
            continue
        x = clean_double(c)
        keep = keep & (x.isNull() | (F.abs((x - _lit(m)) / _lit(s)) < F.lit(threshold)))
    return keep


def zscore_outlier_filter(records: DataFrame, columns: Sequence[str] = MEASURED, threshold: float = 1.5) -> DataFrame:
    """``record_id, kept``: kept rows have ``|z| < threshold`` for every measurement.

    The population std is used; NULLs and constant columns never mark a row.
    """
    return records.select("record_id", zscore_keep_flag(records, columns, threshold).alias("kept"))


class ImputeScaleModel(Scaling):
    """Mean imputation followed by scaling with the std of the imputed data.

    ``transform`` is a projection: a missing value becomes exactly 0.
    The fitted ``centre`` (mean) and ``scale`` per feature are plain
    numbers, so the model can be saved and applied to a stream.
    """

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        cols = [F.col(k) for k in keep]
        for c in self.centre:
            m, s = self.centre[c], self.scale[c]
            if m is None:
                cols.append(F.lit(None).cast("double").alias(c))
            else:
                cols.append(((F.coalesce(clean_double(c), _lit(m)) - _lit(m)) / _lit(s)).alias(c))
        return df.select(*cols)

    def expressions(self) -> dict[str, Column]:
        """Scaled value of each feature as a column expression over the raw columns."""
        out = {}
        for c in self.centre:
            m, s = self.centre[c], self.scale[c]
            out[c] = (
                F.lit(None).cast("double") if m is None
                else (F.coalesce(clean_double(c), _lit(m)) - _lit(m)) / _lit(s)
            )
        return out

    def params(self) -> dict:
        return {"features": list(self.centre), "mean": self.centre, "scale": self.scale}


def fit_impute_scale(df: DataFrame, columns: Sequence[str] = MODEL_VITALS) -> ImputeScaleModel:
    """Fit the model-input normalizer in one pass.

    With k non-null values out of n rows, the mean-filled column has
    population variance ``var_pop(x) * k / n``, so no second pass over the
    filled data is needed.  A zero std becomes 1.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in columns:
        x = clean_double(c)
        aggs += [F.avg(x).alias(f"{c}__m"), F.var_pop(x).alias(f"{c}__v"), F.count(x).alias(f"{c}__k")]
    r = one_row(df.agg(*aggs))
    centre, scale = {}, {}
    for c in columns:
        centre[c] = r[f"{c}__m"]
        v, k, n = r[f"{c}__v"], r[f"{c}__k"], r["__n"]
        s = (v * k / n) ** 0.5 if v is not None and n else None
        scale[c] = s if s else 1.0
    return ImputeScaleModel(centre, scale)


def impute_and_scale(records: DataFrame, columns: Sequence[str] = MODEL_VITALS, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    return fit_impute_scale(records, columns).transform(records, keep)


def ordered_split(records: DataFrame, fractions: Sequence[float] = (0.6, 0.2),
                  names: Sequence[str] = ("train", "validation", "test")) -> DataFrame:
    """Positional split by ``recorded_at`` (NULLs last) then ``record_id``, unshuffled.

    Cuts are ``floor(f1 * n)``, ``floor((f1 + f2) * n)``, ...  Ranges of the
    order are numbered side by side, however many records an hour holds.
    """
    n = records.count()
    cuts, acc = [], 0.0
    for f in fractions:
        acc += f
        cuts.append(int(acc * n))
    ordered = ranked(records, [F.col("recorded_at").asc_nulls_last(), F.col("record_id")], "position")
    split = F.lit(names[len(cuts)])
    for cut, name in reversed(list(zip(cuts, names))):
        split = F.when(F.col("position") <= F.lit(cut), F.lit(name)).otherwise(split)
    return ordered.withColumn("split", split).withColumn("position", F.col("position") - 1)


# Reference SQL (DuckDB, tables registered as views): whole-row distinct records.
DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM vital_records"

COMPLETE_RECORDS_SQL = """
SELECT * FROM vital_records
WHERE record_id IS NOT NULL AND patient_id IS NOT NULL AND recorded_at IS NOT NULL AND age IS NOT NULL
  AND label IS NOT NULL
  AND heart_rate IS NOT NULL AND NOT isnan(heart_rate) AND blood_pressure_sys IS NOT NULL AND NOT isnan(blood_pressure_sys)
  AND blood_pressure_dia IS NOT NULL AND NOT isnan(blood_pressure_dia) AND temperature IS NOT NULL AND NOT isnan(temperature)
  AND oxygen_saturation IS NOT NULL AND NOT isnan(oxygen_saturation) AND glucose_level IS NOT NULL AND NOT isnan(glucose_level)
  AND cholesterol IS NOT NULL AND NOT isnan(cholesterol)
"""


def split_features_target(df: DataFrame, target: str, ids: tuple[str, ...] = ()) -> DataFrame:
    """``ids``, the ``features`` (every other numeric column, in table order) and the ``target``.

    Values stay as they are: nulls and NaN keep their places, and no row is
    dropped.  ``feature_names`` gives the order.
    """
    return df.select(*ids, F.array(*[F.col(c).cast("double") for c in feature_names(df, target, ids)]).alias("features"),
                     F.col(target).alias("target"))


def feature_names(df: DataFrame, target: str, ids: tuple[str, ...] = ()) -> list[str]:
    """Numeric columns of ``df`` in table order, without the target and the ids."""
    return [f.name for f in df.schema if isinstance(f.dataType, NumericType) and f.name not in (target, *ids)]
