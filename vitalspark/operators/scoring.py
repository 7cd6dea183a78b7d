"""Score arithmetic: grading, combining model scores, thresholds and model evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.stats import exact_quantiles, pearson
from vitalspark.functions.vitals import SEVERITIES, clean_double, grade, grade_code
from vitalspark.operators.sequence import running_total

SCORE_COLUMNS = ("anomaly_score", "autoencoder_score", "isolation_forest_score")


def classify_severity(logs: DataFrame, low: float = 0.33, medium: float = 0.67) -> DataFrame:
    """Grade each score: HIGH from ``medium``, MEDIUM from ``low``, else LOW, with codes 2/1/0."""
    level = grade("anomaly_score", low, medium)
    return logs.select(
        "id", "anomaly_score", level.alias("level"), grade_code(level).alias("code"),
        F.when(level.isNotNull(), level == F.col("severity")).alias("matches_stored"),
    )


def combine(a: Column, f: Column, method: str = "weighted_average", weight_a: float = 0.5, weight_f: float = 0.5) -> Column:
    """Ensemble of two unit scores; NULL when either is NULL.

    ``weighted_average`` (weights normalized), ``max``, ``min`` or
    ``voting`` (share of the two strictly above 0.5).
    """
    both = a.isNotNull() & f.isNotNull()
    if method == "weighted_average":
        total = weight_a + weight_f
        v = a * F.lit(weight_a / total) + f * F.lit(weight_f / total)
    elif method == "max":
        v = F.greatest(a, f)
    elif method == "min":
        v = F.least(a, f)
    elif method == "voting":
        v = ((a > 0.5).cast("int") + (f > 0.5).cast("int")) / F.lit(2.0)
    else:
        raise ValueError(f"unknown combination method: {method}")
    return F.when(both, v)


def combine_scores(logs: DataFrame, weight_a: float = 0.5, weight_f: float = 0.5) -> DataFrame:
    a, f = clean_double("autoencoder_score"), clean_double("isolation_forest_score")
    return logs.select(
        "id",
        combine(a, f, "weighted_average", weight_a, weight_f).alias("weighted_average"),
        combine(a, f, "max").alias("max_score"),
        combine(a, f, "min").alias("min_score"),
        combine(a, f, "voting").alias("voting"),
    )


def calibrate_threshold(logs: DataFrame, columns: Sequence[str] = SCORE_COLUMNS, percentile: float = 95.0) -> DataFrame:
    """Interpolated percentile of each score column (NULL and NaN skipped)."""
    found = exact_quantiles(logs, {c: (clean_double(c), [percentile / 100.0]) for c in columns})
    wide = logs.agg(*[
        F.struct(F.lit(c).alias("score_name"), F.count(clean_double(c)).alias("n"),
                 F.lit(found[c][0]).cast("double").alias("threshold")).alias(c)
        for c in columns
    ])
    return wide.select(F.inline(F.array(*[F.col(c) for c in columns])))


def risk_distribution(logs: DataFrame, low: float = 0.33, medium: float = 0.67) -> DataFrame:
    """Count and percent of graded scores at each level; all three levels always present."""
    level = grade("anomaly_score", low, medium)
    graded = logs.select(level.alias("level")).where(F.col("level").isNotNull())
    wide = graded.agg(F.count(F.lit(1)).alias("_t"), *[F.count_if(F.col("level") == s).alias(s) for s in SEVERITIES])
    return wide.select(F.inline(F.array(*[
        F.struct(
            F.lit(s).alias("level"),
            F.col(s).alias("count"),
            F.when(F.col("_t") > 0, F.lit(100.0) * F.col(s) / F.col("_t")).otherwise(F.lit(0.0)).alias("percent"),
            F.col("_t").alias("total"),
        ) for s in SEVERITIES
    ])))


def score_summary(logs: DataFrame, columns: Sequence[str] = SCORE_COLUMNS, line: float = 0.5) -> DataFrame:
    """Per score column: n, min, mean, max, population std, counts at or above ``line`` and the rate."""
    structs = []
    for c in columns:
        x = clean_double(c)
        n = F.count(x)
        hi = F.count_if(x >= line)
        structs.append(F.struct(
            F.lit(c).alias("score_name"), n.alias("n"), F.min(x).alias("min_score"), F.avg(x).alias("mean_score"),
            F.max(x).alias("max_score"), F.stddev_pop(x).alias("std_score"), hi.alias("anomaly_count"),
            (n - hi).alias("normal_count"), F.when(n > 0, hi / n).alias("anomaly_rate"),
        ).alias(c))
    return logs.agg(*structs).select(F.inline(F.array(*[F.col(c) for c in columns])))


def model_agreement(logs: DataFrame, a: str = "autoencoder_score", f: str = "isolation_forest_score",
                    line: float = 0.5) -> DataFrame:
    """Correlation of the two scores and the share of rows both flag alike, over complete rows."""
    x, y = clean_double(a), clean_double(f)
    both = logs.select(x.alias("a"), y.alias("f")).where(F.col("a").isNotNull() & F.col("f").isNotNull())
    n = F.count(F.lit(1))
    return both.agg(
        n.alias("n"),
        F.when(n >= 2, pearson(F.col("f"), F.col("a"))).alias("pearson_r"),
        F.when(n > 0, F.avg(((F.col("a") >= line) == (F.col("f") >= line)).cast("double"))).alias("agreement"),
    )


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Area under the ROC curve, ties counting one half; NULL when a class is empty.

    Rows are first collapsed to (score, positives, negatives), which
    partial aggregation makes cheap; the negatives ranked below each score
    come from running totals over that table in score order.
    """
    per = scored.where(F.col(label).isNotNull()).groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_q"),
    )
    tot = running_total(per, ["_s"], F.col("_q"), "_below").agg(
        F.sum("_p").cast("long").alias("n_pos"),
        F.sum("_q").cast("long").alias("n_neg"),
        F.sum(F.col("_p") * (F.col("_below") + F.col("_q") / F.lit(2.0))).alias("_u"),
    )
    return tot.select(
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
    )


def detection_quality(scored: DataFrame, models: Sequence[str], label: str = "label", line: float = 0.5) -> DataFrame:
    """How well each score column of ``models`` finds the rows labelled 1, one row per column.

    Scores from ``line`` on are flagged.  Precision, recall and the area under
    the ROC curve are null where they have nothing to divide by.
    """
    rows = []
    for name in models:
        flagged = F.col(name) >= line
        counts = scored.agg(F.count_if(flagged).alias("flagged"), F.count_if(flagged & (F.col(label) == 1)).alias("true_pos"))
        rows.append(roc_auc(scored, name, label).crossJoin(counts).select(  # one row each
            F.lit(name).alias("model"), "n_pos", "n_neg", "flagged", "true_pos",
            (F.col("true_pos") / F.nullif("flagged", F.lit(0))).alias("precision"),
            (F.col("true_pos") / F.nullif("n_pos", F.lit(0))).alias("recall"), "auc"))
    return reduce(DataFrame.unionByName, rows)


def contextual_severity(scored: DataFrame, score: str, variance: str | None = None, trend: str | None = None,
                        low: float = 0.33, medium: float = 0.67) -> DataFrame:
    """Raise scores by 10% where variance exceeds its 75th percentile and by 15% where
    ``|trend|`` does, clip to [0, 1] and grade again.

    Adds ``base_level``, ``adjusted_score``, ``adjusted_level`` and ``factor``.
    """
    wanted = {}
    if variance:
        wanted["variance"] = (clean_double(variance), [0.75])
    if trend:
        wanted["trend"] = (F.abs(clean_double(trend)), [0.75])
    factor, raised = F.lit(1.0), {"variance": 1.1, "trend": 1.15}
    for name, (line,) in exact_quantiles(scored, wanted).items() if wanted else ():
        if line is not None:
            factor = factor * F.when(wanted[name][0] > F.lit(line), F.lit(raised[name])).otherwise(F.lit(1.0))
    s = clean_double(score)
    adjusted = F.when(s.isNotNull(), F.least(F.greatest(s * factor, F.lit(0.0)), F.lit(1.0)))
    return scored.select(
        "*",
        grade(s, low, medium).alias("base_level"),
        factor.alias("factor"),
        adjusted.alias("adjusted_score"),
        grade(adjusted, low, medium).alias("adjusted_level"),
    )


# Reference SQL (DuckDB, tables registered as views) for the packaged score queries.
SEVERITY_GRADES_SQL = """
SELECT id, anomaly_score, level,
       CAST(CASE level WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 1 WHEN 'LOW' THEN 0 END AS INTEGER) AS code,
       CASE WHEN level IS NULL THEN NULL ELSE level = severity END AS matches_stored
FROM (SELECT *, CASE WHEN anomaly_score IS NULL OR isnan(anomaly_score) THEN NULL
                     WHEN anomaly_score >= 0.67 THEN 'HIGH' WHEN anomaly_score >= 0.33 THEN 'MEDIUM'
                     ELSE 'LOW' END AS level
      FROM anomaly_logs)
"""

COMBINED_SCORES_SQL = """
SELECT id,
       CASE WHEN a IS NOT NULL AND f IS NOT NULL THEN 0.5 * a + 0.5 * f END AS weighted_average,
       CASE WHEN a IS NOT NULL AND f IS NOT NULL THEN greatest(a, f) END AS max_score,
       CASE WHEN a IS NOT NULL AND f IS NOT NULL THEN least(a, f) END AS min_score,
       CASE WHEN a IS NOT NULL AND f IS NOT NULL THEN ((a > 0.5)::INT + (f > 0.5)::INT) / 2.0 END AS voting
FROM (SELECT id, CASE WHEN isnan(autoencoder_score) THEN NULL ELSE autoencoder_score END AS a,
             CASE WHEN isnan(isolation_forest_score) THEN NULL ELSE isolation_forest_score END AS f
      FROM anomaly_logs)
"""

SCORE_P95_SQL = """
SELECT score_name, count(v) AS n, quantile_cont(v, 0.95) AS threshold
FROM (SELECT 'anomaly_score' AS score_name, anomaly_score AS v FROM anomaly_logs
      UNION ALL SELECT 'autoencoder_score', autoencoder_score FROM anomaly_logs
      UNION ALL SELECT 'isolation_forest_score', isolation_forest_score FROM anomaly_logs)
WHERE v IS NOT NULL AND NOT isnan(v)
GROUP BY score_name
"""

RISK_LEVEL_SHARES_SQL = """
WITH g AS (SELECT CASE WHEN anomaly_score >= 0.67 THEN 'HIGH' WHEN anomaly_score >= 0.33 THEN 'MEDIUM'
                       ELSE 'LOW' END AS level
           FROM anomaly_logs WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)),
     t AS (SELECT count(*) AS total FROM g)
SELECT l.level, count(g.level) AS count,
       CASE WHEN t.total > 0 THEN 100.0 * count(g.level) / t.total ELSE 0.0 END AS percent, t.total
FROM (VALUES ('LOW'), ('MEDIUM'), ('HIGH')) l(level) CROSS JOIN t LEFT JOIN g ON g.level = l.level
GROUP BY l.level, t.total
"""

SCORE_COLUMN_SUMMARY_SQL = """
SELECT score_name, count(v) AS n, min(v) AS min_score, avg(v) AS mean_score, max(v) AS max_score,
       stddev_pop(v) AS std_score, count(*) FILTER (WHERE v >= 0.5) AS anomaly_count,
       count(v) - count(*) FILTER (WHERE v >= 0.5) AS normal_count,
       CASE WHEN count(v) > 0 THEN (count(*) FILTER (WHERE v >= 0.5)) / count(v) END AS anomaly_rate
FROM (SELECT 'anomaly_score' AS score_name, anomaly_score AS v FROM anomaly_logs
      UNION ALL SELECT 'autoencoder_score', autoencoder_score FROM anomaly_logs
      UNION ALL SELECT 'isolation_forest_score', isolation_forest_score FROM anomaly_logs)
WHERE v IS NOT NULL AND NOT isnan(v)
GROUP BY score_name
"""

MODEL_AGREEMENT_SQL = """
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(a) > 0 AND var_pop(f) > 0 THEN corr(f, a) END AS pearson_r,
       CASE WHEN count(*) > 0 THEN avg(CASE WHEN (a >= 0.5) = (f >= 0.5) THEN 1.0 ELSE 0.0 END) END AS agreement
FROM (SELECT autoencoder_score AS a, isolation_forest_score AS f FROM anomaly_logs
      WHERE autoencoder_score IS NOT NULL AND isolation_forest_score IS NOT NULL
        AND NOT isnan(autoencoder_score) AND NOT isnan(isolation_forest_score))
"""
