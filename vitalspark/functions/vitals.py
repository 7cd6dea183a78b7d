"""Names, clinical constants and small column expressions for vital signs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measured columns of the exported records, in report order.
MEASURED = (
    "heart_rate",
    "blood_pressure_sys",
    "blood_pressure_dia",
    "temperature",
    "oxygen_saturation",
    "glucose_level",
    "cholesterol",
    "age",
)

# The five vitals the models consume, in model-input order.
MODEL_VITALS = ("heart_rate", "oxygen_saturation", "temperature", "blood_pressure_sys", "blood_pressure_dia")

# Inclusive clinical normal ranges used for profiling (low, high).
NORMAL_RANGES = {
    "heart_rate": (60.0, 100.0),
    "oxygen_saturation": (95.0, 100.0),
    "temperature": (36.5, 37.5),
    "blood_pressure_sys": (90.0, 140.0),
    "blood_pressure_dia": (60.0, 90.0),
    "glucose_level": (70.0, 100.0),
    "cholesterol": (0.0, 200.0),
    "age": (0.0, 120.0),
}

# Narrower inclusive normal ranges of readings, for daily reports.
STRICT_RANGES = {
    "HR": (60.0, 100.0),
    "SpO2": (95.0, 100.0),
    "Temperature": (36.5, 37.5),
    "SysBP": (90.0, 120.0),
    "DiaBP": (60.0, 80.0),
}

# The seven vitals scored by the normality score, in scoring order.
NORMALITY_VITALS = (
    "heart_rate",
    "oxygen_saturation",
    "temperature",
    "blood_pressure_sys",
    "blood_pressure_dia",
    "glucose_level",
    "cholesterol",
)

# Landed reading columns, the message keys they come from and baseline prefixes,
# all in the fixed vital order HR, SpO2, Temperature, SysBP, DiaBP.
READING_VITALS = ("hr", "spo2", "temperature", "sys_bp", "dia_bp")
MESSAGE_KEYS = ("HR", "SpO2", "Temperature", "SysBP", "DiaBP")
BASELINE_PREFIXES = ("hr", "spo2", "temperature", "sysbp", "diabp")

# Population defaults (mean, std) used when a patient has no stored baseline.
DEFAULT_BASELINE = {
    "hr": (75.0, 10.0),
    "spo2": (97.0, 2.0),
    "temperature": (37.0, 0.5),
    "sysbp": (110.0, 10.0),
    "diabp": (70.0, 7.0),
}

BASELINE_STATS = tuple(f"{p}_{s}" for p in BASELINE_PREFIXES for s in ("mean", "std"))

# Severity levels with their scoring codes (0..2) and alert ranks (1..3).
SEVERITIES = ("LOW", "MEDIUM", "HIGH")
SEVERITY_CODE = {"LOW": 0, "MEDIUM": 1, "HIGH": 2}
SEVERITY_RANK = {"LOW": 1, "MEDIUM": 2, "HIGH": 3}


def clean_double(c: str | Column) -> Column:
    """Cast to double and turn NaN into NULL, so NaN never passes a comparison."""
    col = F.col(c) if isinstance(c, str) else c
    col = col.cast("double")
    return F.nanvl(col, F.lit(None).cast("double"))


def severity_rank(c: str | Column) -> Column:
    """Alert rank of a severity label: LOW 1, MEDIUM 2, HIGH 3, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col == "LOW", F.lit(1))
        .when(col == "MEDIUM", F.lit(2))
        .when(col == "HIGH", F.lit(3))
    )


def grade(score: str | Column, low: float = 0.33, medium: float = 0.67) -> Column:
    """Severity label of a score in [0, 1]: HIGH from ``medium``, MEDIUM from ``low``.

    A NULL or NaN score gives NULL, never a level.
    """
    if not 0 < low < medium < 1:
        raise ValueError("thresholds must satisfy 0 < low < medium < 1")
    s = clean_double(score)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s >= medium, F.lit("HIGH"))
        .when(s >= low, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def grade_code(level: str | Column) -> Column:
    col = F.col(level) if isinstance(level, str) else level
    return F.when(col == "HIGH", 2).when(col == "MEDIUM", 1).when(col == "LOW", 0).cast("int")


def round_half_even(c: Column, digits: int) -> Column:
    """Round with ties to even, as Python's ``round`` does."""
    return F.bround(c, digits)
