"""Access to the stored tables by name.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading goes
through ``spark.read.parquet`` so filters and column selections applied
later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "vital_msgs",
    "vital_records",
    "patient_baselines",
    "anomaly_logs",
    "patient_stats",
    "api_requests",
    "alert_log_lines",
    "advice_rules",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the Parquet dataset at ``path`` and return what is stored there."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))
