"""CSV input of exported records and CSV output of feature tables.

Files are written so that every value reads back as it was: quotes are
doubled, backslashes are plain characters, blanks stay, an empty text differs
from a null, and times carry microseconds and their zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUOTING = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What no field holds: with it as the mark of a null, a quoted empty text stays a text.
NO_TEXT = "\0"


def read_csv(spark: SparkSession, path: str, schema: str | None = None, temperature_unit: str = "celsius",
             line_breaks: bool = False) -> DataFrame:
    """Records from CSV files with a header.

    With ``schema`` the columns are read as declared (no inference pass);
    without it types are inferred.  A missing path raises.  Temperatures in
    Fahrenheit are converted to Celsius when ``temperature_unit`` says so;
    the unit is never guessed from the values.  Texts may hold line breaks
    only with ``line_breaks``, which reads each file in one task.
    """
    reader = spark.read.options(**QUOTING, nullValue=NO_TEXT, multiLine=line_breaks)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    if temperature_unit == "fahrenheit" and "temperature" in df.columns:
        df = df.withColumn("temperature", (F.col("temperature") - 32) * 5 / 9)
    elif temperature_unit != "celsius":
        raise ValueError(f"unknown temperature unit: {temperature_unit}")
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header row."""
    df.write.mode("overwrite").options(**QUOTING, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)
