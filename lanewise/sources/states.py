"""The state and province lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_state_codes(spark: SparkSession, path: str) -> DataFrame:
    """Reads the lookup of state codes (two upper-case letters), names and
    countries.  It has a fixed size (tens of rows), so joins broadcast it."""
    df = spark.read.parquet(path)
    return df.select(
        F.col("state_code").cast("string"), F.col("state_name").cast("string"), F.col("country").cast("string")
    )
