"""Ad-hoc analyst SQL over the published star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def star_sql(spark: SparkSession, star, sql: str, limit: int = 200) -> DataFrame:
    """Runs one Spark SQL query over the marts (registered as temporary views
    fact_load, dim_shipper, dim_carrier, dim_equipment, dim_lane, dim_date,
    price_outlier_bounds, stg_loads and int_loads) and caps the answer at
    ``limit`` rows inside the plan.

    The text runs as a subquery, so a statement that changes anything is a
    syntax error."""
    star.register_views()
    return spark.sql(f"SELECT * FROM (\n{sql}\n) LIMIT {int(limit)}")
