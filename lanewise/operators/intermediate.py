"""Intermediate layer: keys, imputed mileage and fact exclusion reasons.

Every staged load stays in this layer; loads that cannot enter the fact carry
their reasons, so the layer doubles as the audit table of exclusions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.flags import is_false
from lanewise.functions.keys import surrogate_key
from lanewise.functions.stats import median_cents_rounded, to_cents
LANE_PARTS = ["pickup_city", "pickup_state", "delivery_city", "delivery_state"]

# Exclusion reasons, in the order they are listed on a load.
EXCLUSION_RULES = [
    ("pickup_after_delivery", "pickup_after_delivery_flag"),
    ("lane_format_invalid", "lane_format_invalid_flag"),
]


def surrogate_keys(df: DataFrame) -> DataFrame:
    """Hash keys of shipper, carrier, equipment and the four lane parts."""
    return df.withColumns(
        {
            "shipper_id": surrogate_key(F.col("shipper_name")),
            "carrier_id": surrogate_key(F.col("carrier_name")),
            "equipment_id": surrogate_key(F.col("equipment_type")),
            "lane_id": surrogate_key(*[F.col(c) for c in LANE_PARTS]),
        }
    )


def _median_input(stg: DataFrame) -> DataFrame:
    return stg.where(is_false(F.col("load_was_cancelled")) & (F.col("mileage") > 0))


def lane_median_mileage(stg: DataFrame) -> DataFrame:
    """Per lane: the interpolated median of positive mileage over active
    loads (loads excluded from the fact count too), rounded half away from
    zero to 2 decimals, and the number of such loads."""
    return (
        _median_input(stg)
        .groupBy(*LANE_PARTS)
        .agg(
            median_cents_rounded(F.col("mileage")).alias("lane_median_mileage"),
            F.count(F.lit(1)).alias("lane_nonzero_mileage_count"),
        )
    )


def approx_lane_median_mileage(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-lane median mileage from a bounded-memory quantile sketch.

    The result is one of the lane's values whose rank is within about
    n / accuracy of the middle; the count is exact.  Memory per lane is
    bounded by the sketch size, however hot the lane.
    """
    return (
        _median_input(stg)
        .groupBy(*LANE_PARTS)
        .agg(
            (F.percentile_approx(to_cents(F.col("mileage")), 0.5, accuracy).cast("decimal(20,0)") / 100)
            .cast("decimal(18,2)")
            .alias("approx_median_mileage"),
            F.count(F.lit(1)).alias("lane_nonzero_mileage_count"),
        )
    )


def lacks_mileage() -> Column:
    """Zero mileage on an active load."""
    return F.coalesce(is_false(F.col("load_was_cancelled")) & (F.col("mileage") == 0), F.lit(False))


def _with_median(df: DataFrame, lacking: bool, median: Column) -> DataFrame:
    found = F.lit(lacking) & median.isNotNull()
    return df.withColumns(
        {
            "mileage_raw": F.col("mileage"),
            "mileage_final": F.when(found, median).otherwise(F.col("mileage")).cast("decimal(18,2)"),
            "mileage_imputed_flag": found,
            "mileage_unresolved_flag": F.lit(lacking) & median.isNull(),
        }
    )


def reported_mileage(df: DataFrame) -> DataFrame:
    """The loads that keep their mileage, with the columns of ``impute_mileage``."""
    return _with_median(df.where(~lacks_mileage()), False, F.lit(None).cast("decimal(18,2)"))


def imputed_mileage(df: DataFrame, medians: DataFrame) -> DataFrame:
    """The active loads of zero mileage, with the columns of ``impute_mileage``."""
    med = medians.select(
        surrogate_key(*[F.col(c) for c in LANE_PARTS]).alias("__lane_id"),
        F.col("lane_median_mileage").alias("__median"),
    )
    joined = df.where(lacks_mileage()).join(med, F.col("lane_id") == F.col("__lane_id"), "left")
    return _with_median(joined, True, F.col("__median")).drop("__lane_id", "__median")


def impute_mileage(df: DataFrame, medians: DataFrame) -> DataFrame:
    """Replaces zero mileage on active loads with the lane median.

    Sets ``mileage_imputed_flag`` when a median exists and
    ``mileage_unresolved_flag`` when it does not; keeps ``mileage_raw``.
    NULL mileage and cancelled loads are untouched.  The median table has one
    row per lane.  Only the loads that need a median are joined with it: the others,
    wide rows and nearly all, are never shuffled by lane.
    """
    return reported_mileage(df).unionByName(imputed_mileage(df, medians))


def exclusion_reasons(df: DataFrame, rules=EXCLUSION_RULES) -> DataFrame:
    """Ordered array of the reasons a load stays out of the fact."""
    reasons = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(name)) for name, flag in rules]))
    return df.withColumn("fact_exclusion_reasons", reasons).withColumn(
        "exclude_from_fact_flag", F.size("fact_exclusion_reasons") > 0
    )


def base_loads(stg: DataFrame) -> DataFrame:
    """The part of the intermediate layer that needs no lane statistics:
    staging plus surrogate keys and exclusion reasons."""
    return surrogate_keys(stg).transform(exclusion_reasons)


def int_loads(stg: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """The whole intermediate layer over the staging layer: keys, exclusion
    reasons and imputed mileage (lane medians computed from ``stg`` unless
    given)."""
    if medians is None:
        medians = lane_median_mileage(stg)
    return impute_mileage(base_loads(stg), medians)
