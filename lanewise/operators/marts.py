"""Marts: price outlier bounds, the load fact and its five dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.config import DEFAULT_CONFIG, PipelineConfig
from lanewise.functions.flags import is_false, is_true
from lanewise.functions.stats import nonzero_cents, to_cents, variable_percentiles
from lanewise.schemas import MILESTONES, PRICE_METRICS

# Columns of the fact table, in order.
FACT_COLUMNS = [
    "load_id",
    "shipper_id",
    "carrier_id",
    "lane_id",
    "equipment_id",
    "quote_date",
    "book_date",
    "source_date",
    "pickup_date",
    "delivery_date",
    "book_price",
    "source_price",
    "pnl",
    "pnl_calculated",
    "mileage",
    "book_price_per_mile",
    "sourcing_channel",
    "load_booked_autonomously",
    "load_sourced_autonomously",
    "load_was_cancelled",
    "is_delivered",
    "zero_book_price_flag",
    "zero_source_price_flag",
    "zero_pnl_flag",
    "zero_mileage_flag",
    "mileage_imputed_flag",
    "mileage_unresolved_flag",
    "pnl_mismatch_flag",
    "cancelled_nonzero_price_flag",
    "zero_price_active_flag",
    "price_analysis_exclude_flag",
    "book_price_outlier_flag",
    "source_price_outlier_flag",
    "pnl_outlier_flag",
    "zero_entry_count",
]


def bounds_input(loads: DataFrame) -> DataFrame:
    """Loads that define the outlier bounds: in the fact and not price-excluded."""
    return loads.where(~F.col("exclude_from_fact_flag") & ~F.col("price_analysis_exclude_flag"))


def outlier_bounds(loads: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG, metrics=PRICE_METRICS) -> DataFrame:
    """One row: the two quantiles, and per metric the count and the exact
    interpolated lower and upper percentiles of its non-zero, non-NULL
    values.  With no value, n is 0 and both bounds are NULL."""
    lo, hi = cfg.outlier_lower_quantile, cfg.outlier_upper_quantile
    found = variable_percentiles(nonzero_cents(bounds_input(loads), metrics), [lo, hi])
    aggs = []
    for m in metrics:
        own = F.col("name") == m
        aggs.append(F.coalesce(F.max(F.when(own, F.col("n"))), F.lit(0)).alias(f"{m}_n"))
        aggs.append(F.max(F.when(own, F.col("quantiles"))).alias(f"__{m}_q"))
    row = found.agg(*aggs)
    cols = [F.lit(lo).alias("lower_quantile"), F.lit(hi).alias("upper_quantile")]
    for m in metrics:
        cols += [
            F.col(f"{m}_n"),
            (F.col(f"__{m}_q")[0] / 100.0).alias(f"{m}_lower"),
            (F.col(f"__{m}_q")[1] / 100.0).alias(f"{m}_upper"),
        ]
    return row.select(*cols)


def approx_outlier_bounds(
    loads: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG, metrics=PRICE_METRICS, accuracy: int = 10000
) -> DataFrame:
    """The same one-row table from bounded-memory quantile sketches.

    Each bound is a value that occurs in the data, with a rank error of about
    n / accuracy; the counts are exact.  Use it when the number of distinct
    prices is too large for exact percentiles.
    """
    lo, hi = cfg.outlier_lower_quantile, cfg.outlier_upper_quantile
    aggs = []
    for m in metrics:
        v = F.when(F.col(m) != 0, F.col(m))
        aggs.append(F.count(v).alias(f"{m}_n"))
        aggs.append(F.percentile_approx(to_cents(v), [lo, hi], accuracy).alias(f"__{m}_q"))
    row = bounds_input(loads).agg(*aggs)
    cols = [F.lit(lo).alias("lower_quantile"), F.lit(hi).alias("upper_quantile")]
    for m in metrics:
        cols += [
            F.col(f"{m}_n"),
            (F.col(f"__{m}_q")[0] / 100.0).alias(f"{m}_lower"),
            (F.col(f"__{m}_q")[1] / 100.0).alias(f"{m}_upper"),
        ]
    return row.select(*cols)


def outlier_flags(df: DataFrame, bounds: DataFrame, metrics=PRICE_METRICS) -> DataFrame:
    """Flags non-zero values strictly outside their metric's bounds.  Zero,
    NULL and NULL bounds never flag.  ``bounds`` is the one-row bounds table;
    it is joined by a broadcast cross join, so it never reaches the driver."""
    b = bounds.select(*[F.col(f"{m}_{s}").alias(f"__{m}_{s}") for m in metrics for s in ("lower", "upper")])
    joined = df.crossJoin(F.broadcast(b))
    flags = {}
    for m in metrics:
        v = F.col(m)
        outside = (v < F.col(f"__{m}_lower")) | (v > F.col(f"__{m}_upper"))
        flags[f"{m}_outlier_flag"] = is_true((v != 0) & outside)
    return joined.withColumns(flags).drop(*b.columns)


def load_measures(loads: DataFrame) -> DataFrame:
    """book_price_per_mile over the imputed mileage (NULL at zero or NULL
    mileage) and is_delivered (cancelled flag false)."""
    return loads.withColumns(
        {
            "mileage": F.col("mileage_final"),
            "book_price_per_mile": F.when(
                F.col("mileage_final") != 0,
                F.col("book_price").cast("double") / F.col("mileage_final").cast("double"),
            ),
            "is_delivered": is_false(F.col("load_was_cancelled")),
        }
    )


def fact_load(loads: DataFrame, bounds: DataFrame) -> DataFrame:
    """Non-excluded loads with their measures and outlier flags, 35 columns."""
    kept = loads.where(~F.col("exclude_from_fact_flag")).drop("mileage")
    return outlier_flags(load_measures(kept), bounds).select(*FACT_COLUMNS)


def dim_shipper(loads: DataFrame) -> DataFrame:
    """Distinct shipper key and name over all loads, excluded ones too."""
    return loads.select("shipper_id", "shipper_name").distinct()


def dim_carrier(loads: DataFrame) -> DataFrame:
    """Distinct carrier key and name over all loads; a NULL name gets a row."""
    return loads.select("carrier_id", "carrier_name").distinct()


def dim_equipment(loads: DataFrame) -> DataFrame:
    """Distinct non-NULL trailer types of loads in the fact."""
    return (
        loads.where(~F.col("exclude_from_fact_flag") & F.col("equipment_type").isNotNull())
        .select("equipment_id", "equipment_type")
        .distinct()
    )


def dim_lane(loads: DataFrame, states: DataFrame) -> DataFrame:
    """One row per parsed lane of fact loads, labelled by its smallest lane
    text, with both state names (NULL when unknown) and the lane type."""
    lanes = (
        loads.where(~F.col("exclude_from_fact_flag"))
        .groupBy("lane_id", "pickup_city", "pickup_state", "delivery_city", "delivery_state")
        .agg(F.min("lane").alias("lane"))
    )
    # The state lookup is a fixed, small reference table: safe to broadcast.
    pick = F.broadcast(states.select(F.col("state_code").alias("__ps"), F.col("state_name").alias("pickup_state_name")))
    drop = F.broadcast(
        states.select(F.col("state_code").alias("__ds"), F.col("state_name").alias("delivery_state_name"))
    )
    return (
        lanes.join(pick, F.col("pickup_state") == F.col("__ps"), "left")
        .join(drop, F.col("delivery_state") == F.col("__ds"), "left")
        .select(
            "lane_id",
            "lane",
            "pickup_city",
            "pickup_state",
            "pickup_state_name",
            "delivery_city",
            "delivery_state",
            "delivery_state_name",
            F.when(F.col("pickup_state") == F.col("delivery_state"), F.lit("intrastate"))
            .otherwise(F.lit("interstate"))
            .alias("lane_type"),
        )
    )


def dim_date(loads: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest milestone date of fact loads,
    with year, month, 'YYYY-MM' and weekday (0 = Sunday)."""
    days = [F.to_date(F.col(m)) for m in MILESTONES]
    span = loads.where(~F.col("exclude_from_fact_flag")).agg(
        F.min(F.least(*days)).alias("start"), F.max(F.greatest(*days)).alias("end")
    )
    d = F.col("date_day")
    return (
        span.where(F.col("start").isNotNull())
        .select(F.explode(F.sequence("start", "end", F.expr("interval 1 day"))).alias("date_day"))
        .select(
            d,
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.date_format(d, "yyyy-MM").alias("year_month"),
            (F.dayofweek(d) - 1).alias("day_of_week"),
        )
    )
