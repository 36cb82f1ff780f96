"""The exploratory quality study of the raw export, as one job.

Each section of the study is a lazy DataFrame; ``write_study`` writes them all as
tables and tells where each one is.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from lanewise.config import DEFAULT_CONFIG, PipelineConfig
from lanewise.operators import checks, profiling
from lanewise.operators.audits import raw_lane_mileage_spread
from lanewise.sources.sinks import write_and_read


def study_sections(raw: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Every section of the raw quality study, keyed by name, in order.  One scan computes
    the totals that eleven of them need; the others read the columns that they group by."""
    parts = {
        "table_profile": profiling.table_profile.parts(raw),
        "duplicate_columns": profiling.duplicate_columns.parts(raw),
        "constant_columns": profiling.constant_columns.parts(raw),
        "missing_profile": profiling.missing_profile.parts(raw),
        "empty_like_profile": profiling.empty_like_profile.parts(raw),
        "negative_values": profiling.negative_values.parts(raw),
        "date_anomaly_summary": profiling.date_anomaly_summary.parts(raw),
        "cross_period_loads": profiling.cross_period_loads.parts(raw),
        "on_time_audit": profiling.on_time_audit.parts(raw),
        "on_time_audit_by_date": profiling.on_time_audit.parts(raw, by_date=True),
        "on_time_tolerance_sweep": profiling.on_time_tolerance_sweep.parts(raw, cfg.on_time_windows),
    }
    totals = profiling.together(raw, parts)
    return {
        "table_profile": totals["table_profile"],
        "duplicate_columns": totals["duplicate_columns"],
        "constant_columns": totals["constant_columns"],
        "duplicate_summary": profiling.duplicate_summary(raw),
        "duplicate_rows": profiling.duplicate_rows(raw),
        "missing_profile": totals["missing_profile"],
        "empty_like_profile": totals["empty_like_profile"],
        "value_counts": profiling.value_counts(raw),
        "lane_pattern_violations": profiling.lane_pattern_violations(raw),
        "carrier_attribute_conflicts": profiling.attribute_conflicts(raw),
        "numeric_summary": profiling.numeric_summary(raw),
        "negative_values": totals["negative_values"],
        "pnl_tolerance_check": profiling.pnl_tolerance_check(raw),
        "cancellation_price_audit": profiling.cancellation_price_audit(raw),
        "date_anomaly_summary": totals["date_anomaly_summary"],
        "date_anomaly_combinations": profiling.date_anomaly_combinations(raw),
        "cross_period_loads": totals["cross_period_loads"],
        "raw_pickup_after_delivery": checks.check_raw_pickup_after_delivery(raw),
        "on_time_audit": totals["on_time_audit"],
        "on_time_audit_by_date": totals["on_time_audit_by_date"],
        "exact_appointment_matches": profiling.exact_appointment_matches(raw),
        "on_time_tolerance_sweep": totals["on_time_tolerance_sweep"],
        "overall_flag_conflicts": profiling.overall_flag_conflicts(raw),
        "iqr_outliers": profiling.iqr_outliers(raw, k=cfg.iqr_multiplier),
        "rate_per_mile_outliers": profiling.rate_per_mile_outliers(raw, cfg.iqr_multiplier),
        "distribution_shape": profiling.distribution_shape(raw),
        "normality_test": profiling.normality_test(raw),
        "histogram_density": profiling.histogram_density(raw),
        "qq_points": profiling.qq_points(raw),
        "zero_mileage_rows": profiling.zero_mileage_rows(raw),
        "lane_mileage_inventory": profiling.lane_mileage_inventory(raw),
        "raw_lane_mileage_spread": raw_lane_mileage_spread(raw, cfg.mileage_spread_threshold),
    }


def write_study(raw: DataFrame, folder: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Writes the findings of every section as a Parquet table under ``folder``.

    Returns one row per section: its place in the study, its name, how many
    findings it has and the path of their table."""

    def written(section: tuple[int, tuple[str, DataFrame]]) -> tuple[int, str, int, str]:
        position, (name, findings) = section
        path = f"{folder}/{name}"
        return position, name, write_and_read(findings, path).count(), path

    # The sections don't depend on each other; some run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(written, enumerate(study_sections(raw, cfg).items())))
    return raw.sparkSession.createDataFrame(rows, "position int, section string, rows long, location string")
