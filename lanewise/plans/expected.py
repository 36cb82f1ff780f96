"""Registry of the expected-result SQL statements that state query results.

Each statement is DuckDB SQL.  Those of ``expected_sql`` read the tables
loads_raw, load_export_text and state_codes; those of ``expected_star_sql`` read
the layers and marts of the published star.
"""

from __future__ import annotations

from lanewise.operators import audits, bi, checks, profiling, questions
from lanewise.plans import merge
from lanewise.sources import export


def expected_star_sql() -> dict[str, str]:
    """Query name -> statement over the published star."""
    from lanewise.plans import jobs

    return {
        "data_period": questions.DATA_PERIOD_SQL,
        "loads_last_full_month": questions.LOADS_LAST_FULL_MONTH_SQL,
        "top_shippers_by_book_price": questions.TOP_SHIPPERS_BY_BOOK_PRICE_SQL,
        "lowest_pnl_shippers": questions.LOWEST_PNL_SHIPPERS_SQL,
        "avg_price_by_pickup_state": questions.AVG_PRICE_BY_PICKUP_STATE_SQL,
        "top_lanes_by_volume": questions.TOP_LANES_BY_VOLUME_SQL,
        "top_carriers_into_state": questions.TOP_CARRIERS_INTO_STATE_SQL,
        "avg_price_by_lane_type": questions.AVG_PRICE_BY_LANE_TYPE_SQL,
        "top_priced_lanes": questions.TOP_PRICED_LANES_SQL,
        "cancellation_rate": questions.CANCELLATION_RATE_SQL,
        "monthly_volume": questions.MONTHLY_VOLUME_SQL,
        "top_shipper_monthly_trend": questions.TOP_SHIPPER_MONTHLY_TREND_SQL,
        "monthly_growth": questions.MONTHLY_GROWTH_SQL,
        "yearly_growth": questions.YEARLY_GROWTH_SQL,
        "partial_month_compare": questions.PARTIAL_MONTH_COMPARE_SQL,
        "governed_averages": questions.GOVERNED_AVERAGES_SQL,
        "lane_scorecard": questions.LANE_SCORECARD_SQL,
        "carrier_scorecard": questions.CARRIER_SCORECARD_SQL,
        "carrier_on_time_trend": questions.CARRIER_ON_TIME_TREND_SQL,
        "lane_rate_per_mile_trend": questions.LANE_RATE_PER_MILE_TREND_SQL,
        "latest_month_export": questions.LATEST_MONTH_EXPORT_SQL,
        "lane_price_stats": audits.LANE_PRICE_STATS_SQL,
        "lane_price_stats_without_outliers": audits.LANE_PRICE_STATS_WITHOUT_OUTLIERS_SQL,
        "exclusions_by_reason": audits.EXCLUSIONS_BY_REASON_SQL,
        "bi_measures_total": bi.BI_MEASURES_TOTAL_SQL,
        "bi_ranking": bi.BI_RANKING_SQL,
        "bi_state_totals": bi.BI_STATE_TOTALS_SQL,
        "bi_monthly_series": bi.BI_MONTHLY_SERIES_SQL,
        "bi_reference_lines": bi.BI_REFERENCE_LINES_SQL,
        "bi_pivot": bi.BI_PIVOT_SQL,
        "bi_subtotals": bi.BI_SUBTOTALS_SQL,
        "bi_date_hierarchy": bi.BI_DATE_HIERARCHY_SQL,
        "bi_slice": bi.BI_SLICE_SQL,
        "fact_zero_mileage_check": checks.FACT_ZERO_MILEAGE_CHECK_SQL,
        "pnl_match_check": checks.PNL_MATCH_CHECK_SQL,
        "outlier_flag_check": checks.OUTLIER_FLAG_CHECK_SQL,
        "fact_order_and_lane_checks": checks.FACT_ORDER_AND_LANE_CHECKS_SQL,
        "outlier_bounds_check": checks.OUTLIER_BOUNDS_CHECK_SQL,
        "star_key_checks": checks.STAR_KEY_CHECKS_SQL,
        "row_problems_fact": audits.ROW_PROBLEMS_FACT_SQL,
        "ad_hoc_star_query": jobs.AD_HOC_STAR_QUERY_SQL,
    }


def expected_sql() -> dict[str, str]:
    """Query name -> statement over the export tables."""
    from lanewise.plans import jobs

    return {
        "raw_lane_mileage_spread": audits.RAW_LANE_MILEAGE_SPREAD_SQL,
        "duplicate_id_conflicts": checks.DUPLICATE_ID_CONFLICTS_SQL,
        "raw_pickup_after_delivery": checks.RAW_PICKUP_AFTER_DELIVERY_SQL,
        "table_profile": profiling.TABLE_PROFILE_SQL,
        "duplicate_columns": profiling.DUPLICATE_COLUMNS_SQL,
        "constant_columns": profiling.CONSTANT_COLUMNS_SQL,
        "missing_profile": profiling.MISSING_PROFILE_SQL,
        "empty_like_profile": profiling.EMPTY_LIKE_PROFILE_SQL,
        "value_counts": profiling.VALUE_COUNTS_SQL,
        "lane_pattern_violations": profiling.LANE_PATTERN_VIOLATIONS_SQL,
        "carrier_attribute_conflicts": profiling.CARRIER_ATTRIBUTE_CONFLICTS_SQL,
        "numeric_summary": profiling.NUMERIC_SUMMARY_SQL,
        "negative_values": profiling.NEGATIVE_VALUES_SQL,
        "pnl_tolerance_check": profiling.PNL_TOLERANCE_CHECK_SQL,
        "cancellation_price_audit": profiling.CANCELLATION_PRICE_AUDIT_SQL,
        "date_anomaly_summary": profiling.DATE_ANOMALY_SUMMARY_SQL,
        "date_anomaly_combinations": profiling.DATE_ANOMALY_COMBINATIONS_SQL,
        "cross_period_loads": profiling.CROSS_PERIOD_LOADS_SQL,
        "on_time_audit": profiling.ON_TIME_AUDIT_SQL,
        "on_time_audit_by_date": profiling.ON_TIME_AUDIT_BY_DATE_SQL,
        "exact_appointment_matches": profiling.EXACT_APPOINTMENT_MATCHES_SQL,
        "on_time_tolerance_sweep": profiling.ON_TIME_TOLERANCE_SWEEP_SQL,
        "overall_flag_conflicts": profiling.OVERALL_FLAG_CONFLICTS_SQL,
        "iqr_outliers": profiling.IQR_OUTLIERS_SQL,
        "rate_per_mile_outliers": profiling.RATE_PER_MILE_OUTLIERS_SQL,
        "distribution_shape": profiling.DISTRIBUTION_SHAPE_SQL,
        "histogram_density": profiling.HISTOGRAM_DENSITY_SQL,
        "qq_points": profiling.QQ_POINTS_SQL,
        "normality_test": profiling.NORMALITY_TEST_SQL,
        "zero_mileage_rows": profiling.ZERO_MILEAGE_ROWS_SQL,
        "lane_mileage_inventory": profiling.LANE_MILEAGE_INVENTORY_SQL,
        "duplicate_summary": profiling.DUPLICATE_SUMMARY_SQL,
        "duplicate_rows": profiling.DUPLICATE_ROWS_SQL,
        "export_ingest": export.EXPORT_INGEST_SQL,
        "lenient_export_parse": export.LENIENT_EXPORT_PARSE_SQL,
        "text_batch_merge": merge.TEXT_BATCH_MERGE_SQL,
        "row_problems_raw": audits.ROW_PROBLEMS_RAW_SQL,
        "rate_per_mile_extremes": jobs.RATE_PER_MILE_EXTREMES_SQL,
        "pnl_extremes": jobs.PNL_EXTREMES_SQL,
    }
