"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the export tables as Parquet: ``loads_raw.parquet``
(the typed export), ``load_export_text.parquet`` (an untyped batch) and
``state_codes.parquet`` (the state lookup).  Jobs over the star schema build
and publish it once per session and input (see ``published_star``) and then
read the published tables, the way a team builds its marts once and queries
them many times.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.config import DEFAULT_CONFIG, PipelineConfig
from lanewise.operators import audits, bi, checks, forecast, intermediate, marts, planning, pricing, profiling, questions
from lanewise.plans.adhoc import star_sql
from lanewise.plans.export import export_latest_month
from lanewise.plans.merge import merge_batch, merge_text_batch, read_load_table
from lanewise.plans.refresh import LOAD_VALUES, refresh_star, refresh_star_with_text
from lanewise.plans.star import Star, build_star
from lanewise.plans.study import write_study
from lanewise.session import checkpointed, modified_at, new_run_dir
from lanewise.sources.export import parse_text_export, read_export, write_raw
from lanewise.sources.sinks import write_and_read, write_table
from lanewise.sources.states import read_state_codes
from lanewise.streaming import loads as streaming

RAW = "loads_raw.parquet"
TEXT = "load_export_text.parquet"
STATES = "state_codes.parquet"

log = logging.getLogger(__name__)
_lock = threading.Lock()
_stars: dict[tuple, tuple[Star, list]] = {}


def write_listing(spark: SparkSession, name: str, rows: DataFrame, path: str | None = None) -> None:
    """Writes the lines behind an audit's counts to a table at ``path``, or to a new
    folder in the shared work folder, and logs where they are."""
    path = path or f"{new_run_dir(spark, 'listing')}/{name}"
    write_table(rows, path)
    log.info("%s written to %s", name, path)


def raw_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{RAW}"


def raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, raw_path(data_dir))


def published_star(spark: SparkSession, data_dir: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> tuple[Star, list]:
    """The star built, tested and published from ``data_dir``, once per
    session, input and configuration; a replaced export is built afresh."""
    key = (spark.sparkContext.applicationId, raw_path(data_dir), modified_at(spark, raw_path(data_dir)), cfg)
    with _lock:
        if key not in _stars:
            _stars[key] = build_star(spark, raw_path(data_dir), f"{data_dir.rstrip('/')}/{STATES}", cfg=cfg)
        return _stars[key]


def star_of(spark: SparkSession, data_dir: str) -> Star:
    return published_star(spark, data_dir)[0]


# Star build and layers ------------------------------------------------------------


def star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds, tests and publishes the star; returns the published fact."""
    return star_of(spark, data_dir).fact.select(*LOAD_VALUES)


def star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the star of the typed export, brings it up to date with the untyped
    batch, and returns what that changed, load by load."""
    home, folder = new_run_dir(spark, "refresh"), data_dir.rstrip("/")
    states = read_state_codes(spark, f"{folder}/{STATES}")
    refresh_star(spark, home, raw_export(spark, data_dir), states, "typed-export")
    return refresh_star_with_text(spark, home, spark.read.parquet(f"{folder}/{TEXT}"), states, "text-export")


def staged_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging layer: one cleaned, flagged row per load id."""
    return star_of(spark, data_dir).staged.select(
        "load_id",
        "dup_id_copies",
        "pickup_city",
        "pickup_state",
        "delivery_city",
        "delivery_state",
        "lane_format_invalid_flag",
        "date_order_flag_count",
        "price_analysis_exclude_flag",
        "pnl_mismatch_flag",
    )


def unique_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intermediate layer: imputed mileage and fact exclusion reasons."""
    return star_of(spark, data_dir).loads.select(
        "load_id",
        "mileage_raw",
        "mileage_final",
        "mileage_imputed_flag",
        "mileage_unresolved_flag",
        "fact_exclusion_reasons",
        "exclude_from_fact_flag",
    )


def price_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir).bounds


def approx_price_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.approx_outlier_bounds(star_of(spark, data_dir).loads)


def lane_median_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    return intermediate.lane_median_mileage(star_of(spark, data_dir).staged)


def approx_lane_median_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    return intermediate.approx_lane_median_mileage(star_of(spark, data_dir).staged)


def dim_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir).dim_shipper


def dim_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir).dim_carrier


def dim_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir).dim_equipment


def dim_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir).dim_lane


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir).dim_date


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 48 data tests with severity, failures and status."""
    rows = published_star(spark, data_dir)[1]
    schema = "position int, check_name string, severity string, failures bigint, status string"
    return spark.createDataFrame(
        [(r.position, r.check_name, r.severity, r.failures, r.status) for r in rows], schema
    )


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the typed export into a raw table by position and returns it."""
    out = f"{new_run_dir(spark, 'raw')}/raw_loads"
    write_raw(raw_export(spark, data_dir), out)
    return read_export(spark, out)


def lenient_export_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_text_export(spark.read.parquet(f"{data_dir.rstrip('/')}/{TEXT}"))


def text_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the typed export and then the text batch into a load table;
    merging a batch again would change nothing (see the tests)."""
    table = f"{new_run_dir(spark, 'merge')}/loads"
    text = spark.read.parquet(f"{data_dir.rstrip('/')}/{TEXT}")
    merge_batch(spark, table, raw_export(spark, data_dir), "typed-export")
    merge_text_batch(spark, table, text, "text-export")
    return read_load_table(spark, table).select(
        "load_id", "lane", "quote_date", "delivery_date", "book_price", "source_price", "pnl", "mileage",
        "load_was_cancelled", "copies",
    )


def latest_month_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the latest month's delivered loads to CSV and returns them."""
    path = f"{new_run_dir(spark, 'export')}/latest_month_csv"
    return export_latest_month(star_of(spark, data_dir), path)


# An example analyst question for the ad-hoc SQL entry: delivered loads and
# revenue per equipment type.  The same text runs in Spark SQL and DuckDB.
AD_HOC_STAR_QUERY_SQL = (
    "SELECT e.equipment_type, count(*) AS delivered_loads, sum(f.book_price) AS revenue "
    "FROM fact_load f LEFT JOIN dim_equipment e ON f.equipment_id = e.equipment_id "
    "WHERE f.is_delivered GROUP BY e.equipment_type ORDER BY revenue DESC NULLS LAST, e.equipment_type"
)


def ad_hoc_star_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers the example analyst question through the ad-hoc SQL entry,
    capped at 200 rows."""
    return star_sql(spark, star_of(spark, data_dir), AD_HOC_STAR_QUERY_SQL, DEFAULT_CONFIG.adhoc_row_limit)


# Streaming ----------------------------------------------------------------------------


def _run_stream(spark: SparkSession, data_dir: str, monthly: bool) -> str:
    run = new_run_dir(spark, "stream")
    # A file stream watches a folder or a glob; the one-character class makes
    # the glob match exactly the export file.
    src = f"{data_dir.rstrip('/')}/[l]{RAW[1:]}"
    streaming.run_to_completion(streaming.start_stream(spark, src, f"{run}/tables", f"{run}/checkpoint", monthly=monthly))
    return f"{run}/tables"


def stream_unique_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_stream(spark, data_dir, monthly=False)
    return streaming.read_current_ids(spark, out).select(
        "load_id", "lane", "quote_date", "delivery_date", "book_price", "source_price", "pnl", "mileage",
        "load_was_cancelled", "copies",
    )


def stream_monthly_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.read_monthly(spark, _run_stream(spark, data_dir, monthly=True))


# Audits -------------------------------------------------------------------------------


def row_problems_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.row_problems(raw_export(spark, data_dir))


def row_problems_chosen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row problems without the columns that are often empty in a sound export."""
    return audits.row_problems(raw_export(spark, data_dir), exclude=audits.OFTEN_EMPTY_COLUMNS)


def export_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing shares of the quality rules per quote month, against earlier months."""
    return audits.quality_trend(star_of(spark, data_dir).staged)


def row_problems_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.row_problems(star_of(spark, data_dir).fact)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return questions.monthly_volume(s.fact, s.dim_date, "delivery_date")


def lane_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return audits.lane_price_stats(s.fact, s.dim_lane, "include")


def lane_price_stats_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return audits.lane_price_stats(s.fact, s.dim_lane, "exclude")


def lane_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return audits.lane_quality_summary(s.loads, s.dim_lane)


def lane_date_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return audits.lane_date_mistakes(s.fact, s.dim_lane)


def lane_mileage_values(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return audits.lane_mileage_values(s.fact, s.dim_lane, DEFAULT_CONFIG.mileage_spread_threshold)


def raw_lane_mileage_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lanes with inconsistent mileage; also written as a CSV report."""
    from lanewise.sources.sinks import write_csv

    out = audits.raw_lane_mileage_spread(raw_export(spark, data_dir), DEFAULT_CONFIG.mileage_spread_threshold)
    # One row per inconsistent lane: computed once (the raw deduplication is
    # the expensive part), checkpointed, then written and returned.
    out = checkpointed(out).orderBy(F.col("spread").desc(), F.col("lane").asc_nulls_last())
    report = out.withColumn("value_counts", F.to_json("value_counts"))
    write_csv(report, f"{new_run_dir(spark, 'mileage')}/raw_lane_mileage_spread_csv")
    return out


def exclusions_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.exclusions_by_reason(star_of(spark, data_dir).loads)


def price_outlier_list(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return audits.price_outlier_list(s.fact, s.dim_lane, s.bounds)


# Questions ----------------------------------------------------------------------------


def data_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.data_period(star_of(spark, data_dir).fact)


def loads_last_full_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.loads_last_full_month(star_of(spark, data_dir).fact)


def top_shippers_by_book_price(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return questions.top_shippers_by_book_price(s.fact, s.dim_shipper, 1)


def avg_price_by_pickup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return questions.avg_price_by_pickup_state(s.fact, s.dim_lane)


def top_lanes_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return questions.top_lanes_by_volume(s.fact, s.dim_lane, 5)


def top_carriers_into_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier with most delivered loads into the delivery state of the
    busiest lane (the state is read from the one-row top-lane answer)."""
    s = star_of(spark, data_dir)
    top = questions.top_lanes_by_volume(s.fact, s.dim_lane, 1).select("delivery_state").collect()
    state = top[0].delivery_state if top else ""
    return questions.top_carriers_into_state(s.fact, s.dim_lane, s.dim_carrier, state or "", 1)


def avg_price_by_lane_type(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return questions.avg_price_by_lane_type(s.fact, s.dim_lane)


def top_priced_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return questions.top_priced_lanes(s.fact, s.dim_lane, DEFAULT_CONFIG.min_lane_loads, 1)


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.cancellation_rate(star_of(spark, data_dir).fact)


def lowest_pnl_shippers(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return questions.lowest_pnl_shippers(s.fact, s.dim_shipper, 5)


def governed_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return questions.governed_averages(s.fact, s.dim_lane, "pickup_state")


def next_load_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each truck could have taken on where it delivered."""
    s = star_of(spark, data_dir)
    return planning.next_load_options(s.fact, s.dim_lane, s.dim_equipment)


def lane_volume_forecast(spark: SparkSession, data_dir: str, first_month: str = "2025-01", months: int = 2) -> DataFrame:
    """Loads that each lane is expected to deliver in the coming months, and did."""
    s = star_of(spark, data_dir)
    return forecast.lane_volume_forecast(s.fact, s.dim_lane, first_month, months)


def load_price_estimates(
    spark: SparkSession, data_dir: str, split: str = "2025-01-01 00:00:00", model_path: str | None = None
) -> DataFrame:
    """Learns prices from the loads quoted before ``split``, saves the model at
    ``model_path`` (or in a new folder) and estimates the price of all later loads."""
    loads = pricing.quoted_loads(star_of(spark, data_dir).fact)
    before = F.col("quote_date") < F.lit(split).cast("timestamp_ntz")
    path = model_path or f"{new_run_dir(spark, 'prices')}/model"
    model = write_and_read(pricing.learn_prices(loads.where(before)), path)
    log.info("price model written to %s", path)
    return pricing.price_estimates(loads.where(~before), model)


def rate_per_mile_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return extremes_rate(raw_export(spark, data_dir), 8)


def pnl_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return extremes_pnl(raw_export(spark, data_dir), 5)


def extremes_rate(raw: DataFrame, n: int) -> DataFrame:
    """The n raw lines with the highest and the n with the lowest book price
    per mile among active, priced lines with positive mileage."""
    r = profiling.rate_rows(raw).select("load_id", "lane", "book_price", "mileage", "rate_per_mile")
    hi = questions.ranked(r, [F.col("rate_per_mile").desc(), F.col("load_id").asc_nulls_last()], n)
    lo = questions.ranked(r, [F.col("rate_per_mile").asc(), F.col("load_id").asc_nulls_last()], n)
    cols = ["side", "rank", "load_id", "lane", "book_price", "mileage", "rate_per_mile"]
    return hi.withColumn("side", F.lit("highest")).select(*cols).unionByName(
        lo.withColumn("side", F.lit("lowest")).select(*cols)
    )


def extremes_pnl(raw: DataFrame, n: int) -> DataFrame:
    """The n raw lines with the lowest and the n with the highest pnl."""
    r = raw.where(F.col("pnl").isNotNull()).select("load_id", "lane", "book_price", "source_price", "pnl", "mileage")
    loss = questions.ranked(r, [F.col("pnl").asc(), F.col("load_id").asc_nulls_last()], n)
    gain = questions.ranked(r, [F.col("pnl").desc(), F.col("load_id").asc_nulls_last()], n)
    cols = ["side", "rank", "load_id", "lane", "book_price", "source_price", "pnl", "mileage"]
    return loss.withColumn("side", F.lit("loss")).select(*cols).unionByName(
        gain.withColumn("side", F.lit("gain")).select(*cols)
    )


# Expected-result SQL (DuckDB) of the two extremes reports.
RATE_PER_MILE_EXTREMES_SQL = """
WITH r AS (
  SELECT load_id, lane, book_price, mileage, CAST(book_price AS DOUBLE) / CAST(mileage AS DOUBLE) AS rate_per_mile
  FROM loads_raw WHERE load_was_cancelled = false AND mileage > 0 AND book_price > 0
), k AS (
  SELECT *, row_number() OVER (ORDER BY rate_per_mile DESC, load_id ASC NULLS LAST) AS hi,
    row_number() OVER (ORDER BY rate_per_mile ASC, load_id ASC NULLS LAST) AS lo FROM r
)
SELECT 'highest' AS side, CAST(hi AS INTEGER) AS rank, load_id, lane, book_price, mileage, rate_per_mile FROM k WHERE hi <= 8
UNION ALL
SELECT 'lowest', CAST(lo AS INTEGER), load_id, lane, book_price, mileage, rate_per_mile FROM k WHERE lo <= 8
"""

PNL_EXTREMES_SQL = """
WITH r AS (SELECT load_id, lane, book_price, source_price, pnl, mileage FROM loads_raw WHERE pnl IS NOT NULL),
k AS (
  SELECT *, row_number() OVER (ORDER BY pnl ASC, load_id ASC NULLS LAST) AS lo,
    row_number() OVER (ORDER BY pnl DESC, load_id ASC NULLS LAST) AS hi FROM r
)
SELECT 'loss' AS side, CAST(lo AS INTEGER) AS rank, load_id, lane, book_price, source_price, pnl, mileage FROM k WHERE lo <= 5
UNION ALL
SELECT 'gain', CAST(hi AS INTEGER), load_id, lane, book_price, source_price, pnl, mileage FROM k WHERE hi <= 5
"""


def top_shipper_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return questions.top_shipper_monthly_trend(s.fact, s.dim_shipper)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.period_growth(star_of(spark, data_dir).fact, 1)


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.period_growth(star_of(spark, data_dir).fact, 12)


def partial_month_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.partial_month_compare(star_of(spark, data_dir).fact)


def lane_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return questions.lane_scorecard(s.loads, s.dim_lane, DEFAULT_CONFIG.mileage_spread_threshold)


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return questions.carrier_scorecard(s.loads, s.dim_carrier)


def carrier_on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly measured versus reported on-time rates per carrier."""
    s = star_of(spark, data_dir)
    return questions.carrier_on_time_trend(s.loads, s.dim_carrier)


def lane_rate_per_mile_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median book price per mile per lane among governed loads."""
    s = star_of(spark, data_dir)
    return questions.lane_rate_per_mile_trend(s.fact, s.dim_lane)


# Raw profiles ----------------------------------------------------------------------------


def raw_quality_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole raw quality study; returns each section's number of findings
    and the table that holds them."""
    return write_study(raw_export(spark, data_dir), new_run_dir(spark, "study"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_profile(raw_export(spark, data_dir))


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_columns(raw_export(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.constant_columns(raw_export(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_summary(raw_export(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_rows(raw_export(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_profile(raw_export(spark, data_dir))


def empty_like_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.empty_like_profile(raw_export(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(raw_export(spark, data_dir))


def lane_pattern_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.lane_pattern_violations(raw_export(spark, data_dir))


def carrier_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.attribute_conflicts(raw_export(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(raw_export(spark, data_dir))


def negative_values(spark: SparkSession, data_dir: str, listing: str | None = None) -> DataFrame:
    """Negative counts per numeric column; the lines with any negative value
    are written as a table at ``listing``."""
    raw = raw_export(spark, data_dir)
    write_listing(spark, "negative_value_lines", profiling.negative_value_rows(raw), listing)
    return profiling.negative_values(raw)


def pnl_tolerance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.pnl_tolerance_check(raw_export(spark, data_dir))


def cancellation_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cancellation_price_audit(raw_export(spark, data_dir))


def date_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.date_anomaly_summary(raw_export(spark, data_dir))


def date_anomaly_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.date_anomaly_combinations(raw_export(spark, data_dir))


def cross_period_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cross_period_loads(raw_export(spark, data_dir))


def on_time_audit(spark: SparkSession, data_dir: str, listing: str | None = None) -> DataFrame:
    """Recomputed versus reported on-time status; mismatching lines are
    written as a table at ``listing``."""
    raw = raw_export(spark, data_dir)
    write_listing(spark, "on_time_mismatches", profiling.on_time_mismatch_rows(raw, by_date=False), listing)
    return profiling.on_time_audit(raw, by_date=False)


def on_time_audit_by_date(spark: SparkSession, data_dir: str, listing: str | None = None) -> DataFrame:
    """The on-time audit on calendar dates; mismatching lines are written as
    a table at ``listing``."""
    raw = raw_export(spark, data_dir)
    write_listing(spark, "on_time_mismatches_by_date", profiling.on_time_mismatch_rows(raw, by_date=True), listing)
    return profiling.on_time_audit(raw, by_date=True)


def exact_appointment_matches(spark: SparkSession, data_dir: str, listing: str | None = None) -> DataFrame:
    """Pickups exactly at the appointment by reported flag; the matching
    lines are written as a table at ``listing``."""
    raw = raw_export(spark, data_dir)
    write_listing(spark, "exact_appointment_lines", profiling.exact_appointment_rows(raw), listing)
    return profiling.exact_appointment_matches(raw)


def on_time_tolerance_sweep(spark: SparkSession, data_dir: str, listing: str | None = None) -> DataFrame:
    """Pickups within each window of the appointment; the lines mismatching
    in the widest window are written as a table at ``listing``."""
    raw = raw_export(spark, data_dir)
    widest = max(DEFAULT_CONFIG.on_time_windows)
    write_listing(spark, f"tolerance_mismatches_{widest}h", profiling.tolerance_mismatch_rows(raw, widest), listing)
    return profiling.on_time_tolerance_sweep(raw, DEFAULT_CONFIG.on_time_windows)


def overall_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.overall_flag_conflicts(raw_export(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.iqr_outliers(raw_export(spark, data_dir), k=DEFAULT_CONFIG.iqr_multiplier)


def rate_per_mile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.rate_per_mile_outliers(raw_export(spark, data_dir), DEFAULT_CONFIG.iqr_multiplier)


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distribution_shape(raw_export(spark, data_dir))


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.normality_test(raw_export(spark, data_dir))


def histogram_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram_density(raw_export(spark, data_dir))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.qq_points(raw_export(spark, data_dir))


def zero_mileage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.zero_mileage_rows(raw_export(spark, data_dir))


def lane_mileage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.lane_mileage_inventory(raw_export(spark, data_dir))


# Checks -----------------------------------------------------------------------------------


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_duplicates_identical(raw_export(spark, data_dir))


def raw_pickup_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_raw_pickup_after_delivery(raw_export(spark, data_dir))


def raw_lane_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_raw_lane_format(raw_export(spark, data_dir))


def fact_zero_mileage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_zero_mileage(star_of(spark, data_dir).fact)


def lane_mileage_spread_check(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return checks.check_mileage_spread(s.fact, s.dim_lane, DEFAULT_CONFIG.mileage_spread_threshold)


def outlier_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_outlier_rate(star_of(spark, data_dir).fact, DEFAULT_CONFIG.outlier_rate_warn_max)


def outlier_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_outlier_bounds(star_of(spark, data_dir).bounds)


def pnl_match_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_pnl_matches(star_of(spark, data_dir).fact)


def star_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key integrity of the published star, one row per check."""
    s = star_of(spark, data_dir)
    return checks.quality_report(checks.star_key_checks(s)).select("check_name", "severity", "failures", "status")


def outlier_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_outlier_flags(star_of(spark, data_dir).fact)


def fact_order_and_lane_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return checks.fact_order_and_lane_violations(s.fact, s.dim_lane)


# Report measures ---------------------------------------------------------------------------


def bi_measures_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_measures(star_of(spark, data_dir).fact)


def bi_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_ranking(star_of(spark, data_dir), "equipment_type", "total_book_price")


def bi_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_state_totals(star_of(spark, data_dir))


def bi_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_monthly_series(star_of(spark, data_dir).fact)


def bi_reference_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_reference_lines(bi.bi_monthly_series(star_of(spark, data_dir).fact))


def bi_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_pivot(star_of(spark, data_dir))


def bi_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average book price by delivery state, equipment and year, with all subtotals."""
    return bi.bi_matrix(star_of(spark, data_dir), ["delivery_state", "equipment_type"], "year", "avg_book_price")


def bi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_subtotals(star_of(spark, data_dir))


def bi_date_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_date_hierarchy(star_of(spark, data_dir).fact, "delivery_date")


def bi_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six measures for the busiest shipper (most fact rows, ties by
    name) in the first quarter of 2024."""
    s = star_of(spark, data_dir)
    counts = s.fact.groupBy("shipper_id").agg(F.count(F.lit(1)).alias("n")).join(s.dim_shipper, "shipper_id")
    top = questions.ranked(counts, [F.col("n").desc(), F.col("shipper_name").asc_nulls_last()], 1).collect()
    shipper = top[0].shipper_name if top else None
    return bi.bi_slice(s, {"shipper_name": [shipper], "year": [2024], "month": [1, 2, 3]})
