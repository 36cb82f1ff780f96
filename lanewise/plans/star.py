"""Building, testing and publishing the star schema.

raw export -> staging and intermediate (written) -> outlier bounds (written)
-> fact and five dimensions -> 48 data tests -> publish.

The staged loads are written once to the shared work folder, with their surrogate keys and
exclusion reasons.  Beside them stand the loads that took their lane's mileage; both
together are the intermediate layer.  Every mart reads the written keys and flags.  Nothing is held in executor memory between jobs;
writing cuts the lineage (the deduplication shuffle is never recomputed,
also not after an executor loss) and lets every mart and audit prune
columns and push filters into a Parquet scan.  The marts are published only when every error-severity
test passes.  Each published build has its own folder, and a log of builds tells
readers which one is current: they change from one build to the next with all
tables at once, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lanewise.config import DEFAULT_CONFIG, PipelineConfig
from lanewise.operators import checks as chk
from lanewise.operators import marts
from lanewise.operators.intermediate import base_loads, imputed_mileage, lane_median_mileage, reported_mileage
from lanewise.operators.staging import stg_loads
from lanewise.session import exists, new_run_dir
from lanewise.sources.export import read_export
from lanewise.sources.sinks import write_and_read
from lanewise.sources.states import read_state_codes

MART_TABLES = ["fact_load", "dim_shipper", "dim_carrier", "dim_equipment", "dim_lane", "dim_date", "price_outlier_bounds"]
BUILD_LOG = "builds"
BUILD_LOG_SCHEMA = "build string, published_at timestamp, batches array<string>"


@dataclass(frozen=True)
class Star:
    """The layers and marts of one build."""

    staged: DataFrame
    loads: DataFrame
    bounds: DataFrame
    fact: DataFrame
    dim_shipper: DataFrame
    dim_carrier: DataFrame
    dim_equipment: DataFrame
    dim_lane: DataFrame
    dim_date: DataFrame
    states: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_load": self.fact,
            "dim_shipper": self.dim_shipper,
            "dim_carrier": self.dim_carrier,
            "dim_equipment": self.dim_equipment,
            "dim_lane": self.dim_lane,
            "dim_date": self.dim_date,
            "price_outlier_bounds": self.bounds,
        }

    def register_views(self, prefix: str = "") -> None:
        """Exposes the marts and the two layers as temporary views."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(f"{prefix}{name}")
        self.staged.createOrReplaceTempView(f"{prefix}stg_loads")
        self.loads.createOrReplaceTempView(f"{prefix}int_loads")


def marts_from_loads(
    loads: DataFrame, states: DataFrame, staged: DataFrame, cfg: PipelineConfig, bounds: DataFrame | None = None
) -> Star:
    if bounds is None:
        bounds = marts.outlier_bounds(loads, cfg)
    return Star(
        staged=staged,
        loads=loads,
        bounds=bounds,
        fact=marts.fact_load(loads, bounds),
        dim_shipper=marts.dim_shipper(loads),
        dim_carrier=marts.dim_carrier(loads),
        dim_equipment=marts.dim_equipment(loads),
        dim_lane=marts.dim_lane(loads, states),
        dim_date=marts.dim_date(loads),
        states=states,
    )


def build_layers(
    spark: SparkSession, raw: DataFrame, states: DataFrame, work_dir: str, cfg: PipelineConfig = DEFAULT_CONFIG
) -> Star:
    """Writes the staging and intermediate layers under ``work_dir`` and
    returns the star with lazily defined marts over the written layer."""
    return layers_of(stg_loads(raw), states, work_dir, cfg)


def layers_of(staging: DataFrame, states: DataFrame, work_dir: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> Star:
    staged_columns = staging.columns
    base = write_and_read(base_loads(staging), f"{work_dir}/int_loads")
    staged = base.select(*staged_columns)
    imputed = write_and_read(imputed_mileage(base, lane_median_mileage(staged)), f"{work_dir}/int_loads_imputed")
    loads = reported_mileage(base).unionByName(imputed)
    # The one-row bounds table is written too: the fact and every check that
    # reads it then scan one tiny file instead of re-running the percentiles.
    bounds = write_and_read(marts.outlier_bounds(loads, cfg).coalesce(1), f"{work_dir}/price_outlier_bounds")
    return marts_from_loads(loads, states, staged, cfg, bounds)


def run_checks(star: Star, raw: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    checks, tables = chk.star_checks(star, raw, cfg)
    return chk.quality_report(checks, tables)


def write_marts(spark: SparkSession, star: Star, folder: str) -> Star:
    """Writes every mart under ``folder`` (independent writes, run side by
    side) and returns the star reading them back."""
    tables = star.tables()
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        written = dict(
            zip(tables, pool.map(lambda item: write_and_read(item[1], f"{folder}/{item[0]}"), tables.items()))
        )

    def read(table: str) -> DataFrame:
        return written[table]

    return replace(
        star,
        fact=read("fact_load"),
        dim_shipper=read("dim_shipper"),
        dim_carrier=read("dim_carrier"),
        dim_equipment=read("dim_equipment"),
        dim_lane=read("dim_lane"),
        dim_date=read("dim_date"),
        bounds=read("price_outlier_bounds"),
    )


def publish(
    spark: SparkSession,
    star: Star,
    out_dir: str | None,
    raw: DataFrame,
    cfg: PipelineConfig = DEFAULT_CONFIG,
    candidate_dir: str | None = None,
    raw_report: Future | None = None,
):
    """Tests the marts and publishes them when no error-severity test fails.

    The marts are first written to a candidate folder in the shared work
    area, so the 48 tests scan small written tables instead of recomputing
    the marts.  With ``out_dir`` None the candidate folder is the published
    location; otherwise the tables are then written to a new folder in
    ``out_dir``, which ``published_tables`` reads from then on.  When a test fails, ``QualityGateError`` is
    raised and nothing is published.  Returns the published star and the
    test report rows (one per test)."""
    candidate = write_marts(spark, star, candidate_dir or f"{new_run_dir(spark, 'marts')}")
    checks, tables = chk.star_checks(candidate, raw, cfg, include_raw=raw_report is None)
    earlier = raw_report.result() if raw_report is not None else None
    report_rows = chk.evaluate_report(checks, tables, earlier=earlier)
    failed = [r.check_name for r in report_rows if r.severity == chk.ERROR and r.failures > 0]
    if failed:
        raise chk.QualityGateError(f"error-severity checks failed, nothing published: {failed}")
    if out_dir is None:
        return candidate, report_rows
    return release(spark, candidate, out_dir), report_rows


def release(spark: SparkSession, star: Star, out_dir: str) -> Star:
    """Writes tested marts to a new folder in ``out_dir`` and makes it the current build."""
    build = uuid.uuid4().hex
    published = write_marts(spark, star, f"{out_dir}/{build}")
    make_current(spark, out_dir, build)
    return published


def make_current(spark: SparkSession, out_dir: str, build: str, batches: Sequence[str] = ()) -> None:
    """Enters the build whose tested marts are in ``out_dir``/``build`` in the log of builds.
    ``batches`` names the batches of lines that it holds."""
    held = F.lit(list(batches)).cast("array<string>").alias("batches")
    entry = spark.range(1).select(F.lit(build).alias("build"), F.current_timestamp().alias("published_at"), held)
    entry.coalesce(1).write.mode("append").parquet(f"{out_dir}/{BUILD_LOG}")


def current_build(spark: SparkSession, out_dir: str) -> Row | None:
    """The log's entry of the build last published to ``out_dir``."""
    if not exists(spark, f"{out_dir}/{BUILD_LOG}"):
        return None
    builds = spark.read.schema(BUILD_LOG_SCHEMA).parquet(f"{out_dir}/{BUILD_LOG}")
    return builds.orderBy(F.col("published_at").desc(), "build").first()


def published_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables of the build last published to ``out_dir``, by name."""
    current = current_build(spark, out_dir).build
    return {table: spark.read.parquet(f"{out_dir}/{current}/{table}") for table in MART_TABLES}


def build_star(
    spark: SparkSession,
    raw_path: str,
    states_path: str,
    out_dir: str | None = None,
    cfg: PipelineConfig = DEFAULT_CONFIG,
):
    """The whole build: read, stage, enrich, test and publish.

    Layers and candidate marts go to a fresh folder in the shared work
    area; the tested marts are published to ``out_dir`` (or stay in the work
    folder when it is None).  Returns the published star and the test
    report rows.
    """
    raw = read_export(spark, raw_path)
    states = read_state_codes(spark, states_path)
    run_dir = new_run_dir(spark, "star")
    # The tests of the raw export need no star: they run in the background
    # while the layers are built, on cores the layer stages leave idle.
    with ThreadPoolExecutor(max_workers=1) as background:
        raw_report = background.submit(chk.evaluate_report, chk.raw_checks(raw, cfg), {"raw_loads": raw})
        star = build_layers(spark, raw, states, f"{run_dir}/layers", cfg)
        return publish(spark, star, out_dir, raw, cfg, candidate_dir=f"{run_dir}/marts", raw_report=raw_report)
