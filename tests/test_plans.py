"""Plan shape, ad-hoc SQL and invariants of the published star."""

import csv
import glob

import pytest
from pyspark.errors import ParseException

from conftest import data_root
from lanewise.operators import bi, marts, questions
from lanewise.plans import jobs
from lanewise.plans.adhoc import star_sql
from lanewise.plans.export import EXPORT_COLUMNS, export_latest_month


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark):
    return jobs.star_of(spark, f"{data_root()}/sf0.001")


def test_no_python_udfs_in_plans(spark, star):
    for name in ("lane_price_stats", "governed_averages", "bi_subtotals", "normality_test", "value_counts"):
        text = plan_text(getattr(jobs, name)(spark, f"{data_root()}/sf0.001"))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_filters_and_columns_reach_the_scan(spark, star):
    df = questions.top_lanes_by_volume(star.fact, star.dim_lane, 5)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(is_delivered,true)" in text  # only a pushed filter is written like this
    assert "ReadSchema: struct<lane_id:string,is_delivered:boolean>" in text


def test_ad_hoc_sql_is_capped_and_read_only(spark, star):
    out = star_sql(spark, star, "SELECT * FROM fact_load", limit=7)
    assert out.count() == 7
    for changing in ("/* c */ DROP VIEW fact_load", "FROM fact_load INSERT OVERWRITE DIRECTORY '/tmp/x' SELECT *"):
        with pytest.raises(ParseException):
            star_sql(spark, star, changing)


def test_marts_read_stored_keys_and_flags(spark, star):
    text = plan_text(marts.fact_load(star.loads, star.bounds))
    assert "md5" not in text
    assert "EqualTo(exclude_from_fact_flag,false)" in text or "Not(EqualTo(exclude_from_fact_flag,true))" in text


def test_latest_month_csv_has_header_and_order(spark, star, scratch):
    rows = export_latest_month(star, f"{scratch}/csv").collect()
    lines = []
    for part in sorted(glob.glob(f"{scratch}/csv/part-*")):
        with open(part, newline="", encoding="utf-8") as file:
            header, *own = csv.reader(file)
        assert header == EXPORT_COLUMNS
        lines += own
    assert [line[0] for line in lines] == [r.load_id for r in rows]


def test_subtotals_reconcile_with_measures(spark, star):
    sub = {(r.level, r.pickup_state, r.year): r.total_book_price for r in bi.bi_subtotals(star).collect()}
    grand = sub[("grand_total", None, None)]
    assert grand == sum(v for (lvl, _, _), v in sub.items() if lvl == "cell" and v is not None)
    assert grand == sum(v for (lvl, _, _), v in sub.items() if lvl == "row_total" and v is not None)
    dated = star.fact.where("delivery_date IS NOT NULL")
    assert grand == bi.bi_measures(dated).collect()[0].total_book_price


def test_results_do_not_depend_on_partitioning(spark, star):
    a = sorted(tuple(r) for r in questions.lane_scorecard(star.loads, star.dim_lane).collect())
    b = sorted(tuple(r) for r in questions.lane_scorecard(star.loads.repartition(7), star.dim_lane.repartition(3)).collect())
    assert a == b


def test_study_runs_every_section(spark):
    rows = jobs.raw_quality_study(spark, f"{data_root()}/sf0.001").collect()
    assert len(rows) == 32


def test_first_line_per_id_is_reduced_before_the_shuffle(spark):
    from lanewise.operators.staging import stg_loads
    from rows import line, raw_df

    raw = raw_df(spark, [line(load_id="1"), line(load_id="1"), line(load_id="2")])
    staged = stg_loads(raw)
    staged.collect()
    text = staged._jdf.queryExecution().executedPlan().toString()
    # A group limit runs on the map side (below the exchange) as well as after it.
    assert text.count("WindowGroupLimit") >= 2
