"""Reports with chosen fields, quality over time, and outputs that users look up.

Expected values are worked out by hand from made-up lines."""

import datetime as dt
from decimal import Decimal

import pytest

from lanewise.operators import audits
from lanewise.operators.bi import bi_matrix
from lanewise.plans import jobs
from lanewise.plans.star import build_layers
from lanewise.plans.study import write_study
from rows import line, raw_df, states_df

YEAR = dt.timedelta(days=366)


def moved(days: dt.timedelta) -> dict:
    """All dates of a line, later by so much."""
    base = dict(zip(("quote_date", "book_date", "source_date", "pickup_date", "delivery_date"), (0, 1, 2, 24, 48)))
    return {name: dt.datetime(2024, 1, 10, 8) + days + dt.timedelta(hours=h) for name, h in base.items()}


def priced(load_id: str, price: int, **over) -> tuple:
    return line(load_id=load_id, book_price=Decimal(price), source_price=Decimal(price), pnl=Decimal(0), **over)


@pytest.fixture()
def star(spark, scratch):
    lines = [
        priced("1", 100),
        priced("2", 200),
        priced("3", 600, **moved(YEAR)),
        priced("4", 50, equipment_type=None),
        priced("5", 10, lane="Alder,TX -> Cedar,OR", delivery_date=None),
    ]
    return build_layers(spark, raw_df(spark, lines), states_df(spark), f"{scratch}/layers")


def cells(df) -> dict:
    return {tuple(r)[:5]: r.value for r in df.collect()}


def test_matrix_subtotals_are_means_over_loads(star):
    found = cells(bi_matrix(star, ["delivery_state", "equipment_type"], "year"))
    assert found == {
        (2, 1, "CA", "Dry Van", "2024"): 150.0,
        (2, 1, "CA", "Dry Van", "2025"): 600.0,
        (2, 1, "CA", None, "2024"): 50.0,
        (2, 0, "CA", "Dry Van", None): 300.0,
        (2, 0, "CA", None, None): 50.0,
        (1, 1, "CA", None, "2024"): pytest.approx(350 / 3),
        (1, 1, "CA", None, "2025"): 600.0,
        (1, 0, "CA", None, None): 237.5,
        (0, 1, None, None, "2024"): pytest.approx(350 / 3),
        (0, 1, None, None, "2025"): 600.0,
        (0, 0, None, None, None): 237.5,
    }


def test_matrix_takes_other_fields_or_none(star):
    assert cells(bi_matrix(star, [], measure="delivered_loads")) == {(0, 0, None, None, None): 4.0}
    by_month = cells(bi_matrix(star, ["month"], "carrier_name", "total_book_price"))
    assert by_month[1, 1, "1", None, "Carrier A"] == 950.0
    with pytest.raises(ValueError):
        bi_matrix(star, ["year"], measure="mileage")


def test_row_problems_leave_out_chosen_columns(spark):
    raw = raw_df(spark, [line(load_id="1", mileage=None, carrier_name=" "), line(load_id="2")])
    assert audits.row_problems(raw).count() == 2
    found = audits.row_problems(raw, exclude=["carrier_dropped_us_count", "mileage", "no such column"]).collect()
    assert [tuple(r) for r in found] == [("1", ["carrier_name:blank"], 1)]
    assert audits.row_problems(raw, exclude=raw.columns).count() == 0


def test_quality_trend_compares_with_all_earlier_months(spark, scratch):
    month = dt.timedelta(days=31)
    zero = {"mileage": Decimal(0)}
    lines = [
        line(load_id="1", **zero),
        line(load_id="2"),
        line(load_id="3", **moved(month)),
        line(load_id="4", **moved(month)),
        line(load_id="5", **moved(2 * month), **zero),
        line(load_id="6", quote_date=None),
    ]
    star = build_layers(spark, raw_df(spark, lines), states_df(spark), f"{scratch}/layers")
    trend = audits.quality_trend(star.staged)
    assert trend.count() == 4 * 7
    found = {r.year_month: tuple(r)[2:] for r in trend.where("rule = 'zero_mileage'").collect()}
    assert found == {
        "2024-01": (2, 1, 50.0, None),
        "2024-02": (2, 0, 0.0, 50.0),
        "2024-03": (1, 1, 100.0, 25.0),
        None: (1, 0, 0.0, None),
    }


def test_study_keeps_its_findings(spark, scratch):
    raw = raw_df(spark, [line(load_id="1"), line(load_id="1"), line(load_id="2", pnl=Decimal(-5))])
    sections = {r.section: r for r in write_study(raw, f"{scratch}/study").collect()}
    assert len(sections) == 32
    counts = {r.column_name: r for r in spark.read.parquet(sections["negative_values"].location).collect()}
    assert "pnl" in counts


def test_audited_lines_are_written_where_the_caller_says(spark, scratch):
    early = dt.datetime(2024, 1, 11, 9)  # the appointment time of every line
    raw = raw_df(spark, [line(load_id="1", pnl=Decimal(-5)), line(load_id="2", pickup_date=early), line(load_id="3", carrier_on_time_to_pickup=False)])
    raw.write.parquet(f"{scratch}/loads_raw.parquet")
    expected = {
        jobs.negative_values: ["1"],
        jobs.exact_appointment_matches: ["2"],
        jobs.on_time_audit: ["3"],
        jobs.on_time_audit_by_date: ["3"],
        jobs.on_time_tolerance_sweep: ["3"],
    }
    for job, ids in expected.items():
        job(spark, scratch, f"{scratch}/{job.__name__}")
        assert sorted(r.load_id for r in spark.read.parquet(f"{scratch}/{job.__name__}").collect()) == ids, job
