"""Rules of the staging, intermediate and mart layers on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lanewise.operators import audits
from lanewise.operators import questions
from lanewise.operators.intermediate import base_loads, impute_mileage, lane_median_mileage
from lanewise.operators.staging import stg_loads
from lanewise.plans.star import build_layers, publish
from rows import BASE, line, raw_df, states_df


def build(spark, scratch, lines):
    raw = raw_df(spark, lines)
    return raw, build_layers(spark, raw, states_df(spark), f"{scratch}/layers")


def by_id(df):
    return {r.load_id: r for r in df.collect()}


def test_trimmed_ids_merge_and_first_line_wins(spark, scratch):
    # ' 7' and '7' are one load; the first line by all columns (NULLs last) is kept.
    _, star = build(
        spark,
        scratch,
        [
            line(load_id="7", book_price=Decimal("900.00")),
            line(load_id=" 7", book_price=Decimal("100.00")),
            line(load_id=None),
            line(load_id="  "),
            line(load_id="8", carrier_name=None),
            line(load_id="8", carrier_name="Zed"),
        ],
    )
    staged = by_id(star.staged)
    assert set(staged) == {"7", "8"}
    assert staged["7"].dup_id_copies == 2
    # ' 7' sorts before '7' (space < digit), so its line is kept.
    assert staged["7"].book_price == Decimal("100.00")
    # NULLs sort last: the named carrier line is kept.
    assert staged["8"].carrier_name == "Zed"


@pytest.mark.parametrize(
    "lane,valid,parts",
    [
        (" Alder , tx -> Birch,CA ", True, ("Alder", "TX", "Birch", "CA")),
        ("A,TX -> B,CA -> C,OR", True, ("A", "TX", "B", "CA")),
        (None, False, None),
        ("A,TX - B,CA", False, None),
        ("A1,TX -> B,CA", False, None),
        ("A,TEX -> B,CA", False, None),
        (",TX -> B,CA", False, None),
        ("", False, None),
        ("A,TX\n -> B,CA", False, None),
        ("A,T\nX -> B,CA", False, None),
    ],
)
def test_lane_parsing_and_validity(spark, scratch, lane, valid, parts):
    _, star = build(spark, scratch, [line(load_id="1", lane=lane)])
    r = star.staged.collect()[0]
    assert r.lane_format_invalid_flag == (not valid)
    if parts:
        assert (r.pickup_city, r.pickup_state, r.delivery_city, r.delivery_state) == parts


def test_date_order_flags_are_strict_and_null_safe(spark, scratch):
    _, star = build(
        spark,
        scratch,
        [
            line(load_id="eq", pickup_date=BASE + dt.timedelta(hours=30), delivery_date=BASE + dt.timedelta(hours=30)),
            line(load_id="late", pickup_date=BASE + dt.timedelta(hours=60)),
            line(load_id="nul", delivery_date=None, quote_date=None),
        ],
    )
    s = by_id(star.staged)
    assert s["eq"].date_order_flag_count == 0
    assert s["late"].date_order_flag_count == 1 and s["late"].pickup_after_delivery_flag
    assert s["nul"].date_order_flag_count == 0
    loads = by_id(star.loads)
    assert loads["eq"].exclude_from_fact_flag is False
    assert loads["late"].fact_exclusion_reasons == ["pickup_after_delivery"]


def test_two_reasons_one_excluded_load(spark, scratch):
    _, star = build(spark, scratch, [line(load_id="x", lane="A1,TX -> B,CA", pickup_date=BASE + dt.timedelta(hours=99))])
    r = star.loads.collect()[0]
    assert r.fact_exclusion_reasons == ["pickup_after_delivery", "lane_format_invalid"]
    reasons = {x.reason: x.excluded_loads for x in audits.exclusions_by_reason(star.loads).collect()}
    assert reasons == {"pickup_after_delivery": 1, "lane_format_invalid": 1, "any reason (distinct loads)": 1}


def test_price_status_and_pnl_flags(spark, scratch):
    _, star = build(
        spark,
        scratch,
        [
            line(load_id="same", book_price=Decimal("500.00"), source_price=Decimal("500.00"), pnl=Decimal("0.00")),
            line(load_id="cnull", load_was_cancelled=None, book_price=Decimal("0.00")),
            line(load_id="cancel", load_was_cancelled=True, book_price=Decimal("0.00"), source_price=None,
                 pnl=Decimal("0.00")),
            line(load_id="cpriced", load_was_cancelled=True),
            line(load_id="bothnull", book_price=None, pnl=None),
            line(load_id="pnlnull", pnl=None),
            line(load_id="cent", pnl=Decimal("200.01")),
        ],
    )
    s = by_id(star.staged)
    assert s["same"].price_analysis_exclude_flag
    assert not s["cnull"].price_analysis_exclude_flag
    assert not s["cancel"].price_analysis_exclude_flag
    assert s["cpriced"].price_analysis_exclude_flag
    assert not s["bothnull"].pnl_mismatch_flag
    assert s["pnlnull"].pnl_mismatch_flag
    assert s["cent"].pnl_mismatch_flag


def test_zero_mileage_imputation(spark, scratch):
    lane2 = "Cedar,OR -> Dover,ON"
    _, star = build(
        spark,
        scratch,
        [
            line(load_id="a", mileage=Decimal("100.00")),
            line(load_id="b", mileage=Decimal("100.01")),
            line(load_id="z", mileage=Decimal("0.00")),
            line(load_id="zc", mileage=Decimal("0.00"), load_was_cancelled=True),
            line(load_id="zn", mileage=Decimal("0.00"), load_was_cancelled=None),
            line(load_id="only0", lane=lane2, mileage=Decimal("0.00")),
            line(load_id="nul", mileage=None),
        ],
    )
    loads = by_id(star.loads)
    # The median of 100.00 and 100.01 is 100.005, rounded half away from zero.
    assert loads["z"].mileage_final == Decimal("100.01") and loads["z"].mileage_imputed_flag
    assert loads["zc"].mileage_final == Decimal("0.00") and not loads["zc"].mileage_imputed_flag
    assert loads["zn"].mileage_final == Decimal("0.00") and not loads["zn"].mileage_unresolved_flag
    assert loads["only0"].mileage_final == Decimal("0.00") and loads["only0"].mileage_unresolved_flag
    assert loads["nul"].mileage_final is None and not loads["nul"].mileage_imputed_flag
    fact = by_id(star.fact)
    assert fact["only0"].book_price_per_mile is None
    assert fact["zn"].is_delivered is False


def test_dimensions(spark, scratch):
    _, star = build(
        spark,
        scratch,
        [
            line(load_id="1", shipper_name=" Acme ", carrier_name=None, equipment_type=" "),
            line(load_id="2", shipper_name="acme", carrier_name="", equipment_type="Reefer"),
            line(load_id="3", shipper_name="", lane="A1,TX -> B,CA", equipment_type="Flatbed"),
            line(load_id="4", lane="Alder,TX -> Birch,TX", delivery_date=None),
            line(load_id="5", lane="Alder,ZZ -> Birch,CA"),
        ],
    )
    shippers = {r.shipper_name for r in star.dim_shipper.collect()}
    assert shippers == {"Acme", "acme", "", "Shipper A"}
    carriers = {r.carrier_name for r in star.dim_carrier.collect()}
    assert carriers == {None, "", "Carrier A"}
    # Blank equipment has no dimension row; the excluded load's type is not listed.
    assert {r.equipment_type for r in star.dim_equipment.collect()} == {"Reefer", "Dry Van"}
    lanes = {r.lane: r for r in star.dim_lane.collect()}
    assert lanes["Alder,TX -> Birch,TX"].lane_type == "intrastate"
    assert lanes["Alder,ZZ -> Birch,CA"].pickup_state_name is None
    assert lanes["Alder,TX -> Birch,CA"].delivery_state_name == "California"
    days = star.dim_date.orderBy("date_day").collect()
    assert days[0].date_day == BASE.date() and days[-1].date_day == (BASE + dt.timedelta(hours=49)).date()
    assert all(r.day_of_week == (r.date_day.isoweekday() % 7) for r in days)


@pytest.mark.parametrize(
    "last,start",
    [(dt.datetime(2024, 2, 29, 10), dt.date(2024, 2, 1)), (dt.datetime(2025, 1, 15, 10), dt.date(2024, 12, 1))],
)
def test_last_full_month(spark, scratch, last, start):
    _, star = build(
        spark,
        scratch,
        [
            line(load_id="a", delivery_date=last, pickup_date=last - dt.timedelta(hours=5)),
            line(load_id="b", delivery_date=dt.datetime(2024, 1, 2), pickup_date=dt.datetime(2024, 1, 1)),
        ],
    )
    p = questions.data_period(star.fact).collect()[0]
    assert p.full_month_start == start


def test_trend_skips_empty_months_and_growth_fills_them(spark, scratch):
    lines = [
        line(load_id=f"j{i}", delivery_date=dt.datetime(2024, 1, 20), pickup_date=dt.datetime(2024, 1, 19))
        for i in range(40)
    ]
    lines.append(line(load_id="m", delivery_date=dt.datetime(2024, 3, 5), pickup_date=dt.datetime(2024, 3, 4)))
    _, star = build(spark, scratch, lines)
    trend = questions.top_shipper_monthly_trend(star.fact, star.dim_shipper).orderBy("year_month").collect()
    assert [(r.year_month, r.delivered_loads, r.change_from_previous) for r in trend] == [
        ("2024-01", 40, None),
        ("2024-03", 1, -39),
    ]
    growth = questions.period_growth(star.fact, 1).orderBy("year_month").collect()
    assert [(r.year_month, r.delivered_loads, r.previous_loads) for r in growth] == [
        ("2024-01", 40, None),
        ("2024-02", 0, 40),
        ("2024-03", 1, 0),
    ]
    assert growth[2].growth_pct is None


def test_publish_writes_marts_and_report(spark, scratch):
    raw, star = build(spark, scratch, [line(load_id="a"), line(load_id="b", lane="A1,TX -> B,CA")])
    published, report = publish(spark, star, f"{scratch}/marts", raw)
    assert len(report) == 48
    assert {r.status for r in report if r.severity == "error"} == {"pass"}
    assert published.fact.count() == 1
    # Fact plus excluded loads equals the staged loads.
    assert published.fact.count() + star.loads.where("exclude_from_fact_flag").count() == star.staged.count()


def test_only_loads_without_mileage_are_shuffled_by_lane(spark):
    raw = raw_df(spark, [line(load_id=str(n), mileage=Decimal("0.00") if n % 10 == 0 else Decimal(n)) for n in range(1, 41)])
    loads = base_loads(stg_loads(raw)).repartition(4, "load_id").localCheckpoint()
    medians = lane_median_mileage(loads)
    part = F.spark_partition_id()
    before = {r.load_id: r.part for r in loads.select("load_id", part.alias("part")).collect()}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = impute_mileage(loads, medians).select("*", part.alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(found) == 40
    assert all(r.part == before[r.load_id] for r in found if int(r.load_id) % 10)
    assert {r.mileage_final for r in found if int(r.load_id) % 10 == 0} == {Decimal("20.00")}
