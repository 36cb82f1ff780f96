"""Next-load options and price estimates, on made-up loads."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lanewise.operators.planning import next_load_options
from lanewise.operators.pricing import learn_prices, price_estimates

START = dt.datetime(2024, 3, 9, 12)
LANES = "lane_id string, pickup_city string, pickup_state string, delivery_city string, delivery_state string"
LOADS = (
    "load_id string, lane_id string, equipment_id string, pickup_date timestamp_ntz, delivery_date timestamp_ntz, "
    "book_price decimal(18,2), is_delivered boolean"
)
PRICED = (
    "load_id string, lane_id string, shipper_id string, quote_date timestamp_ntz, book_price decimal(18,2), "
    "mileage decimal(18,2), mileage_imputed_flag boolean, price_analysis_exclude_flag boolean"
)


def hours(n: float | None) -> dt.datetime | None:
    return None if n is None else START + dt.timedelta(hours=n)


@pytest.fixture(scope="module")
def dims(spark):
    lanes = [("ab", "Alder", "TX", "Birch", "CA"), ("bc", "Birch", "CA", "Cedar", "OR"), ("bb", "Birch", "CA", "Birch", "CA"), ("no", None, None, None, None)]
    return spark.createDataFrame(lanes, LANES), spark.createDataFrame([("v", "Van"), ("f", "Flatbed")], "equipment_id string, equipment_type string")


def options(spark, dims, loads):
    rows = [(i, lane, e, hours(p), hours(d), Decimal(price), done) for i, lane, e, p, d, price, done in loads]
    found = next_load_options(spark.createDataFrame(rows, LOADS), *dims).collect()
    assert len({r["load_id"] for r in found}) == len(found)
    return {r["load_id"]: tuple(r)[1:] for r in found}


def test_next_load_is_the_earliest_within_a_day(spark, dims):
    got = options(
        spark,
        dims,
        [
            ("a", "ab", "v", -20, 0, 100, True),
            ("late", "bc", "v", 24, 60, 300, True),  # exactly 24 hours later still counts
            ("y", "bc", "v", 13.5, 60, 200, True),  # the day after, at the same time as x
            ("x", "bc", "v", 13.5, 60, 250, True),
            ("too late", "bc", "v", 24.01, 60, 1, True),
            ("other", "bc", "f", 1, 60, 1, True),
            ("cancelled", "bc", "v", 1, 60, 1, False),
            ("unknown", "ab", None, -20, 0, 1, True),
            ("open", "ab", "v", -20, None, 1, True),
            ("nowhere", "no", "v", 0, 0, 1, True),
        ],
    )
    assert got["a"] == (3, "x", 13.5, Decimal(250))
    assert got["unknown"] == got["open"] == got["nowhere"] == (0, None, None, None)
    assert "cancelled" not in got


def test_a_load_is_no_option_of_itself(spark, dims):
    got = options(spark, dims, [("a", "bb", "v", 5, 5, 1, True), ("b", "bb", "v", 5, 40, 2, True), ("c", "bb", "f", 3, 2, 3, True)])
    assert got == {"a": (1, "b", 0.0, Decimal(2)), "b": (0, None, None, None), "c": (0, None, None, None)}


def test_options_match_a_comparison_of_all_pairs(spark, dims):
    rng = random.Random(3)
    at = lambda: rng.choice([None, *range(0, 60, 3)])
    loads = [(str(n), rng.choice(["ab", "bc", "bb"]), rng.choice("vf"), at(), at(), n, True) for n in range(150)]
    got = options(spark, dims, loads)
    for i, lane, e, _, d, _, _ in loads:
        near = [
            (p, j, price)
            for j, other, kind, p, _, price, _ in loads
            if j != i and lane in ("ab", "bb") and other in ("bc", "bb") and kind == e and None not in (p, d) and d <= p <= d + 24
        ]
        first = min(near, default=None)
        assert got[i] == (len(near), *((first[1], float(first[0] - d), Decimal(first[2])) if first else (None,) * 3))


def test_loads_are_shuffled_and_sorted_once_by_day_and_once_by_id(spark, dims, capsys):
    load = ("a", "ab", "v", hours(1), hours(2), Decimal(1), True)
    next_load_options(spark.createDataFrame([load], LOADS), *map(F.broadcast, dims)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 2
    # Each part of the groups by id is sorted before and after its shuffle.
    assert plan.count(" Sort [") == 3


def priced(spark, rows):
    """Loads of ``load_id``, lane, shipper, price, mileage and whether that was filled in."""
    money = lambda v: None if v is None else Decimal(v)
    full = [(i, lane, s, START, money(p), money(m), filled, False) for i, lane, s, p, m, filled in rows]
    return spark.createDataFrame(full, PRICED)


def test_prices_follow_mileage_and_the_lane_where_it_is_unknown(spark):
    past = [(str(n), "long", "s", 2000, 1000, False) for n in range(30)] + [(f"s{n}", "short", "s", 300, 100, False) for n in range(30)]
    model = learn_prices(priced(spark, past))
    new = [("same", "long", "s", 1, 1000, False), ("new", "?", "?", None, 100, False), ("filled", "short", "s", 5, 1000, True), ("bare", "?", None, 0, None, False)]
    got = {r["load_id"]: r for r in price_estimates(priced(spark, new), model).collect()}
    assert got["same"]["estimated_book_price"] == pytest.approx(2000)
    assert got["new"]["estimated_book_price"] == pytest.approx(300)
    assert got["filled"]["estimated_book_price"] == 300
    assert got["bare"]["estimated_book_price"] in (300, 2000)
    assert [got[i]["price_usable"] for i in ("same", "new", "filled", "bare")] == [True, False, True, False]


def test_no_price_to_learn_from(spark):
    model = learn_prices(priced(spark, [("a", "l", "s", 0, 100, False), ("b", "l", "s", None, 100, False)]))
    assert price_estimates(priced(spark, [("c", "l", "s", 9, 100, False)]), model).first()["estimated_book_price"] is None
