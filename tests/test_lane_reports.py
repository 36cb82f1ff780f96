"""Reports and checks per lane, with results worked out by hand, and exact medians."""

import random
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from lanewise.functions.stats import group_medians
from lanewise.operators import audits
from lanewise.plans.star import build_layers
from rows import BASE, line, raw_df, states_df

CEDAR, BIRCH = "Alder,TX -> Cedar,OR", "Alder,TX -> Birch,CA"


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    miles = lambda load_id, n, **over: line(load_id=load_id, mileage=None if n is None else Decimal(n), **over)
    lines = [
        miles("1", "100.00"),
        miles("2", "100.00"),
        miles("3", "350.50"),
        # Takes the lane's median, 100.00.
        miles("4", "0.00"),
        # Not active, so its mileage counts nowhere and its zero stays.
        miles("5", "0.00", load_was_cancelled=True),
        miles("6", "900.00", load_was_cancelled=True),
        miles("7", None),
        # Booked after it was delivered, and so after source and pickup: three mistakes.
        miles("8", "10.00", lane=CEDAR, book_date=BASE.replace(year=2025)),
        miles("9", "110.00", lane=CEDAR, book_price=Decimal("0.00")),
        miles("10", "0.00", lane="Fir,TX -> Oak,CA"),
    ]
    return build_layers(spark, raw_df(spark, lines), states_df(spark), str(tmp_path_factory.mktemp("lanes") / "layers"))


def test_quality_summary_per_lane(star):
    rows = {r.lane: r.asDict() for r in audits.lane_quality_summary(star.loads, star.dim_lane).collect()}
    plain = dict.fromkeys(rows[BIRCH], 0)
    assert rows == {
        BIRCH: plain | {"lane": BIRCH, "loads_total": 7, "zero_mileage": 2, "mileage_imputed": 1, "zero_entries_total": 2, "loads_with_any_error": 2, "pct_loads_with_error": 28.57},
        CEDAR: plain | {"lane": CEDAR, "loads_total": 2, "zero_book_price": 1, "zero_entries_total": 1, "date_order_mismatches_total": 3, "loads_with_any_error": 2, "pct_loads_with_error": 100.0},
        "Fir,TX -> Oak,CA": plain | {"lane": "Fir,TX -> Oak,CA", "loads_total": 1, "zero_mileage": 1, "mileage_unresolved": 1, "zero_entries_total": 1, "loads_with_any_error": 1, "pct_loads_with_error": 100.0},
    }


def test_group_medians_equal_sorted_values(spark):
    draw = random.Random(5)
    # One busy group with distinct values, small groups, ties, signs and groups without values.
    rows = [("busy", draw.lognormvariate(1, 1), draw.choice([-1.5, 0.0, 2.0])) for _ in range(5000)]
    rows += [(f"g{n}", draw.uniform(-9, 9) if draw.random() < 0.8 else None, None) for n in range(40) for _ in range(draw.randint(1, 6))]
    rows += [("none", None, None)]
    found = group_medians(spark.createDataFrame(rows, "g string, a double, b double"), ["g"], {"x": F.col("a"), "y": F.col("b")})
    middle = lambda values: median(values) if values else None
    of = lambda g, n: [r[n] for r in rows if r[0] == g and r[n] is not None]
    want = {g: (middle(of(g, 1)), middle(of(g, 2))) for g in {r[0] for r in rows}}
    assert {r.g: (r.x, r.y) for r in found.collect()} == {g: m for g, m in want.items() if m != (None, None)}


def test_date_mistakes_per_lane(star):
    rows = {r.lane: r.asDict() for r in audits.lane_date_mistakes(star.fact, star.dim_lane).collect()}
    plain = dict.fromkeys(rows[BIRCH], 0)
    assert len(plain) == 12
    assert rows == {
        BIRCH: plain | {"lane": BIRCH, "loads_total": 7},
        CEDAR: plain | {"lane": CEDAR, "loads_total": 2, "book_after_source": 1, "book_after_pickup": 1, "book_after_delivery": 1},
        "Fir,TX -> Oak,CA": plain | {"lane": "Fir,TX -> Oak,CA", "loads_total": 1},
    }
