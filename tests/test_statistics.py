"""Statistics without expected-result SQL, checked against brute-force numpy
computations from the published formulas, plus the approximate variants'
rank guarantees."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest

from lanewise.operators import intermediate, marts
from lanewise.operators.staging import stg_loads
from rows import line, raw_df


def k2_numpy(x):
    """D'Agostino-Pearson K^2 written directly from D'Agostino, Belanger and
    D'Agostino (1990), for comparison."""
    x = np.asarray(x, dtype=float)
    n = x.size
    d = x - x.mean()
    m2, m3, m4 = (d**2).mean(), (d**3).mean(), (d**4).mean()
    b1, b2 = m3 / m2**1.5, m4 / m2**2
    y = b1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2 / (w2 - 1))
    z1 = delta * math.asinh(y / alpha)
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xs = (b2 - e) / math.sqrt(var)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sb1 * (2 / sb1 + math.sqrt(1 + 4 / sb1**2))
    t = (1 - 2 / a) / (1 + xs * math.sqrt(2 / (a - 4)))
    z2 = (1 - 2 / (9 * a) - math.copysign(abs(t) ** (1 / 3), t)) / math.sqrt(2 / (9 * a))
    return z1 * z1 + z2 * z2


def priced_lines(n, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        price = Decimal(f"{rnd.lognormvariate(7, 0.5):.2f}")
        miles = Decimal(f"{rnd.uniform(50, 900):.2f}")
        out.append(line(load_id=str(i), book_price=price, mileage=miles))
    # Odd rows that must be ignored: cancelled, zero mileage, NULL price.
    out.append(line(load_id="c", load_was_cancelled=True))
    out.append(line(load_id="z", mileage=Decimal("0.00")))
    out.append(line(load_id="n", book_price=None))
    return out


@pytest.fixture(scope="module")
def sample(spark):
    rows = priced_lines(400)
    raw = raw_df(spark, rows)
    good = [(float(r[7]), float(r[7]) / float(r[10])) for r in rows[:400]]
    return raw, np.array([g[0] for g in good]), np.array([g[1] for g in good])


def _rank_ok(values, v, target, slack):
    s = sorted(values)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(r - target) <= slack for r in ranks)


def test_approximate_median_rank_bound(spark):
    rnd = random.Random(3)
    lines = [line(load_id=str(i), mileage=Decimal(f"{rnd.randint(100, 999)}.{rnd.randint(0, 99):02d}")) for i in range(3000)]
    staged = stg_loads(raw_df(spark, lines))
    r = intermediate.approx_lane_median_mileage(staged).collect()[0]
    values = [float(x[10]) for x in lines]
    assert r.lane_nonzero_mileage_count == 3000
    assert _rank_ok(values, float(r.approx_median_mileage), 3000 / 2, 0.01 * 3000 + 1)


def test_approximate_bounds_rank_bound(spark, scratch):
    from lanewise.plans.star import build_layers
    from rows import states_df

    rnd = random.Random(5)
    lines = [line(load_id=str(i), book_price=Decimal(f"{rnd.randint(100, 99999)}.00"), pnl=Decimal("1.00")) for i in range(2000)]
    star = build_layers(spark, raw_df(spark, lines), states_df(spark), f"{scratch}/l")
    r = marts.approx_outlier_bounds(star.loads).collect()[0]
    values = [float(x[7]) for x in lines]
    assert r.book_price_n == 2000
    assert _rank_ok(values, r.book_price_lower, 0.01 * 2000, 0.001 * 2000 + 1)
    assert _rank_ok(values, r.book_price_upper, 0.99 * 2000, 0.001 * 2000 + 1)


def test_percentiles_equal_sorted_values(spark):
    from lanewise.functions.stats import variable_percentiles

    rnd = random.Random(5)
    own = {
        "one": [3.5],
        "ties": [7.0] * 900 + [8.0] * 100,
        "signs": [rnd.choice([-1, 1]) * rnd.lognormvariate(0, 4) for _ in range(800)] + [0.0] * 200,
        "close": [1000 + rnd.random() / 100 for _ in range(500)],
    }
    rows = [(name, v) for name, values in own.items() for v in [*values, None]] + [("empty", None)]
    probs = [0.0, 0.01, 0.25, 0.5, 0.999, 1.0]
    found = variable_percentiles(spark.createDataFrame(rows, "name string, v double"), probs).collect()
    assert {r.name: r.n for r in found} == {name: len(values) for name, values in own.items()}
    for r in found:
        assert r.quantiles == pytest.approx(np.quantile(own[r.name], probs).tolist(), rel=1e-12), r.name
