"""Lane volume forecasts, on made-up loads and against plain sums."""

import datetime as dt

import pytest

from lanewise.operators import forecast
from lanewise.operators.forecast import lane_volume_forecast
from lanewise.plans import jobs

LOADS = "lane_id string, delivery_date timestamp_ntz, is_delivered boolean"


def forecasts(spark, loads, first_month, months):
    rows = [(lane, day and dt.datetime(*day), done) for lane, day, done, times in loads for _ in range(times)]
    lanes = spark.createDataFrame([("a", "A -> B"), ("b", "B -> C"), ("c", "C -> A")], "lane_id string, lane string")
    found = lane_volume_forecast(spark.createDataFrame(rows, LOADS), lanes, first_month, months).collect()
    assert len({(r.lane, r.year_month) for r in found}) == len(found)
    return {(r.lane, r.year_month): (r.forecast_loads, r.actual_loads) for r in found}


def test_months_without_loads_count_as_zero(spark, monkeypatch):
    monkeypatch.setattr(forecast, "DECAYS", [0.5])
    loads = [
        ("a", (2024, 10, 31, 23), True, 4),
        ("a", (2024, 12, 1), True, 8),
        ("a", (2025, 1, 1), True, 100),  # not known yet
        ("b", (2024, 11, 5), True, 7),
        ("b", (2024, 12, 5), False, 50),  # cancelled
        ("b", None, True, 50),
        ("c", (2025, 1, 9), True, 3),  # nothing known
    ]
    got = forecasts(spark, loads, "2024-12", 3)
    assert got.keys() == {(lane, m) for lane in ("A -> B", "B -> C") for m in ("2024-12", "2025-01", "2025-02")}
    assert got["A -> B", "2024-12"] == (pytest.approx(4 * 0.5 / 1.5), 8)
    assert got["B -> C", "2025-02"] == (pytest.approx(7 / 1.5), 0)
    assert forecasts(spark, loads, "2025-01", 1)["A -> B", "2025-01"] == (pytest.approx((4 * 0.25 + 8) / 1.75), 100)
    assert forecasts(spark, loads, "2024-01", 2) == {}


def test_the_decay_follows_the_past(spark):
    steady = [("a", (2024, m, 3), True, 10 + (-1) ** m * 5) for m in range(1, 13)]
    assert forecasts(spark, steady, "2025-01", 1)["A -> B", "2025-01"][0] == pytest.approx(10, abs=1)
    moved = [("a", (2024, m, 3), True, 2 if m < 8 else 30) for m in range(1, 13)]
    assert forecasts(spark, moved, "2025-01", 1)["A -> B", "2025-01"][0] == 30


def test_forecast_beats_repeating_the_last_month(spark):
    from conftest import data_root

    folder = f"{data_root()}/sf0.01"
    rows = jobs.lane_volume_forecast(spark, folder).collect()
    last = {r.lane: r.actual_loads for r in jobs.lane_volume_forecast(spark, folder, "2024-12", 1).collect()}
    error = lambda guess: sum((guess(r) - r.actual_loads) ** 2 for r in rows)
    assert error(lambda r: r.forecast_loads) < 0.8 * error(lambda r: last.get(r.lane, 0))
