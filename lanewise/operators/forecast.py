"""Forecast of the loads that each lane delivers in the coming months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.operators.questions import delivered
from lanewise.session import checkpointed

#: How much less each earlier month counts.  0 repeats the last month, 1 is the plain mean.
DECAYS = [0.0, 0.3, 0.5, 0.65, 0.8, 0.9, 0.95, 1.0]


def month_number(year: Column | int, month: Column | int) -> Column | int:
    return year * 12 + month - 1


def monthly_loads(fact: DataFrame, dim_lane: DataFrame) -> DataFrame:
    """``lane``, ``month`` (a running number) and ``n``, the loads delivered then."""
    month = month_number(F.year("delivery_date"), F.month("delivery_date")).alias("month")
    counts = delivered(fact).where("delivery_date is not null").groupBy("lane_id", month).agg(F.count("*").alias("n"))
    return counts.join(dim_lane.select("lane_id", "lane"), "lane_id").groupBy("lane", "month").agg(F.sum("n").alias("n"))


def smoothed(series: Column, decay: float, ahead: int) -> Column:
    """The decaying mean of an array of monthly loads as ``level``, and as ``error`` the
    squared differences, over the later half of the months, between each month and the
    mean of what was known ``ahead`` months before."""
    by, none = F.lit(decay), F.lit(0.0)
    level = lambda s: F.when(s["weight"] > 0, s["total"] / s["weight"]).otherwise(none)
    start = F.struct(none.alias("total"), none.alias("weight"), none.alias("error"), F.lit(0).alias("seen"))

    def add(s: Column, n: Column) -> Column:
        # ``try_element_at`` counts from 1: the month that lies ``ahead`` after the last seen.
        later = F.try_element_at(series, s["seen"] + ahead)
        tested = (s["seen"] * 2 >= F.size(series)) & later.isNotNull()
        missed = F.when(tested, F.pow(later - level(s), F.lit(2.0))).otherwise(none)
        return F.struct(
            (s["total"] * by + n).alias("total"),
            (s["weight"] * by + 1).alias("weight"),
            (s["error"] + missed).alias("error"),
            (s["seen"] + 1).alias("seen"),
        )

    return F.aggregate(series, start, add, lambda s: F.struct(level(s).alias("level"), s["error"].alias("error")))


def lane_volume_forecast(fact: DataFrame, dim_lane: DataFrame, first_month: str, months: int) -> DataFrame:
    """Expected and actual loads of each lane in ``months`` months from ``first_month``
    (such as ``2025-01``), learned from the loads delivered before.

    The forecast is a mean of the lane's earlier months in which older ones count less.
    How much less is chosen for all lanes together: the decay that would have forecast
    the later half of the known months best.  Months without deliveries count as zero,
    from the first month of any lane on.  Lanes without earlier loads aren't listed."""
    if months < 1:
        raise ValueError("months must be at least 1")
    first = month_number(*map(int, first_month.split("-")))
    counts = checkpointed(monthly_loads(fact, dim_lane))
    known = counts.where(F.col("month") < first)
    begin = known.agg(F.min("month")).first()[0]
    begin = first - 1 if begin is None else begin

    # One number per month for each lane, however many loads it has.
    by_month = known.groupBy("lane").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("loads"))
    series = F.transform(F.sequence(F.lit(begin), F.lit(first - 1)), lambda m: F.coalesce(F.try_element_at("loads", m), F.lit(0)).cast("double"))
    ahead = (months + 1) // 2
    levels = by_month.select("lane", series.alias("series")).select(
        "lane", *[smoothed(F.col("series"), decay, ahead).alias(f"d{n}") for n, decay in enumerate(DECAYS)]
    )
    levels = checkpointed(levels)
    errors = levels.agg(*[F.sum(f"d{n}.error") for n in range(len(DECAYS))]).first()
    # Where the past is too short to tell, the plain mean is taken.
    best = min(range(len(DECAYS)), key=lambda n: (errors[n] or 0.0, -n))

    wanted = levels.select("lane", F.col(f"d{best}.level").alias("forecast_loads"), F.explode(F.sequence(F.lit(first), F.lit(first + months - 1))).alias("month"))
    year_month = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return wanted.join(counts, ["lane", "month"], "left").select(
        "lane", year_month.alias("year_month"), "forecast_loads", F.coalesce("n", F.lit(0)).cast("long").alias("actual_loads")
    )
