"""Business questions over the published star.

Every question aggregates the fact by its surrogate keys first (partial
aggregation absorbs hot shippers and lanes before any shuffle) and joins the
small dimension afterwards, so joins see one row per key instead of one row
per load.  Top-k answers keep their limit inside the plan and break every tie
explicitly, so results never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.flags import is_false, is_true
from lanewise.functions.stats import group_medians, mean_round2, round_half_up, safe_pct, to_cents
MONEY_SUM = "decimal(28,2)"


def delivered(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_delivered"))


def ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank`` column.

    The limit is applied first (a distributed top-k), so the window that
    numbers the rows only ever sees ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def mean(c: Column) -> Column:
    """Mean of non-NULL values as a double, computed from an exact sum."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


# Anchor dates ---------------------------------------------------------------


def data_period(fact: DataFrame) -> DataFrame:
    """First and last delivery date of delivered loads and the last full
    month [full_month_start, full_month_end).  The last full month is the
    latest date's month when that date ends it, else the month before."""
    d = F.to_date("delivery_date")
    row = delivered(fact).where(F.col("delivery_date").isNotNull()).agg(
        F.min(d).alias("min_delivery_date"), F.max(d).alias("max_delivery_date")
    )
    mx = F.col("max_delivery_date")
    end = F.when(mx == F.last_day(mx), F.add_months(F.trunc(mx, "month"), 1)).otherwise(F.trunc(mx, "month"))
    return row.withColumn("full_month_end", end).select(
        "min_delivery_date",
        "max_delivery_date",
        F.add_months(F.col("full_month_end"), -1).alias("full_month_start"),
        "full_month_end",
    )


def loads_last_full_month(fact: DataFrame) -> DataFrame:
    """Delivered loads in the last full month; 0 when it is empty."""
    period = F.broadcast(data_period(fact).select("full_month_start", "full_month_end"))
    d = F.to_date("delivery_date")
    n = (
        delivered(fact)
        .select(d.alias("d"))
        .join(period, (F.col("d") >= F.col("full_month_start")) & (F.col("d") < F.col("full_month_end")))
        .agg(F.count(F.lit(1)).alias("delivered_loads"))
    )
    return period.crossJoin(n).select(F.col("full_month_start").alias("month_start"), "delivered_loads")


# Rankings -------------------------------------------------------------------


def top_shippers_by_book_price(fact: DataFrame, dim_shipper: DataFrame, n: int = 1) -> DataFrame:
    per_key = fact.groupBy("shipper_id").agg(F.sum("book_price").cast(MONEY_SUM).alias("total_book_price"))
    named = per_key.join(dim_shipper, "shipper_id")
    out = ranked(
        named,
        [F.col("total_book_price").desc_nulls_last(), F.col("shipper_name").asc_nulls_last()],
        n,
    )
    return out.select("rank", "shipper_name", "total_book_price")


def lowest_pnl_shippers(fact: DataFrame, dim_shipper: DataFrame, n: int = 5) -> DataFrame:
    per_key = delivered(fact).groupBy("shipper_id").agg(F.sum("pnl").cast(MONEY_SUM).alias("total_pnl"))
    named = per_key.join(dim_shipper, "shipper_id")
    out = ranked(named, [F.col("total_pnl").asc_nulls_last(), F.col("shipper_name").asc_nulls_last()], n)
    return out.select("rank", "shipper_name", "total_pnl")


def top_lanes_by_volume(fact: DataFrame, dim_lane: DataFrame, n: int = 5) -> DataFrame:
    counts = delivered(fact).groupBy("lane_id").agg(F.count(F.lit(1)).alias("delivered_loads"))
    lanes = dim_lane.join(counts, "lane_id", "left").withColumn(
        "delivered_loads", F.coalesce("delivered_loads", F.lit(0)).cast("long")
    )
    out = ranked(lanes, [F.col("delivered_loads").desc(), F.col("lane").asc_nulls_last()], n)
    return out.select(
        "rank", "lane", "pickup_city", "pickup_state", "delivery_city", "delivery_state", "delivered_loads"
    )


def lanes_into_state(dim_lane: DataFrame, state: str) -> DataFrame:
    """Lanes delivering into a state given by code or by full name (case and
    surrounding spaces ignored)."""
    s = state.strip().lower()
    return dim_lane.where(
        is_true(F.lower(F.trim("delivery_state")) == s) | is_true(F.lower(F.trim("delivery_state_name")) == s)
    ).select("lane_id")


def top_carriers_into_state(
    fact: DataFrame,
    dim_lane: DataFrame,
    dim_carrier: DataFrame,
    state: str,
    n: int = 1,
) -> DataFrame:
    into = delivered(fact).join(lanes_into_state(dim_lane, state), "lane_id", "left_semi")
    counts = into.groupBy("carrier_id").agg(F.count(F.lit(1)).alias("delivered_loads"))
    named = counts.join(dim_carrier, "carrier_id")
    out = ranked(named, [F.col("delivered_loads").desc(), F.col("carrier_name").asc_nulls_last()], n)
    return out.select("rank", "carrier_name", "delivered_loads")


def top_priced_lanes(fact: DataFrame, dim_lane: DataFrame, min_loads: int = 10, n: int = 1) -> DataFrame:
    priced = delivered(fact).where(F.col("book_price") != 0)
    per_lane = priced.groupBy("lane_id").agg(
        F.count("book_price").alias("loads"), mean(F.col("book_price")).alias("avg_book_price")
    )
    eligible = per_lane.where(F.col("loads") >= min_loads).join(dim_lane.select("lane_id", "lane"), "lane_id")
    out = ranked(eligible, [F.col("avg_book_price").desc(), F.col("lane").asc_nulls_last()], n)
    return out.select("rank", "lane", "avg_book_price", "loads")


# Averages -------------------------------------------------------------------


def _lane_sums(fact: DataFrame, value: Column) -> DataFrame:
    return fact.groupBy("lane_id").agg(F.sum(value).alias("__s"), F.count(value).alias("__n"))


def avg_price_by_pickup_state(fact: DataFrame, dim_lane: DataFrame) -> DataFrame:
    """Mean non-zero book price per pickup state (pre-aggregated per lane)."""
    sums = _lane_sums(fact, F.when(F.col("book_price") != 0, F.col("book_price")))
    return (
        sums.join(dim_lane.select("lane_id", "pickup_state"), "lane_id")
        .groupBy("pickup_state")
        .agg(
            F.try_divide(F.sum("__s").cast("double"), F.sum("__n").cast("double")).alias("avg_book_price"),
            F.sum("__n").cast("long").alias("loads"),
        )
    )


def avg_price_by_lane_type(fact: DataFrame, dim_lane: DataFrame) -> DataFrame:
    """Mean book price, zeros included, for intrastate and interstate lanes."""
    sums = _lane_sums(fact, F.col("book_price"))
    return (
        sums.join(dim_lane.select("lane_id", "lane_type"), "lane_id")
        .groupBy("lane_type")
        .agg(
            F.try_divide(F.sum("__s").cast("double"), F.sum("__n").cast("double")).alias("avg_book_price"),
            F.sum("__n").cast("long").alias("loads"),
        )
    )


def cancellation_rate(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count_if(is_true(F.col("load_was_cancelled"))).alias("cancelled_loads"),
        F.count(F.lit(1)).alias("total_loads"),
    ).withColumn("cancelled_pct", safe_pct(F.col("cancelled_loads"), F.col("total_loads")))


def governed_value(m: str) -> Column:
    """A price that counts under the averaging rule: not NULL, not 0, and
    the load is not excluded from price analysis."""
    return F.when(~F.col("price_analysis_exclude_flag") & (F.col(m) != 0), F.col(m))


def governed_averages(
    fact: DataFrame,
    dim_lane: DataFrame,
    by: str = "pickup_state",
    mode: str = "include",
) -> DataFrame:
    """Means and medians of counted prices, mean non-zero mileage and the
    book-per-mile ratio as sum over sum, per value of a lane attribute.

    In mode 'exclude' a price also stops counting when its outlier flag is
    set.  Medians need the values themselves, so the lane attribute is
    attached to every fact row first; it is taken as text."""
    lanes = dim_lane.select("lane_id", by)
    rows = fact.join(lanes, "lane_id").withColumn("__none", F.col(by).isNull()).withColumn("__by", F.coalesce(F.col(by).cast("string"), F.lit("")))
    aggs, medians, columns = [F.first(by).alias(by)], {}, [by]
    for m in ("book_price", "source_price", "pnl"):
        v = governed_value(m)
        if mode == "exclude":
            v = F.when(~F.col(f"{m}_outlier_flag"), v)
        aggs.append(mean_round2(v).alias(f"{m}_avg"))
        medians[f"{m}_median"] = to_cents(v)
        columns += [F.col(f"{m}_avg"), (F.round(f"{m}_median", 0) / 100.0).alias(f"{m}_median")]
    mil = F.when(F.col("mileage") != 0, F.col("mileage"))
    aggs.append(mean_round2(mil).alias("avg_mileage"))
    both = governed_value("book_price").isNotNull() & is_true(F.col("mileage") > 0)
    aggs.append(
        F.try_divide(
            F.sum(F.when(both, F.col("book_price"))).cast("double"),
            F.nullif(F.sum(F.when(both, F.col("mileage"))).cast("double"), F.lit(0.0)),
        ).alias("book_price_per_mile_ratio")
    )
    keys = ["__none", "__by"]
    found = rows.groupBy(*keys).agg(*aggs).join(group_medians(rows, keys, medians), keys, "left")
    return found.select(*columns, "avg_mileage", "book_price_per_mile_ratio")


# Trends -----------------------------------------------------------------------


def monthly_volume(fact: DataFrame, dim_date: DataFrame, milestone: str = "delivery_date") -> DataFrame:
    """Delivered loads per calendar month of a milestone, through dim_date.

    Loads are first counted per day (one row per day), then matched to the
    calendar, so the join never sees fact-sized input."""
    per_day = (
        delivered(fact)
        .where(F.col(milestone).isNotNull())
        .groupBy(F.to_date(milestone).alias("date_day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_day.join(dim_date.select("date_day", "year_month"), "date_day")
        .groupBy("year_month")
        .agg(F.sum("n").cast("long").alias("delivered_loads"))
    )


def top_shipper_monthly_trend(fact: DataFrame, dim_shipper: DataFrame) -> DataFrame:
    """Monthly delivered loads of the shipper with most delivered loads and
    the change from the previous month that had loads."""
    counts = delivered(fact).groupBy("shipper_id").agg(F.count(F.lit(1)).alias("n"))
    top = ranked(
        counts.join(dim_shipper, "shipper_id"), [F.col("n").desc(), F.col("shipper_name").asc_nulls_last()], 1
    ).select("shipper_id", "shipper_name")
    months = (
        delivered(fact)
        .where(F.col("delivery_date").isNotNull())
        .join(F.broadcast(top), "shipper_id")
        .groupBy("shipper_name", F.date_format("delivery_date", "yyyy-MM").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("delivered_loads"))
    )
    w = Window.orderBy("year_month")
    return months.withColumn(
        "change_from_previous", F.col("delivered_loads") - F.lag("delivered_loads", 1).over(w)
    ).select("shipper_name", "year_month", "delivered_loads", "change_from_previous")


def period_growth(fact: DataFrame, lag: int) -> DataFrame:
    """Growth of delivered loads against ``lag`` months earlier over every
    month of the data, empty months included (a month spine)."""
    month = F.trunc(F.to_date("delivery_date"), "month")
    counts = (
        delivered(fact)
        .where(F.col("delivery_date").isNotNull())
        .groupBy(month.alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    span = counts.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    spine = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("m")
    )
    filled = spine.join(counts, "m", "left").withColumn("delivered_loads", F.coalesce("n", F.lit(0)).cast("long"))
    w = Window.orderBy("m")
    prev = F.lag("delivered_loads", lag).over(w)
    return (
        filled.withColumn("previous_loads", prev)
        .withColumn(
            "growth_pct",
            F.try_divide(
                (F.col("delivered_loads") - F.col("previous_loads")).cast("double") * 100.0,
                F.nullif(F.col("previous_loads"), F.lit(0)).cast("double"),
            ),
        )
        .select(F.date_format("m", "yyyy-MM").alias("year_month"), "delivered_loads", "previous_loads", "growth_pct")
    )


def partial_month_compare(fact: DataFrame) -> DataFrame:
    """The latest (possibly partial) delivery month against the same day
    range of the month before: loads, book price and load growth."""
    d = F.to_date("delivery_date")
    rows = delivered(fact).where(F.col("delivery_date").isNotNull())
    latest = rows.agg(F.max(d).alias("d"))
    ranges = F.broadcast(
        latest.select(
            F.trunc("d", "month").alias("current_start"),
            F.col("d").alias("current_end"),
            F.add_months(F.trunc("d", "month"), -1).alias("previous_start"),
            F.add_months(F.col("d"), -1).alias("previous_end"),
        )
    )
    day = F.col("__d")
    in_cur = (day >= F.col("current_start")) & (day <= F.col("current_end"))
    in_prev = (day >= F.col("previous_start")) & (day <= F.col("previous_end"))
    sums = (
        rows.select(d.alias("__d"), "book_price")
        .crossJoin(ranges)
        .where(in_cur | in_prev)
        .agg(
            F.count_if(in_cur).alias("current_loads"),
            F.count_if(in_prev).alias("previous_loads"),
            F.coalesce(F.sum(F.when(in_cur, F.col("book_price"))), F.lit(0)).cast(MONEY_SUM).alias("current_book_price"),
            F.coalesce(F.sum(F.when(in_prev, F.col("book_price"))), F.lit(0)).cast(MONEY_SUM).alias(
                "previous_book_price"
            ),
        )
    )
    return ranges.crossJoin(sums).withColumn(
        "loads_growth_pct",
        F.try_divide(
            (F.col("current_loads") - F.col("previous_loads")).cast("double") * 100.0,
            F.nullif(F.col("previous_loads"), F.lit(0)).cast("double"),
        ),
    )


def latest_month_loads(
    fact: DataFrame, dim_shipper: DataFrame, dim_carrier: DataFrame, dim_lane: DataFrame
) -> DataFrame:
    """Delivered loads of the latest delivery month (even a partial one),
    with names and lane parts, sorted by delivery date, then id."""
    rows = delivered(fact)
    month = F.trunc(F.to_date("delivery_date"), "month")
    latest = F.broadcast(rows.agg(F.max(month).alias("__m")))
    in_month = rows.join(latest, month == F.col("__m"))
    return (
        in_month.join(dim_shipper, "shipper_id", "left")
        .join(dim_carrier, "carrier_id", "left")
        .join(dim_lane.select("lane_id", "pickup_city", "pickup_state", "delivery_city", "delivery_state"), "lane_id", "left")
        .select(
            "load_id",
            "shipper_name",
            "delivery_date",
            "pickup_city",
            "pickup_state",
            "delivery_city",
            "delivery_state",
            "book_price",
            "carrier_name",
        )
        .orderBy("delivery_date", "load_id")
    )


# Scorecards -------------------------------------------------------------------


def lane_scorecard(loads: DataFrame, dim_lane: DataFrame, threshold: float = 100.0) -> DataFrame:
    """One row per lane: volume, revenue, margin, governed average price,
    share of loads with a data problem and a mileage-spread warning.

    It reads the intermediate layer restricted to fact loads (the same rows
    and values as the fact, plus the date-order counts) in one aggregation."""
    f = loads.where(~F.col("exclude_from_fact_flag"))
    is_deliv = is_false(F.col("load_was_cancelled"))
    active_pos = F.when(is_deliv & (F.col("mileage_final") > 0), F.col("mileage_final"))
    per_lane = f.groupBy("lane_id").agg(
        F.count(F.lit(1)).alias("loads_total"),
        F.count_if(is_deliv).alias("delivered_loads"),
        F.count_if(is_true(F.col("load_was_cancelled"))).alias("cancelled_loads"),
        F.sum("book_price").cast(MONEY_SUM).alias("total_book_price"),
        F.sum(F.when(is_deliv, F.col("pnl"))).cast(MONEY_SUM).alias("delivered_pnl"),
        mean_round2(governed_value("book_price")).alias("governed_avg_book_price"),
        F.count_if((F.col("zero_entry_count") > 0) | (F.col("date_order_flag_count") > 0)).alias("__err"),
        F.count_distinct(active_pos).alias("__nv"),
        (F.max(active_pos) - F.min(active_pos)).alias("__spread"),
    )
    return per_lane.join(dim_lane.select("lane_id", "lane"), "lane_id").select(
        "lane",
        "loads_total",
        "delivered_loads",
        "cancelled_loads",
        "total_book_price",
        "delivered_pnl",
        "governed_avg_book_price",
        safe_pct(F.col("__err"), F.col("loads_total"), 2).alias("pct_loads_with_error"),
        ((F.col("__nv") > 1) & is_true(F.col("__spread") > threshold)).alias("mileage_spread_warning"),
    )


def carrier_scorecard(loads: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """One row per carrier with delivered fact loads: volume, cost paid,
    mean rating, measured on-time rates and the reported on-time rate."""
    f = loads.where(~F.col("exclude_from_fact_flag") & is_false(F.col("load_was_cancelled")))

    def on_time(actual: str, appt: str) -> Column:
        both = F.col(actual).isNotNull() & F.col(appt).isNotNull()
        return safe_pct(F.count_if(both & (F.col(actual) <= F.col(appt))), F.count_if(both))

    per = f.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("delivered_loads"),
        F.sum("source_price").cast(MONEY_SUM).alias("total_source_price"),
        mean(F.col("carrier_rating")).alias("avg_rating"),
        on_time("pickup_date", "pickup_appointment_time").alias("pickup_on_time_pct"),
        on_time("delivery_date", "delivery_appointment_time").alias("delivery_on_time_pct"),
        safe_pct(
            F.count_if(is_true(F.col("carrier_on_time_overall"))), F.count(F.col("carrier_on_time_overall"))
        ).alias("reported_on_time_pct"),
    )
    return per.join(dim_carrier, "carrier_id").select(
        "carrier_name",
        "delivered_loads",
        "total_source_price",
        "avg_rating",
        "pickup_on_time_pct",
        "delivery_on_time_pct",
        "reported_on_time_pct",
    )


def carrier_on_time_trend(loads: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Per carrier and delivery month of delivered fact loads: volume, the
    measured on-time rates (actual <= appointment, among loads with both
    times) and the reported overall on-time rate, to see whether reported
    flags drift away from the appointment data over time."""
    f = loads.where(
        ~F.col("exclude_from_fact_flag") & is_false(F.col("load_was_cancelled")) & F.col("delivery_date").isNotNull()
    )

    def on_time(actual: str, appt: str) -> Column:
        both = F.col(actual).isNotNull() & F.col(appt).isNotNull()
        return safe_pct(F.count_if(both & (F.col(actual) <= F.col(appt))), F.count_if(both))

    per = f.groupBy("carrier_id", F.date_format("delivery_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("delivered_loads"),
        on_time("pickup_date", "pickup_appointment_time").alias("pickup_on_time_pct"),
        on_time("delivery_date", "delivery_appointment_time").alias("delivery_on_time_pct"),
        safe_pct(
            F.count_if(is_true(F.col("carrier_on_time_overall"))), F.count(F.col("carrier_on_time_overall"))
        ).alias("reported_on_time_pct"),
    )
    return per.join(dim_carrier, "carrier_id").select(
        "carrier_name",
        "year_month",
        "delivered_loads",
        "pickup_on_time_pct",
        "delivery_on_time_pct",
        "reported_on_time_pct",
        (F.col("reported_on_time_pct") - F.col("delivery_on_time_pct")).alias("reported_minus_measured_pct"),
    )


def lane_rate_per_mile_trend(fact: DataFrame, dim_lane: DataFrame) -> DataFrame:
    """Per lane and delivery month: delivered loads whose book price counts
    under the averaging rule and whose mileage is positive, and the median
    of their book price per mile (rounded half away from zero to 4
    decimals), for pricing reviews.  Lanes are aggregated by key and labelled
    afterwards."""
    rows = delivered(fact).where(
        governed_value("book_price").isNotNull() & is_true(F.col("mileage") > 0) & F.col("delivery_date").isNotNull()
    )
    keys = ["lane_id", "year_month"]
    rows = rows.select("lane_id", F.date_format("delivery_date", "yyyy-MM").alias("year_month"), "book_price_per_mile")
    medians = group_medians(rows, keys, {"median_book_price_per_mile": F.col("book_price_per_mile")})
    per = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("loads")).join(medians, keys)
    per = per.withColumn("median_book_price_per_mile", round_half_up(F.col("median_book_price_per_mile"), 4))
    return per.join(dim_lane.select("lane_id", "lane"), "lane_id").select(
        "lane", "year_month", "loads", "median_book_price_per_mile"
    )


# Expected-result SQL (DuckDB) ------------------------------------------------------------
# Each statement states a question's answer over the published tables.


def exact_mean_sql(expr: str) -> str:
    """DuckDB expression: mean of a 2-decimal expression rounded half away
    from zero to 2 decimals, in exact integer cents."""
    s = f"CAST(sum(({expr}) * 100) AS HUGEINT)"
    n = f"count({expr})"
    return f"(CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) / 100.0 END)"

DATA_PERIOD_SQL = """
, p AS (
  SELECT min(CAST(delivery_date AS DATE)) AS mn, max(CAST(delivery_date AS DATE)) AS mx
  FROM fact_load WHERE is_delivered AND delivery_date IS NOT NULL
), e AS (
  SELECT mn, mx, CASE WHEN mx = last_day(mx) THEN CAST(date_trunc('month', mx) + INTERVAL 1 MONTH AS DATE)
                      ELSE CAST(date_trunc('month', mx) AS DATE) END AS fend FROM p
)
SELECT mn AS min_delivery_date, mx AS max_delivery_date,
  CAST(fend - INTERVAL 1 MONTH AS DATE) AS full_month_start, fend AS full_month_end FROM e
"""

LOADS_LAST_FULL_MONTH_SQL = """
, p AS (
  SELECT max(CAST(delivery_date AS DATE)) AS mx
  FROM fact_load WHERE is_delivered AND delivery_date IS NOT NULL
), e AS (
  SELECT CASE WHEN mx = last_day(mx) THEN CAST(date_trunc('month', mx) + INTERVAL 1 MONTH AS DATE)
              ELSE CAST(date_trunc('month', mx) AS DATE) END AS fend FROM p
), period AS (
  SELECT CAST(fend - INTERVAL 1 MONTH AS DATE) AS full_month_start, fend AS full_month_end FROM e
)
SELECT full_month_start AS month_start,
  (SELECT count(*) FROM fact_load f WHERE f.is_delivered
     AND CAST(f.delivery_date AS DATE) >= full_month_start AND CAST(f.delivery_date AS DATE) < full_month_end)
  AS delivered_loads
FROM period
"""

TOP_SHIPPERS_BY_BOOK_PRICE_SQL = """
, t AS (
  SELECT s.shipper_name, CAST(sum(f.book_price) AS DECIMAL(28, 2)) AS total_book_price
  FROM fact_load f JOIN dim_shipper s USING (shipper_id) GROUP BY s.shipper_name
)
SELECT CAST(row_number() OVER (ORDER BY total_book_price DESC NULLS LAST, shipper_name ASC NULLS LAST) AS INTEGER)
  AS rank, shipper_name, total_book_price
FROM t ORDER BY rank LIMIT 1
"""

LOWEST_PNL_SHIPPERS_SQL = """
, t AS (
  SELECT s.shipper_name, CAST(sum(f.pnl) AS DECIMAL(28, 2)) AS total_pnl
  FROM fact_load f JOIN dim_shipper s USING (shipper_id) WHERE f.is_delivered GROUP BY s.shipper_name
)
SELECT CAST(row_number() OVER (ORDER BY total_pnl ASC NULLS LAST, shipper_name ASC NULLS LAST) AS INTEGER) AS rank,
  shipper_name, total_pnl
FROM t ORDER BY rank LIMIT 5
"""

AVG_PRICE_BY_PICKUP_STATE_SQL = """
SELECT l.pickup_state, (CAST(sum(nullif(f.book_price, 0)) AS DOUBLE) / nullif(count(nullif(f.book_price, 0)), 0)) AS avg_book_price,
  count(nullif(f.book_price, 0)) AS loads
FROM fact_load f JOIN dim_lane l USING (lane_id) GROUP BY l.pickup_state
"""

TOP_LANES_BY_VOLUME_SQL = """
, c AS (
  SELECT l.lane, l.pickup_city, l.pickup_state, l.delivery_city, l.delivery_state,
    count(f.load_id) AS delivered_loads
  FROM dim_lane l LEFT JOIN fact_load f ON f.lane_id = l.lane_id AND f.is_delivered
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY delivered_loads DESC, lane ASC NULLS LAST) AS INTEGER) AS rank,
  lane, pickup_city, pickup_state, delivery_city, delivery_state, delivered_loads
FROM c ORDER BY rank LIMIT 5
"""

TOP_CARRIERS_INTO_STATE_SQL = """
, c AS (
  SELECT l.lane, l.delivery_state, count(f.load_id) AS delivered_loads
  FROM dim_lane l LEFT JOIN fact_load f ON f.lane_id = l.lane_id AND f.is_delivered
  GROUP BY ALL
), st AS (
  SELECT lower(trim(delivery_state)) AS s FROM c ORDER BY delivered_loads DESC, lane ASC NULLS LAST LIMIT 1
), t AS (
  SELECT c.carrier_name, count(*) AS delivered_loads
  FROM fact_load f JOIN dim_lane l USING (lane_id) JOIN dim_carrier c USING (carrier_id), st
  WHERE f.is_delivered AND (lower(trim(l.delivery_state)) = st.s OR lower(trim(l.delivery_state_name)) = st.s)
  GROUP BY c.carrier_name
)
SELECT CAST(row_number() OVER (ORDER BY delivered_loads DESC, carrier_name ASC NULLS LAST) AS INTEGER) AS rank,
  carrier_name, delivered_loads
FROM t ORDER BY rank LIMIT 1
"""

AVG_PRICE_BY_LANE_TYPE_SQL = """
SELECT l.lane_type, (CAST(sum(f.book_price) AS DOUBLE) / nullif(count(f.book_price), 0)) AS avg_book_price, count(f.book_price) AS loads
FROM fact_load f JOIN dim_lane l USING (lane_id) GROUP BY l.lane_type
"""

TOP_PRICED_LANES_SQL = """
, t AS (
  SELECT l.lane, (CAST(sum(f.book_price) AS DOUBLE) / nullif(count(f.book_price), 0)) AS avg_book_price, count(*) AS loads
  FROM fact_load f JOIN dim_lane l USING (lane_id)
  WHERE f.is_delivered AND f.book_price <> 0 GROUP BY l.lane HAVING count(*) >= 10
)
SELECT CAST(row_number() OVER (ORDER BY avg_book_price DESC, lane ASC NULLS LAST) AS INTEGER) AS rank,
  lane, avg_book_price, loads
FROM t ORDER BY rank LIMIT 1
"""

CANCELLATION_RATE_SQL = """
SELECT count_if(coalesce(load_was_cancelled, false)) AS cancelled_loads, count(*) AS total_loads,
  CASE WHEN count(*) > 0 THEN 100.0 * count_if(coalesce(load_was_cancelled, false)) / count(*) END AS cancelled_pct
FROM fact_load
"""

MONTHLY_VOLUME_SQL = """
SELECT d.year_month, count(*) AS delivered_loads
FROM fact_load f JOIN dim_date d ON CAST(f.delivery_date AS DATE) = d.date_day
WHERE f.is_delivered GROUP BY d.year_month
"""

TOP_SHIPPER_MONTHLY_TREND_SQL = """
, top AS (
  SELECT s.shipper_id, s.shipper_name FROM fact_load f JOIN dim_shipper s USING (shipper_id)
  WHERE f.is_delivered GROUP BY ALL ORDER BY count(*) DESC, s.shipper_name ASC NULLS LAST LIMIT 1
), m AS (
  SELECT t.shipper_name, strftime(f.delivery_date, '%Y-%m') AS year_month, count(*) AS delivered_loads
  FROM fact_load f JOIN top t USING (shipper_id)
  WHERE f.is_delivered AND f.delivery_date IS NOT NULL GROUP BY ALL
)
SELECT shipper_name, year_month, delivered_loads,
  delivered_loads - lag(delivered_loads) OVER (ORDER BY year_month) AS change_from_previous
FROM m
"""

_GROWTH_SQL = """
, c AS (
  SELECT CAST(date_trunc('month', CAST(delivery_date AS DATE)) AS DATE) AS m, count(*) AS n
  FROM fact_load WHERE is_delivered AND delivery_date IS NOT NULL GROUP BY 1
), s AS (
  SELECT CAST(x AS DATE) AS m FROM (SELECT min(m) AS lo, max(m) AS hi FROM c) b,
    range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(x) WHERE b.lo IS NOT NULL
), f AS (
  SELECT s.m, coalesce(c.n, 0) AS delivered_loads FROM s LEFT JOIN c USING (m)
), g AS (
  SELECT m, delivered_loads, lag(delivered_loads, {lag}) OVER (ORDER BY m) AS previous_loads FROM f
)
SELECT strftime(m, '%Y-%m') AS year_month, delivered_loads, previous_loads,
  CASE WHEN previous_loads > 0 THEN 100.0 * (delivered_loads - previous_loads) / previous_loads END AS growth_pct
FROM g
"""

MONTHLY_GROWTH_SQL = _GROWTH_SQL.replace("{lag}", "1")
YEARLY_GROWTH_SQL = _GROWTH_SQL.replace("{lag}", "12")

PARTIAL_MONTH_COMPARE_SQL = """
, d AS (SELECT max(CAST(delivery_date AS DATE)) AS d FROM fact_load WHERE is_delivered AND delivery_date IS NOT NULL),
r AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS current_start, d AS current_end,
    CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS DATE) AS previous_start,
    CAST(d - INTERVAL 1 MONTH AS DATE) AS previous_end FROM d
), x AS (
  SELECT r.*,
    count_if(CAST(f.delivery_date AS DATE) BETWEEN current_start AND current_end) AS current_loads,
    count_if(CAST(f.delivery_date AS DATE) BETWEEN previous_start AND previous_end) AS previous_loads,
    CAST(coalesce(sum(f.book_price) FILTER (WHERE CAST(f.delivery_date AS DATE) BETWEEN current_start AND current_end), 0)
      AS DECIMAL(28, 2)) AS current_book_price,
    CAST(coalesce(sum(f.book_price) FILTER (WHERE CAST(f.delivery_date AS DATE) BETWEEN previous_start AND previous_end), 0)
      AS DECIMAL(28, 2)) AS previous_book_price
  FROM r LEFT JOIN fact_load f ON f.is_delivered GROUP BY ALL
)
SELECT current_start, current_end, previous_start, previous_end, current_loads, previous_loads,
  current_book_price, previous_book_price,
  CASE WHEN previous_loads > 0 THEN 100.0 * (current_loads - previous_loads) / previous_loads END AS loads_growth_pct
FROM x
"""

GOVERNED_AVERAGES_SQL = """
, v AS (
  SELECT l.pickup_state,
    CASE WHEN NOT f.price_analysis_exclude_flag AND f.book_price <> 0 THEN f.book_price END AS b,
    CASE WHEN NOT f.price_analysis_exclude_flag AND f.source_price <> 0 THEN f.source_price END AS s,
    CASE WHEN NOT f.price_analysis_exclude_flag AND f.pnl <> 0 THEN f.pnl END AS p,
    nullif(f.mileage, 0) AS m, f.mileage AS mileage
  FROM fact_load f JOIN dim_lane l USING (lane_id)
)
SELECT pickup_state,
  {mean_b} AS book_price_avg, round(quantile_cont(CAST(b * 100 AS DOUBLE), 0.5)) / 100 AS book_price_median,
  {mean_s} AS source_price_avg, round(quantile_cont(CAST(s * 100 AS DOUBLE), 0.5)) / 100 AS source_price_median,
  {mean_p} AS pnl_avg, round(quantile_cont(CAST(p * 100 AS DOUBLE), 0.5)) / 100 AS pnl_median,
  {mean_m} AS avg_mileage,
  CAST(sum(b) FILTER (WHERE mileage > 0) AS DOUBLE) / nullif(CAST(sum(mileage) FILTER (WHERE b IS NOT NULL AND mileage > 0) AS DOUBLE), 0)
    AS book_price_per_mile_ratio
FROM v GROUP BY pickup_state
""".format(
    mean_b=exact_mean_sql("b"), mean_s=exact_mean_sql("s"), mean_p=exact_mean_sql("p"), mean_m=exact_mean_sql("m")
)

LANE_SCORECARD_SQL = """
, lq AS (
  SELECT lane_id, count(*) AS loads_total,
    count_if(zero_entry_count > 0 OR date_order_flag_count > 0) AS err
  FROM int_loads WHERE NOT exclude_from_fact_flag GROUP BY lane_id
), f AS (
  SELECT lane_id, count(*) AS loads_total, count_if(is_delivered) AS delivered_loads,
    count_if(coalesce(load_was_cancelled, false)) AS cancelled_loads,
    CAST(sum(book_price) AS DECIMAL(28, 2)) AS total_book_price,
    CAST(sum(pnl) FILTER (WHERE is_delivered) AS DECIMAL(28, 2)) AS delivered_pnl,
    {governed} AS governed_avg_book_price,
    count(DISTINCT mileage) FILTER (WHERE load_was_cancelled = false AND mileage > 0) AS nv,
    max(mileage) FILTER (WHERE load_was_cancelled = false AND mileage > 0)
      - min(mileage) FILTER (WHERE load_was_cancelled = false AND mileage > 0) AS spread
  FROM fact_load GROUP BY lane_id
)
SELECT l.lane, f.loads_total, f.delivered_loads, f.cancelled_loads, f.total_book_price, f.delivered_pnl,
  f.governed_avg_book_price, round(100.0 * lq.err / lq.loads_total, 2) AS pct_loads_with_error,
  (f.nv > 1 AND coalesce(f.spread > 100, false)) AS mileage_spread_warning
FROM f JOIN lq USING (lane_id) JOIN dim_lane l USING (lane_id)
""".replace(
    "{governed}",
    exact_mean_sql("CASE WHEN NOT price_analysis_exclude_flag AND book_price <> 0 THEN book_price END"),
)

CARRIER_SCORECARD_SQL = """
, d AS (SELECT * FROM int_loads WHERE NOT exclude_from_fact_flag AND load_was_cancelled = false)
SELECT c.carrier_name, count(*) AS delivered_loads, CAST(sum(d.source_price) AS DECIMAL(28, 2)) AS total_source_price,
  (CAST(sum(d.carrier_rating) AS DOUBLE) / nullif(count(d.carrier_rating), 0)) AS avg_rating,
  100.0 * count_if(d.pickup_date <= d.pickup_appointment_time)
    / nullif(count_if(d.pickup_date IS NOT NULL AND d.pickup_appointment_time IS NOT NULL), 0) AS pickup_on_time_pct,
  100.0 * count_if(d.delivery_date <= d.delivery_appointment_time)
    / nullif(count_if(d.delivery_date IS NOT NULL AND d.delivery_appointment_time IS NOT NULL), 0) AS delivery_on_time_pct,
  100.0 * count_if(d.carrier_on_time_overall) / nullif(count(d.carrier_on_time_overall), 0) AS reported_on_time_pct
FROM d JOIN dim_carrier c USING (carrier_id) GROUP BY c.carrier_name
"""

LATEST_MONTH_EXPORT_SQL = """
, m AS (SELECT max(date_trunc('month', CAST(delivery_date AS DATE))) AS m FROM fact_load WHERE is_delivered)
SELECT f.load_id, s.shipper_name, f.delivery_date, l.pickup_city, l.pickup_state, l.delivery_city, l.delivery_state,
  f.book_price, c.carrier_name
FROM fact_load f, m
LEFT JOIN dim_shipper s ON s.shipper_id = f.shipper_id
LEFT JOIN dim_carrier c ON c.carrier_id = f.carrier_id
LEFT JOIN dim_lane l ON l.lane_id = f.lane_id
WHERE f.is_delivered AND date_trunc('month', CAST(f.delivery_date AS DATE)) = m.m
ORDER BY f.delivery_date, f.load_id
"""

CARRIER_ON_TIME_TREND_SQL = """
, d AS (
  SELECT * FROM int_loads
  WHERE NOT exclude_from_fact_flag AND load_was_cancelled = false AND delivery_date IS NOT NULL
), g AS (
  SELECT carrier_id, strftime(delivery_date, '%Y-%m') AS year_month, count(*) AS delivered_loads,
    100.0 * count_if(pickup_date <= pickup_appointment_time)
      / nullif(count_if(pickup_date IS NOT NULL AND pickup_appointment_time IS NOT NULL), 0) AS pickup_on_time_pct,
    100.0 * count_if(delivery_date <= delivery_appointment_time)
      / nullif(count_if(delivery_date IS NOT NULL AND delivery_appointment_time IS NOT NULL), 0) AS delivery_on_time_pct,
    100.0 * count_if(carrier_on_time_overall) / nullif(count(carrier_on_time_overall), 0) AS reported_on_time_pct
  FROM d GROUP BY ALL
)
SELECT c.carrier_name, g.year_month, g.delivered_loads, g.pickup_on_time_pct, g.delivery_on_time_pct,
  g.reported_on_time_pct, g.reported_on_time_pct - g.delivery_on_time_pct AS reported_minus_measured_pct
FROM g JOIN dim_carrier c USING (carrier_id)
"""

LANE_RATE_PER_MILE_TREND_SQL = """
SELECT l.lane, strftime(f.delivery_date, '%Y-%m') AS year_month, count(*) AS loads,
  round(quantile_cont(f.book_price_per_mile, 0.5), 4) AS median_book_price_per_mile
FROM fact_load f JOIN dim_lane l USING (lane_id)
WHERE f.is_delivered AND NOT f.price_analysis_exclude_flag AND f.book_price <> 0 AND f.mileage > 0
  AND f.delivery_date IS NOT NULL
GROUP BY ALL
"""
