"""Measures and tables behind the business report.

The six measures are additive (sums and counts, with the mean kept as a sum
and a count), so every report table pre-aggregates the fact by surrogate key
and then rolls the partial results up through the small dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.flags import is_true
from lanewise.functions.stats import to_cents
MONEY_SUM = "decimal(28,2)"
MEASURES = ["delivered_loads", "cancelled_loads", "profit", "total_book_price", "total_source_price", "avg_book_price"]

# English three-letter month labels, January to December.
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def partial_measures() -> list[Column]:
    """Additive parts of the six measures."""
    return [
        F.count_if(F.col("is_delivered")).alias("__delivered"),
        F.count_if(is_true(F.col("load_was_cancelled"))).alias("__cancelled"),
        F.sum("pnl_calculated").alias("__profit"),
        F.sum("book_price").alias("__book"),
        F.sum("source_price").alias("__source"),
        F.count("book_price").alias("__book_n"),
    ]


def final_measures() -> list[Column]:
    """The six measures from partial parts (summing parts is exact)."""
    return [
        F.sum("__delivered").cast("long").alias("delivered_loads"),
        F.sum("__cancelled").cast("long").alias("cancelled_loads"),
        F.sum("__profit").cast(MONEY_SUM).alias("profit"),
        F.sum("__book").cast(MONEY_SUM).alias("total_book_price"),
        F.sum("__source").cast(MONEY_SUM).alias("total_source_price"),
        F.try_divide(F.sum("__book").cast("double"), F.sum("__book_n").cast("double")).alias("avg_book_price"),
    ]


def bi_measures(fact: DataFrame) -> DataFrame:
    """The six measures over all given fact rows: one row."""
    return fact.agg(*partial_measures()).agg(*final_measures())


def dimension_table(star, dimension: str) -> tuple[DataFrame | None, str, Column | None]:
    """(dimension table, fact key, attribute column) of a report dimension.
    Year and month come from the delivery date and need no table."""
    lane_attrs = {"lane", "pickup_state", "delivery_state", "pickup_city", "delivery_city", "lane_type"}
    if dimension in lane_attrs:
        return star.dim_lane.select("lane_id", dimension), "lane_id", F.col(dimension)
    if dimension == "carrier_name":
        return star.dim_carrier, "carrier_id", F.col("carrier_name")
    if dimension == "shipper_name":
        return star.dim_shipper, "shipper_id", F.col("shipper_name")
    if dimension == "equipment_type":
        return star.dim_equipment, "equipment_id", F.col("equipment_type")
    if dimension in ("year", "month"):
        fn = F.year if dimension == "year" else F.month
        return None, "", fn("delivery_date")
    raise ValueError(f"unknown report dimension: {dimension}")


def bi_ranking(star, dimension: str = "equipment_type", measure: str = "total_book_price") -> DataFrame:
    """The six measures per member of a dimension, best first by ``measure``.
    Fact rows whose key has no dimension row form one NULL group."""
    table, key, attr = dimension_table(star, dimension)
    if table is None:
        per = star.fact.groupBy(attr.alias(dimension)).agg(*partial_measures())
    else:
        per_key = star.fact.groupBy(key).agg(*partial_measures())
        per = per_key.join(table, key, "left").drop(key)
    out = per.groupBy(dimension).agg(*final_measures())
    return out.orderBy(F.col(measure).desc_nulls_last(), F.col(dimension).asc_nulls_last())


def bi_state_totals(star) -> DataFrame:
    """Book price and delivered loads by pickup state and by delivery state."""
    per_lane = star.fact.groupBy("lane_id").agg(
        F.sum("book_price").alias("__book"), F.count_if(F.col("is_delivered")).alias("__delivered")
    )
    lanes = per_lane.join(star.dim_lane, "lane_id")
    sides = []
    for side in ("pickup", "delivery"):
        sides.append(
            lanes.groupBy(F.col(f"{side}_state").alias("state"), F.col(f"{side}_state_name").alias("state_name"))
            .agg(
                F.sum("__book").cast(MONEY_SUM).alias("total_book_price"),
                F.sum("__delivered").cast("long").alias("delivered_loads"),
            )
            .select(F.lit(side).alias("side"), "state", "state_name", "total_book_price", "delivered_loads")
        )
    return sides[0].unionByName(sides[1])


def bi_monthly_series(fact: DataFrame, month_labels: list[str] = MONTH_LABELS) -> DataFrame:
    """Book price and delivered loads by delivery year and month in time
    order with a month label; rows without a delivery date form the last group."""
    labels = F.array(*[F.lit(x) for x in month_labels])
    return (
        fact.groupBy(F.year("delivery_date").alias("year"), F.month("delivery_date").alias("month"))
        .agg(
            F.sum("book_price").cast(MONEY_SUM).alias("total_book_price"),
            F.count_if(F.col("is_delivered")).alias("delivered_loads"),
        )
        .withColumn("month_label", F.when(F.col("month").isNotNull(), F.element_at(labels, F.col("month"))))
        .select("year", "month", "month_label", "total_book_price", "delivered_loads")
        .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
    )


def bi_reference_lines(series: DataFrame) -> DataFrame:
    """Mean, median and 90th percentile of the monthly book price totals."""
    s = series.where(F.col("year").isNotNull() & F.col("total_book_price").isNotNull())
    q = F.percentile(to_cents(F.col("total_book_price")), [0.5, 0.9])
    return s.agg(
        F.count(F.lit(1)).alias("months"),
        F.try_divide(F.sum("total_book_price").cast("double"), F.count("total_book_price").cast("double")).alias(
            "mean_total"
        ),
        q.alias("__q"),
    ).select(
        "months",
        "mean_total",
        (F.col("__q")[0] / 100.0).alias("median_total"),
        (F.col("__q")[1] / 100.0).alias("p90_total"),
    )


def _state_year_cells(star) -> DataFrame:
    f = star.fact.where(F.col("delivery_date").isNotNull())
    per = f.groupBy("lane_id", F.year("delivery_date").alias("year")).agg(F.sum("book_price").alias("__book"))
    return per.join(star.dim_lane.select("lane_id", "pickup_state"), "lane_id")


def bi_pivot(star, years: list[int] | None = None) -> DataFrame:
    """Total book price with pickup states in rows and delivery years in
    columns.  The years are discovered from the data (a small aggregate)
    unless given."""
    cells = _state_year_cells(star)
    if years is None:
        years = sorted(r.year for r in cells.select("year").distinct().collect())
    pivoted = cells.groupBy("pickup_state").pivot("year", years).agg(F.sum("__book").cast(MONEY_SUM))
    return pivoted.select("pickup_state", *[F.col(str(y)).cast(MONEY_SUM).alias(str(y)) for y in years])


def bi_subtotals(star) -> DataFrame:
    """Cells, row totals, column totals and the grand total of the matrix,
    computed with one cube over pre-aggregated cells."""
    cells = _state_year_cells(star)
    gid = F.grouping_id("pickup_state", "year")
    level = (
        F.when(gid == 0, F.lit("cell"))
        .when(gid == 1, F.lit("row_total"))
        .when(gid == 2, F.lit("column_total"))
        .otherwise(F.lit("grand_total"))
    )
    return cells.cube("pickup_state", "year").agg(
        level.alias("level"), F.sum("__book").cast(MONEY_SUM).alias("total_book_price")
    ).select("level", "pickup_state", F.col("year").cast("int").alias("year"), "total_book_price")


def bi_matrix(star, rows: Sequence[str], column: str | None = None, measure: str = "avg_book_price") -> DataFrame:
    """The report matrix with up to two row fields, a column field and all subtotals.

    Fields are those of ``dimension_table`` and the measure is one of MEASURES.
    ``row_depth`` tells how many row fields a level uses and ``column_depth``
    whether it uses the column field.  Members are text; a field that a level
    doesn't use is NULL, as is the unknown member.  Each value is computed from
    the loads of its group, not from other cells.  Fact rows without a delivery
    date are left out."""
    if len(rows) > 2 or measure not in MEASURES:
        raise ValueError(f"a matrix takes at most two row fields and one of the measures {MEASURES}")
    fields = {f"row_{n}": field for n, field in enumerate(rows, 1)} | ({"column_1": column} if column else {})
    found = {name: dimension_table(star, field) for name, field in fields.items()}
    keys = {key: F.col(key) for table, key, _ in found.values() if table is not None}
    dates = {name: attr.alias(name) for name, (table, _, attr) in found.items() if table is None}
    cells = star.fact.where(F.col("delivery_date").isNotNull()).groupBy(*keys.values(), *dates.values())
    cells = cells.agg(*partial_measures(), F.count(F.lit(1)).alias("n")).where("n > 0")
    for name, (table, key, attr) in found.items():
        if table is not None:
            cells = cells.join(table.select(key, attr.alias(name)), key, "left")

    def member(name: str, used: bool) -> Column:
        return (F.col(name) if used else F.lit(None)).cast("string").alias(name)

    levels = [
        F.struct(
            F.lit(depth).alias("row_depth"),
            F.lit(across).alias("column_depth"),
            member("row_1", depth >= 1),
            member("row_2", depth >= 2),
            member("column_1", across == 1),
        )
        for depth in range(len(rows) + 1)
        for across in range(2 if column else 1)
    ]
    parts = [c for c in cells.columns if c.startswith("__")]
    members = ["row_depth", "column_depth", "row_1", "row_2", "column_1"]
    totals = cells.select(*parts, F.inline(F.array(*levels))).groupBy(*members).agg(*final_measures())
    return totals.select(*members, F.col(measure).cast("double").alias("value"))


def bi_date_hierarchy(fact: DataFrame, milestone: str = "delivery_date") -> DataFrame:
    """Delivered loads by year, quarter, month and day over a calendar padded
    to whole years, with every level of the drill-down (a rollup)."""
    day = F.to_date(milestone)
    span = fact.agg(F.min(F.year(day)).alias("y0"), F.max(F.year(day)).alias("y1"))
    cal = span.where(F.col("y0").isNotNull()).select(
        F.explode(
            F.sequence(F.make_date("y0", F.lit(1), F.lit(1)), F.make_date("y1", F.lit(12), F.lit(31)), F.expr("interval 1 day"))
        ).alias("day")
    )
    per_day = (
        fact.where(F.col("is_delivered") & F.col(milestone).isNotNull())
        .groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    days = cal.join(per_day, "day", "left").select(
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        "day",
        F.coalesce("__n", F.lit(0)).alias("__n"),
    )
    gid = F.grouping_id("year", "quarter", "month", "day")
    level = (
        F.when(gid == 0, F.lit("day"))
        .when(gid == 1, F.lit("month"))
        .when(gid == 3, F.lit("quarter"))
        .when(gid == 7, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    return days.rollup("year", "quarter", "month", "day").agg(
        level.alias("level"), F.sum("__n").cast("long").alias("delivered_loads")
    ).select("level", "year", "quarter", "month", "day", "delivered_loads")


def bi_slice(star, filters: dict[str, list]) -> DataFrame:
    """The six measures over fact rows passing every filter.  Dimension
    filters become semi joins with the matching keys of the (small)
    dimension; year and month filters apply to the delivery date, so rows
    without one fail them."""
    rows = star.fact
    for dimension, values in filters.items():
        table, key, attr = dimension_table(star, dimension)
        wanted = [v for v in values if v is not None]
        match = attr.isin(wanted)
        if len(wanted) < len(values):
            match = match | attr.isNull()
        if table is None:
            rows = rows.where(is_true(match))
        else:
            keys = table.where(is_true(match)).select(key)
            rows = rows.join(keys, key, "left_semi")
    return bi_measures(rows)


# Expected-result SQL (DuckDB), final SELECTs over the star's common table expressions.

_MEASURES_SQL = """count_if(is_delivered) AS delivered_loads,
  count_if(coalesce(load_was_cancelled, false)) AS cancelled_loads,
  CAST(sum(pnl_calculated) AS DECIMAL(28, 2)) AS profit,
  CAST(sum(book_price) AS DECIMAL(28, 2)) AS total_book_price,
  CAST(sum(source_price) AS DECIMAL(28, 2)) AS total_source_price,
  (CAST(sum(book_price) AS DOUBLE) / nullif(count(book_price), 0)) AS avg_book_price"""

BI_MEASURES_TOTAL_SQL = f"SELECT {_MEASURES_SQL} FROM fact_load"

BI_RANKING_SQL = f"""
SELECT e.equipment_type, {_MEASURES_SQL.replace('is_delivered', 'f.is_delivered')}
FROM fact_load f LEFT JOIN dim_equipment e USING (equipment_id) GROUP BY e.equipment_type
"""

BI_STATE_TOTALS_SQL = """
SELECT 'pickup' AS side, l.pickup_state AS state, l.pickup_state_name AS state_name,
  CAST(sum(f.book_price) AS DECIMAL(28, 2)) AS total_book_price, count_if(f.is_delivered) AS delivered_loads
FROM fact_load f JOIN dim_lane l USING (lane_id) GROUP BY ALL
UNION ALL
SELECT 'delivery', l.delivery_state, l.delivery_state_name,
  CAST(sum(f.book_price) AS DECIMAL(28, 2)), count_if(f.is_delivered)
FROM fact_load f JOIN dim_lane l USING (lane_id) GROUP BY ALL
"""

BI_MONTHLY_SERIES_SQL = """
SELECT CAST(year(delivery_date) AS INTEGER) AS year, CAST(month(delivery_date) AS INTEGER) AS month,
  ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month(delivery_date)] AS month_label,
  CAST(sum(book_price) AS DECIMAL(28, 2)) AS total_book_price, count_if(is_delivered) AS delivered_loads
FROM fact_load GROUP BY ALL
"""

BI_REFERENCE_LINES_SQL = """
, s AS (
  SELECT year(delivery_date) AS y, month(delivery_date) AS m, sum(book_price) AS t
  FROM fact_load WHERE delivery_date IS NOT NULL GROUP BY ALL
)
SELECT count(*) AS months, (CAST(sum(t) AS DOUBLE) / nullif(count(t), 0)) AS mean_total,
  quantile_cont(CAST(t * 100 AS DOUBLE), 0.5) / 100 AS median_total,
  quantile_cont(CAST(t * 100 AS DOUBLE), 0.9) / 100 AS p90_total
FROM s WHERE t IS NOT NULL
"""

BI_PIVOT_SQL = """
SELECT l.pickup_state,
  CAST(sum(f.book_price) FILTER (WHERE year(f.delivery_date) = 2023) AS DECIMAL(28, 2)) AS "2023",
  CAST(sum(f.book_price) FILTER (WHERE year(f.delivery_date) = 2024) AS DECIMAL(28, 2)) AS "2024",
  CAST(sum(f.book_price) FILTER (WHERE year(f.delivery_date) = 2025) AS DECIMAL(28, 2)) AS "2025"
FROM fact_load f JOIN dim_lane l USING (lane_id)
WHERE f.delivery_date IS NOT NULL GROUP BY l.pickup_state
"""

BI_SUBTOTALS_SQL = """
, c AS (
  SELECT l.pickup_state, CAST(year(f.delivery_date) AS INTEGER) AS year, f.book_price
  FROM fact_load f JOIN dim_lane l USING (lane_id) WHERE f.delivery_date IS NOT NULL
)
SELECT 'cell' AS level, pickup_state, year, CAST(sum(book_price) AS DECIMAL(28, 2)) AS total_book_price
FROM c GROUP BY pickup_state, year
UNION ALL SELECT 'row_total', pickup_state, NULL, CAST(sum(book_price) AS DECIMAL(28, 2)) FROM c GROUP BY pickup_state
UNION ALL SELECT 'column_total', NULL, year, CAST(sum(book_price) AS DECIMAL(28, 2)) FROM c GROUP BY year
UNION ALL SELECT 'grand_total', NULL, NULL, CAST(sum(book_price) AS DECIMAL(28, 2)) FROM c
"""

BI_DATE_HIERARCHY_SQL = """
, span AS (SELECT min(year(delivery_date)) AS y0, max(year(delivery_date)) AS y1 FROM fact_load),
cal AS (
  SELECT CAST(d AS DATE) AS day FROM span, range(make_date(y0, 1, 1), make_date(y1, 12, 31) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  WHERE y0 IS NOT NULL
), per_day AS (
  SELECT CAST(delivery_date AS DATE) AS day, count(*) AS n FROM fact_load
  WHERE is_delivered AND delivery_date IS NOT NULL GROUP BY 1
), days AS (
  SELECT CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter,
    CAST(month(day) AS INTEGER) AS month, day, coalesce(n, 0) AS n
  FROM cal LEFT JOIN per_day USING (day)
)
SELECT 'day' AS level, year, quarter, month, day, sum(n) AS delivered_loads FROM days GROUP BY ALL
UNION ALL SELECT 'month', year, quarter, month, NULL, sum(n) FROM days GROUP BY ALL
UNION ALL SELECT 'quarter', year, quarter, NULL, NULL, sum(n) FROM days GROUP BY ALL
UNION ALL SELECT 'year', year, NULL, NULL, NULL, sum(n) FROM days GROUP BY ALL
UNION ALL SELECT 'all', NULL, NULL, NULL, NULL, sum(n) FROM days
"""

BI_SLICE_SQL = f"""
, top AS (
  SELECT s.shipper_name FROM fact_load f JOIN dim_shipper s USING (shipper_id)
  GROUP BY s.shipper_name ORDER BY count(*) DESC, s.shipper_name ASC NULLS LAST LIMIT 1
)
SELECT {_MEASURES_SQL.replace('is_delivered', 'f.is_delivered')}
FROM fact_load f JOIN dim_shipper s USING (shipper_id)
WHERE s.shipper_name IS NOT DISTINCT FROM (SELECT shipper_name FROM top)
  AND year(f.delivery_date) = 2024 AND month(f.delivery_date) IN (1, 2, 3)
"""
