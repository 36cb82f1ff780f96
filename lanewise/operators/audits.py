"""Audit reports over the intermediate layer and the star.

Per-lane statistics group by the lane key first and attach the lane label
afterwards.  Exact medians count value ranges first, so that no task holds
all prices of a busy lane.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegerType, LongType, StringType

from lanewise.config import DEFAULT_CONFIG, PipelineConfig
from lanewise.functions.flags import is_false, is_true, milestone_order_flags
from lanewise.functions.stats import group_medians, mean_round2, round_half_up, safe_pct, to_cents
from lanewise.functions.text import blank, money_text, trim_whitespace
from lanewise.operators.marts import FACT_COLUMNS
from lanewise.operators.questions import mean
from lanewise.schemas import PRICE_METRICS

# Columns that are often empty or zero in a sound export.
OFTEN_EMPTY_COLUMNS = ["carrier_rating", "carrier_dropped_us_count", "sourcing_channel"]

LANE_STAT_METRICS = [
    ("book_price", "book_price", "book_price_outlier_flag", True),
    ("source_price", "source_price", "source_price_outlier_flag", True),
    ("pnl", "pnl", "pnl_outlier_flag", True),
    ("book_per_mile", "book_price_per_mile", "book_price_outlier_flag", False),
]


def nonzero(value: Column) -> Column:
    return F.when(value != 0, value)


def nonzero_stats(value: Column, name: str, money: bool) -> list[Column]:
    """n, min, max and mean (rounded to 2 decimals) of the values of ``value`` that are
    not NULL and not 0.  ``value`` must already be NULL where a row is masked."""
    v = nonzero(value)
    # The mean of a double metric is taken over 12-decimal values, so the sum is exact
    # and does not depend on the order rows are added in.
    mean_ = mean_round2(v) if money else mean_round2(v.cast("decimal(38,12)"), "decimal(30,12)")
    return [
        F.count(v).alias(f"{name}_n"),
        F.min(v).cast("double").alias(f"{name}_min"),
        F.max(v).cast("double").alias(f"{name}_max"),
        mean_.alias(f"{name}_avg"),
    ]


def lane_price_stats(fact: DataFrame, dim_lane: DataFrame, mode: str = "include") -> DataFrame:
    """Per lane: all fact loads, and price statistics of loads not excluded
    from price analysis, ignoring zeros and NULLs.  In mode 'exclude' each
    metric also leaves out its outliers (per-mile uses the book flag)."""
    aggs, medians, columns = [F.count(F.lit(1)).alias("loads_total")], {}, ["lane", "loads_total"]
    for name, col, flag, money in LANE_STAT_METRICS:
        keep = ~F.col("price_analysis_exclude_flag")
        if mode == "exclude":
            keep = keep & ~F.col(flag)
        value = F.when(keep, F.col(col))
        aggs += nonzero_stats(value, name, money)
        # Halves of cents are exact, so money is rounded in cents.
        medians[f"{name}_median"] = nonzero(to_cents(value) if money else value)
        columns += [f"{name}_{stat}" for stat in ("n", "min", "max", "avg", "median")]
    per_lane = fact.groupBy("lane_id").agg(*aggs).join(group_medians(fact, ["lane_id"], medians), "lane_id", "left")
    for name, _, _, money in LANE_STAT_METRICS:
        median = F.col(f"{name}_median")
        per_lane = per_lane.withColumn(f"{name}_median", F.round(median, 0) / 100.0 if money else round_half_up(median, 2))
    return per_lane.join(dim_lane.select("lane_id", "lane"), "lane_id").select(*columns).orderBy(
        F.col("loads_total").desc(), F.col("lane")
    )


def lane_quality_summary(loads: DataFrame, dim_lane: DataFrame) -> DataFrame:
    """Per lane over fact loads: zero entries, imputation and milestone-order
    problems, and the share of loads with any of them."""
    f = loads.where(~F.col("exclude_from_fact_flag"))
    zb, zs, zp, zm = (
        F.col("zero_book_price_flag"),
        F.col("zero_source_price_flag"),
        F.col("zero_pnl_flag"),
        F.col("zero_mileage_flag"),
    )
    per_lane = f.groupBy("lane_id").agg(
        F.count(F.lit(1)).alias("loads_total"),
        F.count_if(zb).alias("zero_book_price"),
        F.count_if(zs).alias("zero_source_price"),
        F.count_if(zp).alias("zero_pnl"),
        F.count_if(zm).alias("zero_mileage"),
        F.count_if(F.col("mileage_imputed_flag")).alias("mileage_imputed"),
        F.count_if(F.col("mileage_unresolved_flag")).alias("mileage_unresolved"),
        F.sum("zero_entry_count").cast("long").alias("zero_entries_total"),
        F.sum("date_order_flag_count").cast("long").alias("date_order_mismatches_total"),
        F.count_if((F.col("zero_entry_count") > 0) | (F.col("date_order_flag_count") > 0)).alias(
            "loads_with_any_error"
        ),
    )
    return (
        per_lane.join(dim_lane.select("lane_id", "lane"), "lane_id")
        .withColumn("pct_loads_with_error", safe_pct(F.col("loads_with_any_error"), F.col("loads_total"), 2))
        .select(
            "lane",
            "loads_total",
            "zero_book_price",
            "zero_source_price",
            "zero_pnl",
            "zero_mileage",
            "mileage_imputed",
            "mileage_unresolved",
            "zero_entries_total",
            "date_order_mismatches_total",
            "loads_with_any_error",
            "pct_loads_with_error",
        )
        .orderBy(F.col("loads_with_any_error").desc(), F.col("loads_total").desc(), F.col("lane"))
    )


def lane_date_mistakes(fact: DataFrame, dim_lane: DataFrame) -> DataFrame:
    """Per lane: its fact loads, and how many have each of the ten mistakes in the order
    of milestones.  A load counts for every mistake that it has."""
    mistakes = [F.count_if(flag).alias(name) for name, flag in milestone_order_flags().items()]
    per_lane = fact.groupBy("lane_id").agg(F.count(F.lit(1)).alias("loads_total"), *mistakes)
    labelled = per_lane.join(dim_lane.select("lane_id", "lane"), "lane_id").drop("lane_id")
    # Lanes whose cities differ in their cleaned parts only can have one label.
    sums = [F.sum(c).alias(c) for c in labelled.columns if c != "lane"]
    return labelled.groupBy("lane").agg(*sums).orderBy("lane")


def mileage_values_per_group(
    df: DataFrame, key: str, value: str, zero_is_value: bool, n_values_type: str = "long"
) -> DataFrame:
    """Distinct mileage values of each group with their frequencies.

    Counts per (group, value) first, then gathers only the distinct values of
    each group; a hot group contributes one row per distinct value, never one
    per load.  With ``zero_is_value`` false, zero is counted in ``total_count``
    and ``has_zero`` but left out of the value list and the spread."""
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("__cnt"))
    v = F.col(value)
    listed = v if zero_is_value else F.when(v != 0, v)
    entry = F.when(listed.isNotNull(), F.struct(money_text(v).alias("k"), F.col("__cnt").alias("v")))
    return pairs.groupBy(key).agg(
        F.array_sort(F.collect_list(listed)).alias("mileage_values"),
        F.count(listed).cast(n_values_type).alias("n_values"),
        F.map_from_entries(F.collect_list(entry)).alias("value_counts"),
        F.sum("__cnt").cast("long").alias("total_count"),
        F.bool_or(v == 0).alias("has_zero"),
        (F.max(listed) - F.min(listed)).cast("decimal(18,2)").alias("spread"),
    )


def lane_mileage_values(fact: DataFrame, dim_lane: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Fact lanes whose active loads carry several non-zero mileages spread
    by more than the threshold, with values and frequencies."""
    active = fact.where(is_false(F.col("load_was_cancelled")) & F.col("mileage").isNotNull())
    per_lane = mileage_values_per_group(active, "lane_id", "mileage", zero_is_value=False)
    return (
        per_lane.where((F.col("n_values") > 1) & (F.col("spread") > threshold))
        .join(dim_lane.select("lane_id", "lane"), "lane_id")
        .select("lane", "mileage_values", "n_values", "value_counts", "total_count", "has_zero", "spread")
        .orderBy(F.col("spread").desc(), F.col("lane"))
    )


def raw_lane_mileage_spread(raw: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Raw lanes whose mileage takes several values spread beyond the
    threshold.  Exact repeated lines are dropped first; lanes are compared on white-space-trimmed text;
    a NULL cancelled flag counts as active."""
    counted = raw.dropDuplicates().where((F.col("mileage") > 0) & ~is_true(F.col("load_was_cancelled"))).select(
        trim_whitespace(F.col("lane")).alias("lane"), "mileage"
    )
    pairs = counted.groupBy("lane", "mileage").agg(F.count(F.lit(1)).alias("__cnt"))
    entry = F.struct(money_text(F.col("mileage")).alias("k"), F.col("__cnt").alias("v"))
    per_lane = pairs.groupBy("lane").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min("mileage").alias("min_mileage"),
        F.max("mileage").alias("max_mileage"),
        F.map_from_entries(F.collect_list(entry)).alias("value_counts"),
    )
    return (
        per_lane.withColumn("spread", (F.col("max_mileage") - F.col("min_mileage")).cast("decimal(18,2)"))
        .where((F.col("n_values") > 1) & (F.col("spread") > threshold))
        .select("lane", "n_values", "min_mileage", "max_mileage", "spread", "value_counts")
        .orderBy(F.col("spread").desc(), F.col("lane").asc_nulls_last())
    )


ANY_REASON = "any reason (distinct loads)"


def exclusions_by_reason(loads: DataFrame) -> DataFrame:
    """Excluded loads per reason, plus the number of distinct excluded loads."""
    per_reason = (
        loads.select(F.explode("fact_exclusion_reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("excluded_loads"))
    )
    total = loads.agg(F.count_if(F.col("exclude_from_fact_flag")).alias("excluded_loads")).select(
        F.lit(ANY_REASON).alias("reason"), "excluded_loads"
    )
    return per_reason.unionByName(total)


def price_outlier_list(fact: DataFrame, dim_lane: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row per flagged fact load and metric with value, bounds, side,
    count and lane, in one scan of the fact (no union of per-metric scans)."""
    flagged = fact.where(F.col("book_price_outlier_flag") | F.col("source_price_outlier_flag") | F.col("pnl_outlier_flag"))
    per_metric = flagged.select(
        "load_id",
        "lane_id",
        "load_was_cancelled",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col(m).cast("decimal(18,2)").alias("value"),
                        F.col(f"{m}_outlier_flag").alias("flag"),
                    )
                    for m in PRICE_METRICS
                ]
            )
        ),
    ).where("flag")
    b = bounds.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("__metric"),
                        F.col(f"{m}_lower").alias("lower_bound"),
                        F.col(f"{m}_upper").alias("upper_bound"),
                        F.col(f"{m}_n").alias("n"),
                    )
                    for m in PRICE_METRICS
                ]
            )
        )
    )
    return (
        per_metric.join(F.broadcast(b), F.col("metric") == F.col("__metric"))
        .join(dim_lane.select("lane_id", "lane"), "lane_id", "left")
        .select(
            "metric",
            "load_id",
            "value",
            "lower_bound",
            "upper_bound",
            F.when(F.col("value") < F.col("lower_bound"), F.lit("below")).otherwise(F.lit("above")).alias("side"),
            "n",
            "lane",
            "load_was_cancelled",
        )
        .orderBy("metric", "side", F.abs(F.col("value")).desc(), "load_id")
    )


def row_problems(df: DataFrame, id_col: str = "load_id", exclude: Collection[str] = ()) -> DataFrame:
    """Per row, the columns that are NULL ('c:null'), blank text after
    trimming spaces ('c:blank') or numeric zero ('c:zero'), in schema order;
    rows with problems only, most problems first.  Booleans are never blank
    or zero.  Columns named in ``exclude`` are left out of the report."""
    checks = [F.lit(None).cast("string")]
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        c, name, t = F.col(field.name), field.name, field.dataType
        checks.append(F.when(c.isNull(), F.lit(f"{name}:null")))
        if isinstance(t, StringType):
            checks.append(F.when(blank(c), F.lit(f"{name}:blank")))
        elif isinstance(t, (DecimalType, DoubleType, FloatType, IntegerType, LongType)):
            checks.append(F.when(c == 0, F.lit(f"{name}:zero")))
    problems = F.array_compact(F.array(*checks))
    return (
        df.select(F.col(id_col).alias("load_id"), problems.alias("problem_columns"))
        .withColumn("n_problems", F.size("problem_columns").cast("int"))
        .where(F.col("n_problems") > 0)
        .orderBy(F.col("n_problems").desc(), F.col("load_id").asc_nulls_last())
    )


def quality_trend(staged: DataFrame) -> DataFrame:
    """Share of loads that fail each quality rule per quote month, and over all
    earlier months together.  Loads without a quote date form one group, which
    no other month is compared with."""
    rules = {
        "dup_id": F.col("dup_id_copies") > 1,
        "lane_format_invalid": F.col("lane_format_invalid_flag"),
        "price_analysis_exclude": F.col("price_analysis_exclude_flag"),
        "pnl_mismatch": F.col("pnl_mismatch_flag"),
        "date_order": F.col("date_order_flag_count") > 0,
        "pickup_after_delivery": F.col("pickup_date") > F.col("delivery_date"),
        "zero_mileage": F.col("mileage") == 0,
    }
    months = staged.groupBy(F.date_format(F.to_date("quote_date"), "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("loads"), *[F.count_if(fails).alias(rule) for rule, fails in rules.items()]
    )
    per_rule = months.select(
        "year_month",
        "loads",
        F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("failing")) for rule in rules])),
    )
    # The windows hold one row per month, however many loads there are.
    dated = F.col("year_month").isNotNull()
    earlier = Window.partitionBy("rule", dated).orderBy("year_month").rowsBetween(Window.unboundedPreceding, -1)
    return per_rule.select(
        "year_month",
        "rule",
        "loads",
        "failing",
        (100 * F.col("failing") / F.col("loads")).alias("failing_pct"),
        (100 * F.sum("failing").over(earlier) / F.sum("loads").over(earlier)).alias("earlier_pct"),
    )


# Expected-result SQL (DuckDB), final SELECTs over the star's common table expressions.


def _lane_stats_sql(mode: str) -> str:
    from lanewise.operators.questions import exact_mean_sql

    cols = []
    for name, col, flag, money in LANE_STAT_METRICS:
        keep = "NOT f.price_analysis_exclude_flag" + (f" AND NOT f.{flag}" if mode == "exclude" else "")
        v = f"CASE WHEN {keep} AND f.{col} <> 0 THEN f.{col} END"
        if money:
            avg = exact_mean_sql(v)
            median = f"round(quantile_cont(CAST(({v}) * 100 AS DOUBLE), 0.5)) / 100"
        else:
            # Each double taken at 12 decimals from its shortest text, as Spark's cast does.
            scaled = f"CAST(sum(CAST(CAST({v} AS VARCHAR) AS DECIMAL(38, 12))) * 1000000000000 AS HUGEINT)"
            n = f"count({v})"
            avg = (
                f"(CASE WHEN {n} > 0 THEN sign({scaled}) * ((2 * abs({scaled}) + {n} * 10000000000) "
                f"// (2 * {n} * 10000000000)) / 100.0 END)"
            )
            median = f"round(quantile_cont({v}, 0.5), 2)"
        cols.append(
            f"count({v}) AS {name}_n, CAST(min({v}) AS DOUBLE) AS {name}_min, CAST(max({v}) AS DOUBLE) AS {name}_max, "
            f"{avg} AS {name}_avg, {median} AS {name}_median"
        )
    return (
        "SELECT l.lane, count(*) AS loads_total, "
        + ", ".join(cols)
        + " FROM fact_load f JOIN dim_lane l USING (lane_id) GROUP BY l.lane"
    )


LANE_PRICE_STATS_SQL = _lane_stats_sql("include")
LANE_PRICE_STATS_WITHOUT_OUTLIERS_SQL = _lane_stats_sql("exclude")

EXCLUSIONS_BY_REASON_SQL = """
SELECT reason, count(*) AS excluded_loads FROM (SELECT unnest(fact_exclusion_reasons) AS reason FROM int_loads)
GROUP BY reason
UNION ALL
SELECT 'any reason (distinct loads)', count_if(exclude_from_fact_flag) FROM int_loads
"""

RAW_LANE_MILEAGE_SPREAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM loads_raw),
c AS (
  SELECT regexp_replace(lane, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS lane, mileage FROM d
  WHERE mileage > 0 AND load_was_cancelled IS NOT TRUE
), p AS (SELECT lane, mileage, count(*) AS cnt FROM c GROUP BY ALL)
SELECT lane, count(*) AS n_values, min(mileage) AS min_mileage, max(mileage) AS max_mileage,
  CAST(max(mileage) - min(mileage) AS DECIMAL(18, 2)) AS spread,
  map_from_entries(list(struct_pack(k := CAST(mileage AS VARCHAR), v := cnt))) AS value_counts
FROM p GROUP BY lane HAVING count(*) > 1 AND max(mileage) - min(mileage) > 100
"""


def _row_problems_sql(table: str, fields: list[tuple[str, str]], id_col: str = "load_id") -> str:
    items = []
    for name, kind in fields:
        items.append(f"CASE WHEN {name} IS NULL THEN '{name}:null' END")
        if kind == "text":
            items.append(f"CASE WHEN trim({name}) = '' THEN '{name}:blank' END")
        elif kind == "number":
            items.append(f"CASE WHEN {name} = 0 THEN '{name}:zero' END")
    arr = "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"
    return (
        f"SELECT {id_col} AS load_id, p AS problem_columns, CAST(len(p) AS INTEGER) AS n_problems "
        f"FROM (SELECT {id_col}, {arr} AS p FROM {table}) WHERE len(p) > 0"
    )


def _kind(t: str) -> str:
    if t == "string":
        return "text"
    if t.startswith("decimal") or t in ("double", "int", "bigint"):
        return "number"
    return "other"


def _raw_fields() -> list[tuple[str, str]]:
    from lanewise.schemas import RAW_FIELDS

    return [(n, _kind(t.simpleString())) for n, t in RAW_FIELDS]


FACT_FIELD_KINDS = [
    (c, "text") if c in ("load_id", "shipper_id", "carrier_id", "lane_id", "equipment_id", "sourcing_channel")
    else (c, "number") if c in (
        "book_price", "source_price", "pnl", "pnl_calculated", "mileage", "book_price_per_mile", "zero_entry_count"
    )
    else (c, "other")
    for c in FACT_COLUMNS
]

ROW_PROBLEMS_RAW_SQL = _row_problems_sql("loads_raw", _raw_fields())
ROW_PROBLEMS_FACT_SQL = _row_problems_sql("fact_load", FACT_FIELD_KINDS)
