"""Statistics expressions: exact percentiles, rounding and moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def to_cents(c: Column) -> Column:
    """A 2-decimal money or mileage value as whole cents (bigint).

    Percentiles are taken over cents so that interpolation between two cent
    values is exact in binary floating point (half a cent is representable).
    """
    return (c * 100).cast("long")


# Value ranges that ``variable_percentiles`` counts, per unit of the logarithm: each
# is 0.02 % wide, and all doubles together have under 6 million.
RANGES_PER_UNIT = 4096


def variable_percentiles(values: DataFrame, probs: list[float], keys: Sequence[str] = ()) -> DataFrame:
    """Exact, linearly interpolated percentiles of variables with many values.

    ``values`` has a ``name`` and a double ``v``; NULL values are left out.  Returns
    ``name``, the number ``n`` of its values and ``quantiles``, one for each of
    ``probs``, at position p * (n - 1).  With ``keys``, columns without NULL, it does so
    for each variable of each group.

    No task holds all distinct values, as the buffer of ``percentile`` does.  Rows are
    first counted in narrow ranges of the value.  Only in the few ranges that hold a
    wanted position are the values themselves counted and put in order."""
    group = [*keys, "name"]
    v, position = F.col("v"), lambda p: (F.col("total") - 1) * p
    wanted_probs = F.array(*map(F.lit, probs))
    values = values.where(v.isNotNull()).select(
        *group, v, F.floor(F.signum(v) * F.log1p(F.abs(v)) * RANGES_PER_UNIT).alias("range")
    )
    ranges = values.groupBy(*group, "range").agg(F.count("v").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*group).orderBy("range"))
    ranges = ranges.withColumns({"before": up_to - F.col("n"), "total": F.sum("n").over(Window.partitionBy(*group))})
    around = F.flatten(F.transform(wanted_probs, lambda p: F.array(F.floor(position(p)), F.ceil(position(p)))))
    ranks = F.filter(F.array_distinct(around), lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("n")))
    wanted = ranges.select(*group, "range", "before", "total", ranks.alias("ranks")).where(F.size("ranks") > 0)
    # At most two ranges for each variable and percentile are wanted: few without keys.
    inside = values.join(wanted if keys else F.broadcast(wanted), [*group, "range"])
    inside = inside.groupBy("v", *wanted.columns).agg(F.count("v").alias("n"))
    end = F.col("before") + F.sum("n").over(Window.partitionBy(*group, "range").orderBy("v"))
    held = inside.withColumn("end", end).select(
        *group, "total", "v", F.explode(F.filter("ranks", lambda r: (r >= F.col("end") - F.col("n")) & (r < F.col("end")))).alias("rank")
    )
    found = held.groupBy(*group, "total").agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))

    def between(p: Column) -> Column:
        at = position(p)
        low, high = F.floor(at), F.ceil(at)
        mixed = (high - at) * F.element_at("at", low) + (at - low) * F.element_at("at", high)
        return F.when(low == high, F.element_at("at", low)).otherwise(mixed)

    return found.select(*group, F.col("total").alias("n"), F.transform(wanted_probs, between).alias("quantiles"))


def group_medians(rows: DataFrame, keys: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """The exact median of each double in ``values`` per group of ``keys``, under its name;
    NULL values are left out, and groups without any value.  Keys are without NULL."""
    named = F.array(*(F.struct(F.lit(name).alias("name"), v.cast("double").alias("v")) for name, v in values.items()))
    medians = variable_percentiles(rows.select(*keys, F.inline(named)), [0.5], keys)
    own = lambda name: F.max(F.when(F.col("name") == name, F.col("quantiles")[0])).alias(name)
    return medians.groupBy(*keys).agg(*map(own, values))


def round_half_up(c: Column, scale: int) -> Column:
    """Rounds a double half away from zero on its exact binary value.

    Spark's ``round`` on a double rounds its shortest decimal text, so
    2.765 (stored as 2.76499...) would become 2.77; this rounds the stored
    value, as most engines and languages do, and gives 2.76."""
    f = 10.0**scale
    return F.signum(c) * F.floor(F.abs(c) * f + 0.5) / f


def nonzero_cents(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A row of ``name`` and ``v``, in whole cents, for each value of the money
    columns that is neither zero nor NULL."""
    cents = [F.struct(F.lit(c).alias("name"), to_cents(F.col(c)).cast("double").alias("v")) for c in columns]
    return df.select(F.inline(F.array(*cents))).where("v <> 0")


def median_cents_rounded(c: Column) -> Column:
    """Median of a 2-decimal column, rounded half away from zero to 2 decimals,
    as decimal(18,2).  Rounding happens in cents, where halves are exact."""
    cents = F.round(F.percentile(to_cents(c), 0.5), 0)
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def exact_percentile(c: Column, q) -> Column:
    """Exact linearly interpolated percentile of a double column."""
    return F.percentile(c, q)


def safe_pct(num: Column, den: Column, scale: int | None = None) -> Column:
    """100 * num / den as a double, NULL when den is 0 or NULL."""
    v = F.try_divide(num.cast("double") * 100.0, den.cast("double"))
    return round_half_up(v, scale) if scale is not None else v


def mean_round2(c: Column, sum_type: str = "decimal(28,2)") -> Column:
    """Mean of a decimal column rounded half away from zero to 2 decimals,
    computed in decimal arithmetic (NULL when there is no value).

    The sum and the count are narrowed to ``sum_type`` and decimal(12,0) so
    that Spark keeps at least 12 decimals in the quotient; with wider types
    it would cut the quotient to 6 decimals and round twice."""
    quotient = F.try_divide(F.sum(c).cast(sum_type), F.count(c).cast("decimal(12,0)"))
    return F.round(quotient, 2).cast("double")
