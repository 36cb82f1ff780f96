"""Price estimates for quotes, learned from past loads.

The model is a small table of medians that can be saved and used again: the book price
per mile in each band of mileage, how far each lane and shipper usually lies from it,
and the median price of each lane for loads of unknown mileage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.operators.questions import delivered

#: Bands of mileage per unit of its logarithm: each is about 13 % wide.
BANDS_PER_UNIT = 8
#: Loads from which a band's own median is used, and the weight of "no difference",
#: in loads, beside the differences seen on a lane or for a shipper.
LEAST_LOADS, PRIOR_LOADS = 20, 10
ACCURACY = 10_000


def known_mileage() -> Column:
    """Positive mileage as reported; a mileage taken from other loads doesn't count."""
    return F.when((F.col("mileage") > 0) & ~F.col("mileage_imputed_flag"), F.col("mileage").cast("double"))


def mileage_band() -> Column:
    return F.floor(F.log(known_mileage()) * BANDS_PER_UNIT).cast("string")


def usable_price() -> Column:
    """Whether a load's book price can teach, or be compared with its estimate."""
    return F.coalesce((F.col("book_price") > 0) & ~F.col("price_analysis_exclude_flag"), F.lit(False))


def medians(rows: DataFrame, kind: str, key: Column, value: Column) -> DataFrame:
    """``kind``, ``key``, ``loads`` and their median ``value``.  The sketch behind it is
    of bounded size, so a busy lane needs no more memory than a quiet one."""
    rows = rows.select(key.cast("string").alias("key"), value.alias("value")).dropna()
    return rows.groupBy(F.lit(kind).alias("kind"), "key").agg(
        F.count("value").alias("loads"), F.percentile_approx("value", 0.5, ACCURACY).alias("value")
    )


def learn_prices(teaching: DataFrame) -> DataFrame:
    """The price model as a table of ``kind``, ``key``, ``loads`` and ``value``."""
    rows = teaching.where(usable_price()).withColumn("price", F.col("book_price").cast("double"))
    rate = F.col("price") / known_mileage()
    every = F.lit("all")
    rates = medians(rows, "rate", every, rate).union(medians(rows, "band", mileage_band(), rate).where(F.col("loads") >= LEAST_LOADS))
    off = F.log(F.col("price") / estimate_by_mileage())
    compared = with_model(rows, rates, {"rate": every, "band": mileage_band()})
    differences = medians(compared, "lane", F.col("lane_id"), off).union(medians(compared, "shipper", F.col("shipper_id"), off))
    shrunk = F.col("value") * F.col("loads") / (F.col("loads") + PRIOR_LOADS)
    prices = medians(rows, "price", every, F.col("price")).union(medians(rows, "lane_price", F.col("lane_id"), F.col("price")))
    return rates.union(differences.withColumn("value", shrunk)).union(prices)


def with_model(loads: DataFrame, model: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Adds the model's value of each kind to the loads, NULL where it has none."""
    for kind, key in keys.items():
        own = model.where(F.col("kind") == kind).select(F.col("key").alias(f"{kind}_key"), F.col("value").alias(f"{kind}_value"))
        loads = loads.join(own, key.cast("string") == F.col(f"{kind}_key"), "left").drop(f"{kind}_key")
    return loads


def estimate_by_mileage() -> Column:
    return known_mileage() * F.coalesce("band_value", "rate_value")


def estimate_prices(loads: DataFrame, model: DataFrame) -> DataFrame:
    """Adds ``estimated_book_price``.  Loads of unknown mileage get their lane's median
    price, or that of all loads; without any teaching price it is NULL."""
    every = F.lit("all")
    keys = {
        "rate": every,
        "band": mileage_band(),
        "lane": F.col("lane_id"),
        "shipper": F.col("shipper_id"),
        "price": every,
        "lane_price": F.col("lane_id"),
    }
    difference = F.coalesce("lane_value", F.lit(0.0)) + F.coalesce("shipper_value", F.lit(0.0))
    estimate = F.coalesce(estimate_by_mileage() * F.exp(difference), "lane_price_value", "price_value")
    return with_model(loads, model, keys).withColumn("estimated_book_price", estimate)


def quoted_loads(fact: DataFrame) -> DataFrame:
    return delivered(fact).where(F.col("quote_date").isNotNull())


def price_estimates(loads: DataFrame, model: DataFrame) -> DataFrame:
    """Actual and estimated book price of each load."""
    return estimate_prices(loads, model).select(
        "load_id", "quote_date", "book_price", usable_price().alias("price_usable"), "estimated_book_price"
    )
