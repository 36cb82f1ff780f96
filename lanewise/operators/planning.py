"""Planning reports over the published star: which load a truck can take on next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.keys import surrogate_key
from lanewise.operators.questions import delivered

#: In what turn a day's events of the same time come, when read from the last to the first.
UNTIL, PICKUP, FROM = 0, 1, 2


def next_load_options(fact: DataFrame, dim_lane: DataFrame, dim_equipment: DataFrame) -> DataFrame:
    """For each delivered load, the delivered loads picked up in its delivery city
    with the same equipment, from its delivery to 24 hours later: their number and
    the earliest of them (the smallest ``load_id`` of several).

    Loads are not compared in pairs, which would be many in a busy city.  The 24
    hours cover the rest of the delivery day and the start of the next.  So each load
    asks both days of its place, where running counts over the pickups, from the last
    one back, give the answers.  A task holds one day of a city, however busy the city.
    Days are sorted once, in narrow rows: a task reads millions of them.

    Without delivery date, or with an unknown place or equipment, a load has no
    options."""
    place = lambda side: F.when(
        F.col(f"{side}_city").isNotNull() & F.col(f"{side}_state").isNotNull(),
        F.unhex(surrogate_key(F.col(f"{side}_city"), F.col(f"{side}_state"))),
    ).alias(f"{side}_place")
    loads = (
        delivered(fact)
        .join(dim_lane.select("lane_id", place("pickup"), place("delivery")), "lane_id", "left")
        .join(dim_equipment, "equipment_id", "left")
        .select("load_id", "pickup_date", "delivery_date", "book_price", "equipment_type", "pickup_place", "delivery_place")
    )
    until = F.col("delivery_date") + F.expr("interval 24 hours")
    # A load that returns to where it started may meet itself; then the pickup after it counts.
    meets_itself = (F.col("pickup_place") == F.col("delivery_place")) & F.col("pickup_date").between(F.col("delivery_date"), until)
    pickup = F.struct("pickup_date", "load_id", "book_price")

    def event(turn: int, place: str, at: Column) -> Column:
        return F.struct(
            F.col(place).alias("place"),
            at.alias("at"),
            F.lit(turn).alias("turn"),
            F.when(F.lit(turn != PICKUP), F.col("load_id")).alias("load_id"),
            F.when(F.lit(turn == PICKUP), pickup).alias("pickup"),
            F.when(F.lit(turn == FROM) & meets_itself, 1).otherwise(0).alias("itself"),
        )

    asks = F.col("delivery_date").isNotNull() & F.col("delivery_place").isNotNull() & F.col("equipment_type").isNotNull()
    events = loads.select(
        "equipment_type",
        F.inline(
            F.array(
                event(PICKUP, "pickup_place", F.col("pickup_date")),
                event(FROM, "delivery_place", F.col("delivery_date")),
                event(UNTIL, "delivery_place", until),
            )
        ),
    ).dropna(subset=["equipment_type", "place", "at"])

    day = Window.partitionBy("place", "equipment_type", "day")
    back = day.orderBy(F.col("at").desc(), "turn", F.col("pickup").desc())
    so_far = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = back.rowsBetween(Window.unboundedPreceding, -1)
    seen = F.when(F.col("turn") == PICKUP, F.struct("pickup", "after"))
    answers = (
        events.withColumn("day", F.to_date("at"))
        .withColumns({"later": F.count("pickup").over(so_far), "after": F.last("pickup", ignorenulls=True).over(before)})
        .withColumn("seen", seen)
        .withColumn("next", F.last("seen", ignorenulls=True).over(so_far))
        .withColumns({"all": F.count("pickup").over(day), "first": F.min("seen").over(day)})
        .where(F.col("turn") != PICKUP)
    )
    from_here = F.col("turn") == FROM
    found = F.when(from_here, F.col("next")).otherwise(F.col("first"))
    option = F.when(found["pickup"]["load_id"] == F.col("load_id"), found["after"]).otherwise(found["pickup"])
    options = (
        answers.select(
            "load_id",
            F.when(from_here, F.col("later") - F.col("itself")).otherwise(F.col("all") - F.col("later")).alias("n"),
            F.when(from_here, F.col("at")).alias("delivered"),
            F.when(from_here | (option["pickup_date"] <= F.col("at")), option).alias("next"),
        )
        .where("delivered is not null or n > 0")
        .groupBy("load_id")
        .agg(F.sum("n").alias("option_count"), F.min("next").alias("next"), F.max("delivered").alias("delivered"))
    )
    seconds = (F.col("next.pickup_date") - F.col("delivered")).cast("interval second").cast("decimal(20,6)")
    answered = options.select(
        "load_id",
        "option_count",
        F.col("next.load_id").alias("next_load_id"),
        (seconds.cast("double") / 3600).alias("wait_hours"),
        F.col("next.book_price").alias("next_book_price"),
    )
    others = loads.where(~asks).select("load_id", F.lit(0).cast("long").alias("option_count"))
    return answered.unionByName(others, allowMissingColumns=True)
