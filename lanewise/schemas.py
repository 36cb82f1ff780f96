"""Schemas and column groups of the load export and its derived layers."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)

# The 31 columns of the load export, in export order.  The export repeats the
# header has_mobile_app_tracking; its second copy is has_mobile_app_tracking_1.
RAW_FIELDS: list[tuple[str, object]] = [
    ("load_id", StringType()),
    ("lane", StringType()),
    ("quote_date", TimestampNTZType()),
    ("book_date", TimestampNTZType()),
    ("source_date", TimestampNTZType()),
    ("pickup_date", TimestampNTZType()),
    ("delivery_date", TimestampNTZType()),
    ("book_price", MONEY),
    ("source_price", MONEY),
    ("pnl", MONEY),
    ("mileage", MONEY),
    ("equipment_type", StringType()),
    ("carrier_rating", MONEY),
    ("sourcing_channel", StringType()),
    ("vip_carrier", BooleanType()),
    ("carrier_dropped_us_count", MONEY),
    ("carrier_name", StringType()),
    ("shipper_name", StringType()),
    ("carrier_on_time_to_pickup", BooleanType()),
    ("carrier_on_time_to_delivery", BooleanType()),
    ("carrier_on_time_overall", BooleanType()),
    ("pickup_appointment_time", TimestampNTZType()),
    ("delivery_appointment_time", TimestampNTZType()),
    ("has_mobile_app_tracking", BooleanType()),
    ("has_mobile_app_tracking_1", BooleanType()),
    ("has_macropoint_tracking", BooleanType()),
    ("has_edi_tracking", BooleanType()),
    ("contracted_load", BooleanType()),
    ("load_booked_autonomously", BooleanType()),
    ("load_sourced_autonomously", BooleanType()),
    ("load_was_cancelled", BooleanType()),
]

RAW_SCHEMA = StructType([StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

TEXT_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, StringType)]
TIMESTAMP_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, TimestampNTZType)]
DECIMAL_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, DecimalType)]
BOOLEAN_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, BooleanType)]

# The five milestones of a load, in the order a load passes them.
MILESTONES = ["quote_date", "book_date", "source_date", "pickup_date", "delivery_date"]

# The ten ordered milestone pairs (earlier, later) whose inversion is a
# date-order problem, in the order the flags are reported.
MILESTONE_PAIRS: list[tuple[str, str]] = [
    ("quote", "book"),
    ("quote", "source"),
    ("book", "pickup"),
    ("quote", "pickup"),
    ("source", "pickup"),
    ("pickup", "delivery"),
    ("book", "source"),
    ("quote", "delivery"),
    ("book", "delivery"),
    ("source", "delivery"),
]

# Price metrics that get global outlier bounds.
PRICE_METRICS = ["book_price", "source_price", "pnl"]

# Numeric columns described by the raw profiles.
RAW_NUMERIC_PROFILE_COLUMNS = ["book_price", "source_price", "pnl", "mileage", "carrier_rating"]

# Categorical raw columns whose value frequencies are profiled.
CATEGORICAL_COLUMNS = [
    "carrier_name",
    "shipper_name",
    "lane",
    "equipment_type",
    "sourcing_channel",
    "vip_carrier",
    "carrier_on_time_to_pickup",
    "carrier_on_time_to_delivery",
    "carrier_on_time_overall",
    "load_booked_autonomously",
    "load_sourced_autonomously",
    "load_was_cancelled",
    "contracted_load",
    "carrier_dropped_us_count",
    "carrier_rating",
]

STATE_SCHEMA = StructType(
    [
        StructField("state_code", StringType(), False),
        StructField("state_name", StringType(), False),
        StructField("country", StringType(), False),
    ]
)


def pair_flag_name(earlier: str, later: str) -> str:
    return f"{earlier}_after_{later}"
