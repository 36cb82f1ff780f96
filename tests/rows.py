"""Builders of small raw export tables for tests (all values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lanewise.schemas import RAW_COLUMNS, RAW_SCHEMA

BASE = dt.datetime(2024, 1, 10, 8, 0, 0)


def line(**over):
    """One raw export line with sensible defaults; keyword arguments override."""
    row = {
        "load_id": "1",
        "lane": "Alder,TX -> Birch,CA",
        "quote_date": BASE,
        "book_date": BASE + dt.timedelta(hours=1),
        "source_date": BASE + dt.timedelta(hours=2),
        "pickup_date": BASE + dt.timedelta(hours=24),
        "delivery_date": BASE + dt.timedelta(hours=48),
        "book_price": Decimal("1000.00"),
        "source_price": Decimal("800.00"),
        "pnl": Decimal("200.00"),
        "mileage": Decimal("500.00"),
        "equipment_type": "Dry Van",
        "carrier_rating": Decimal("4.00"),
        "sourcing_channel": "Email",
        "vip_carrier": False,
        "carrier_dropped_us_count": Decimal("0.00"),
        "carrier_name": "Carrier A",
        "shipper_name": "Shipper A",
        "carrier_on_time_to_pickup": True,
        "carrier_on_time_to_delivery": True,
        "carrier_on_time_overall": True,
        "pickup_appointment_time": BASE + dt.timedelta(hours=25),
        "delivery_appointment_time": BASE + dt.timedelta(hours=49),
        "has_mobile_app_tracking": False,
        "has_mobile_app_tracking_1": False,
        "has_macropoint_tracking": True,
        "has_edi_tracking": False,
        "contracted_load": False,
        "load_booked_autonomously": False,
        "load_sourced_autonomously": False,
        "load_was_cancelled": False,
    }
    unknown = set(over) - set(row)
    if unknown:
        raise KeyError(unknown)
    row.update(over)
    return tuple(row[c] for c in RAW_COLUMNS)


def raw_df(spark, lines):
    return spark.createDataFrame(list(lines), RAW_SCHEMA)


def states_df(spark):
    # A small made-up lookup with the real table's shape.
    return spark.createDataFrame(
        [("TX", "Texas", "US"), ("CA", "California", "US"), ("OR", "Oregon", "US"), ("ON", "Ontario", "CA")],
        "state_code string, state_name string, country string",
    )
