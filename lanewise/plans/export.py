"""The latest-month CSV export for the business."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.operators.questions import latest_month_loads
from lanewise.session import checkpointed
from lanewise.sources.sinks import write_csv

EXPORT_COLUMNS = [
    "load_id",
    "shipper_name",
    "delivery_date",
    "pickup_city",
    "pickup_state",
    "delivery_city",
    "delivery_state",
    "book_price",
    "carrier_name",
]


def export_latest_month(star, path: str) -> DataFrame:
    """Writes the delivered loads of the latest delivery month to CSV, with a
    header, columns in export order, sorted by delivery date then id.

    The files hold consecutive ranges of the rows, in the order of their
    names.  Returns the exported rows as a DataFrame."""
    # The month's rows are computed once and checkpointed to the shared work
    # folder, then written and returned without repeating the fact joins.
    rows = checkpointed(latest_month_loads(star.fact, star.dim_shipper, star.dim_carrier, star.dim_lane))
    ordered = rows.orderBy("delivery_date", "load_id")
    write_csv(ordered, path, EXPORT_COLUMNS)
    return ordered
