"""Parsing and validating lane text of the form 'City,ST -> City,ST'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANE_SEPARATOR = " -> "
# A state is exactly two upper-case ASCII letters; \z anchors at the true end
# of the text (a plain '$' would also accept a trailing newline).
STATE_PATTERN = r"\A[A-Z]{2}\z"
DIGIT_PATTERN = r"[0-9]"


def _part(text: Column, sep: str, n: int) -> Column:
    return F.split_part(text, F.lit(sep), F.lit(n))


def lane_parts(lane: Column) -> dict[str, Column]:
    """Pickup and delivery city and state of a lane.

    The lane is trimmed and split at ' -> ': the pickup part is the text
    before the first separator, the delivery part the text up to the second
    (empty when absent; further stops are ignored).  In each part the city is
    the trimmed text before the first comma and the state the upper-cased,
    trimmed text up to the next comma.  A missing part is ''.
    """
    trimmed = F.trim(lane)
    pickup = F.trim(_part(trimmed, LANE_SEPARATOR, 1))
    delivery = F.trim(_part(trimmed, LANE_SEPARATOR, 2))
    return {
        "pickup_city": F.trim(_part(pickup, ",", 1)),
        "pickup_state": F.upper(F.trim(_part(pickup, ",", 2))),
        "delivery_city": F.trim(_part(delivery, ",", 1)),
        "delivery_state": F.upper(F.trim(_part(delivery, ",", 2))),
    }


def bad_city(city: Column) -> Column:
    """True when a parsed city is empty or holds a digit (NULL counts as empty)."""
    c = F.coalesce(city, F.lit(""))
    return (c == "") | c.rlike(DIGIT_PATTERN)


def bad_state(state: Column) -> Column:
    """True when a parsed state is not exactly two letters A-Z (NULL is bad)."""
    return ~F.coalesce(state.rlike(STATE_PATTERN), F.lit(False))


def has_separator(lane: Column) -> Column:
    return F.coalesce(F.trim(lane).contains(LANE_SEPARATOR), F.lit(False))


def lane_format_invalid(
    lane: Column,
    pickup_city: Column,
    pickup_state: Column,
    delivery_city: Column,
    delivery_state: Column,
) -> Column:
    """True when a lane is NULL or lacks ' -> ', a city is empty or holds a
    digit, or a state is not two letters A-Z.  Never NULL."""
    return (
        lane.isNull()
        | ~has_separator(lane)
        | bad_city(pickup_city)
        | bad_city(delivery_city)
        | bad_state(pickup_state)
        | bad_state(delivery_state)
    )
