"""Row-level flag expressions that are never NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.schemas import MILESTONE_PAIRS, pair_flag_name


def is_true(c: Column) -> Column:
    """True only when ``c`` is true; NULL gives false."""
    return F.coalesce(c, F.lit(False))


def is_false(c: Column) -> Column:
    """True only when ``c`` is false (SQL ``c IS FALSE``); NULL gives false."""
    return c.eqNullSafe(F.lit(False))


def is_zero(c: Column) -> Column:
    return is_true(c == 0)


def nonzero_value(c: Column) -> Column:
    """The value when it is neither NULL nor 0, else NULL."""
    return F.when(c != 0, c)


def milestone_order_flags(strict: bool = True) -> dict[str, Column]:
    """One flag per ordered milestone pair, true when the earlier milestone
    comes after the later one.  ``strict`` compares with '>', otherwise with
    '>=' (equal times also fail).  A NULL side never flags."""
    out = {}
    for earlier, later in MILESTONE_PAIRS:
        a, b = F.col(f"{earlier}_date"), F.col(f"{later}_date")
        cmp = a > b if strict else a >= b
        out[pair_flag_name(earlier, later)] = is_true(cmp)
    return out


def count_true(flags: list[Column]) -> Column:
    """Number of true flags, as an int."""
    total = F.lit(0)
    for f in flags:
        total = total + f.cast("int")
    return total.cast("int")
