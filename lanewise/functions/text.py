"""Formatting values as text the same way in every report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType, TimestampNTZType, TimestampType


def as_text(c: Column, dtype: DataType) -> Column:
    """Text of a value: booleans 'true'/'false', decimals with two places,
    timestamps 'YYYY-MM-DD HH:MM:SS', text unchanged, NULL stays NULL."""
    if isinstance(dtype, BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dtype, DecimalType):
        return money_text(c)
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def money_text(c: Column) -> Column:
    """Two-decimal text of a decimal value (e.g. '120.50')."""
    return c.cast("decimal(38,2)").cast("string")


def blank(c: Column) -> Column:
    """True when a text value is empty after trimming spaces (NULL is not blank)."""
    return F.coalesce(F.trim(c) == "", F.lit(False))


WHITESPACE_TRIM = r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$"


def trim_whitespace(c: Column) -> Column:
    """Removes leading and trailing white space (space, tab, newlines)."""
    return F.regexp_replace(c, WHITESPACE_TRIM, "")
