"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column) -> Column:
    """MD5 hex key of a tuple of text values.

    The tuple is serialized as a JSON array, which is injective: NULL hashes
    as JSON null (so no key is NULL), and no choice of separator characters
    inside the values can make two different tuples collide.
    """
    return F.md5(F.to_json(F.array(*[c.cast("string") for c in cols])))
