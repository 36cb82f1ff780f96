"""Staging layer: one cleaned, flagged row per load id.

The raw export repeats lines and ids.  Staging keeps one line per trimmed id
(the first when all raw columns are sorted ascending with NULLs last, so the
choice never depends on file order), cleans its text, parses its lane and adds
every row-level quality flag.  Nothing is fixed here: zeros stay zeros and
inconsistent rows stay, flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.flags import count_true, is_false, is_true, is_zero, milestone_order_flags
from lanewise.functions.lanes import lane_format_invalid, lane_parts
from lanewise.schemas import MILESTONE_PAIRS, RAW_COLUMNS, pair_flag_name
from lanewise.session import checkpointed


def nulls_last_key(cols: list[str]) -> Column:
    """A struct that sorts rows by ``cols`` ascending with NULLs last.

    Each column contributes (is NULL, value): non-NULL values sort first and
    compare by value; Spark compares structs field by field.  ``min`` over it
    picks the first row of a group in a mergeable way (used where partial
    results of separate batches are combined).
    """
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


#: A key with more rows than this, among the BUSY_KEYS with most, is reduced before its
#: rows are shuffled.
BUSY_ROWS, BUSY_KEYS = 10_000, 1_000
#: Up to so many repeated keys, known by hashes of 8 bytes, are sent to every task.
FEW_REPEATED = 1_000_000


def keep_first_per_key(df: DataFrame, key: Column, order_cols: list[str], copies_col: str) -> DataFrame:
    """One row per ``key``: the first row when sorted by ``order_cols``
    ascending, NULLs last, plus ``copies_col`` counting the key's rows.
    Rows with a NULL key are dropped.

    A row whose key occurs once is kept as it is read.  Only rows of repeated keys
    are shuffled and sorted, so the wide rows of a large export with few repeats
    stay where they are.  A count of the hashed keys, run at once, tells which are
    repeated; a key that shares its hash with another one is merely compared for
    nothing.  When too many keys are repeated to tell every task, all rows are shuffled."""
    k, hashed = "__key", F.xxhash64("__key").alias("__hash")
    keyed = df.select(key.alias(k), *order_cols).where(F.col(k).isNotNull())
    repeated = checkpointed(keyed.groupBy(hashed).count().where("count > 1").select("__hash"))
    if repeated.count() > FEW_REPEATED:
        return _first_of_repeated(keyed, order_cols, copies_col)
    columns, hashes = [k, *order_cols], F.broadcast(repeated)
    marked = keyed.select("*", hashed)
    once = marked.join(hashes, "__hash", "left_anti").select(*columns, F.lit(1).cast("long").alias(copies_col))
    return once.union(_first_of_repeated(marked.join(hashes, "__hash", "left_semi").select(*columns), order_cols, copies_col))


def _first_of_repeated(keyed: DataFrame, order_cols: list[str], copies_col: str) -> DataFrame:
    """``keep_first_per_key`` by a shuffle of all rows, which have their key as ``__key``.

    Rows are shuffled by key as they are read and sorted only afterwards, in
    partitions that fit in memory; sorting the wide rows of a whole input split
    would spill them.  The copies are counted by a separate, partially
    aggregated count of the key alone, which joins without another shuffle of
    the wide rows.

    A key repeated on millions of lines must not land whole in one task.  The
    few busiest keys are therefore set apart, and each task that reads their
    rows keeps only its first one: Spark plans ``row_number() = 1`` with a
    group limit on both sides of the shuffle.
    """
    k = "__key"
    order = Window.partitionBy(k).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    first = lambda rows: rows.withColumn("__rn", F.row_number().over(order)).where(F.col("__rn") == 1)
    copies = keyed.groupBy(k).agg(F.count(F.lit(1)).alias(copies_col))
    busy = F.broadcast(copies.where(F.col(copies_col) > BUSY_ROWS).orderBy(F.col(copies_col).desc(), k).limit(BUSY_KEYS))
    usual = first(keyed.join(busy, k, "left_anti").repartition(k)).join(copies, k)
    columns = [k, *order_cols, copies_col]
    return usual.select(*columns).union(first(keyed.join(busy, k)).select(*columns))


def clean_id(c: Column) -> Column:
    """The id with leading and trailing spaces removed; blank becomes NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def clean_loads(kept: DataFrame) -> DataFrame:
    """Trims text; blank equipment and channel become NULL while blank
    shipper and carrier names stay ''; drops the repeated tracking column.
    Prices, pnl and mileage keep their zeros."""
    return kept.select(
        F.col("__key").alias("load_id"),
        F.trim("lane").alias("lane"),
        "quote_date",
        "book_date",
        "source_date",
        "pickup_date",
        "delivery_date",
        "book_price",
        "source_price",
        "pnl",
        "mileage",
        F.nullif(F.trim("equipment_type"), F.lit("")).alias("equipment_type"),
        "carrier_rating",
        F.nullif(F.trim("sourcing_channel"), F.lit("")).alias("sourcing_channel"),
        "vip_carrier",
        "carrier_dropped_us_count",
        F.trim("carrier_name").alias("carrier_name"),
        F.trim("shipper_name").alias("shipper_name"),
        "carrier_on_time_to_pickup",
        "carrier_on_time_to_delivery",
        "carrier_on_time_overall",
        "pickup_appointment_time",
        "delivery_appointment_time",
        "has_mobile_app_tracking",
        "has_macropoint_tracking",
        "has_edi_tracking",
        "contracted_load",
        "load_booked_autonomously",
        "load_sourced_autonomously",
        "load_was_cancelled",
        "dup_id_copies",
    )


def parse_lane(df: DataFrame, col: str = "lane") -> DataFrame:
    """Adds pickup_city, pickup_state, delivery_city and delivery_state."""
    return df.withColumns(lane_parts(F.col(col)))


def _with_flags(df: DataFrame, names: list[str]) -> DataFrame:
    flags = staging_flags()
    return df.withColumns({n: flags[n] for n in names})


def lane_format_flag(df: DataFrame) -> DataFrame:
    """Adds lane_format_invalid_flag over the parsed lane parts."""
    return _with_flags(df, ["lane_format_invalid_flag"])


def date_order_flags(df: DataFrame, strict: bool = True) -> DataFrame:
    """Ten ``<a>_after_<b>_flag`` columns, their count, any-flag and the
    ``pickup_gt_delivery_flag`` alias.  ``strict`` compares with '>',
    otherwise with '>='."""
    flags = {f"{k}_flag": v for k, v in milestone_order_flags(strict).items()}
    count = count_true(list(flags.values()))
    return df.withColumns(
        {
            **flags,
            "pickup_gt_delivery_flag": flags["pickup_after_delivery_flag"],
            "date_order_flag_count": count,
            "any_date_order_flag": count > 0,
        }
    )


def zero_flags(df: DataFrame) -> DataFrame:
    """Zero flags of book price, source price, pnl and mileage, their count,
    and zero mileage on an active load."""
    return _with_flags(
        df,
        [
            "zero_book_price_flag",
            "zero_source_price_flag",
            "zero_pnl_flag",
            "zero_mileage_flag",
            "zero_mileage_active_flag",
            "zero_entry_count",
        ],
    )


def price_status_flags(df: DataFrame) -> DataFrame:
    """Cancelled loads with any non-zero price or pnl (NULL as 0), and active
    loads with any price or pnl equal to 0; their OR excludes a load from
    price analysis."""
    return _with_flags(df, ["cancelled_nonzero_price_flag", "zero_price_active_flag", "price_analysis_exclude_flag"])


def pnl_reconcile(df: DataFrame) -> DataFrame:
    """pnl_calculated = book - source; mismatch is a NULL-safe inequality."""
    return _with_flags(df, ["pnl_calculated", "pnl_mismatch_flag"])


def stg_loads(raw: DataFrame) -> DataFrame:
    """The whole staging layer over the 31-column raw export."""
    return staged_lines(keep_first_per_key(raw, clean_id(F.col("load_id")), RAW_COLUMNS, "dup_id_copies"))


def staged_lines(kept: DataFrame) -> DataFrame:
    """The staging layer over one kept line per id, with the id as ``__key`` and the
    number of its lines as ``dup_id_copies``.

    The kept line is cleaned and parsed in one projection, and every flag is
    added in a second one (each flag is a column expression over the first),
    so Spark analyzes and generates code for two flat projections instead of
    a long chain of small ones."""
    cleaned = clean_loads(kept)
    parsed = cleaned.select("*", *[v.alias(k) for k, v in lane_parts(F.col("lane")).items()])
    return parsed.select("*", *[c.alias(n) for n, c in staging_flags().items()])


def staging_flags() -> dict[str, Column]:
    """Every row-level flag of the staging layer, by name, in order."""
    col = F.col
    bp, sp, pnl, mileage, cancelled = col("book_price"), col("source_price"), col("pnl"), col("mileage"), col(
        "load_was_cancelled"
    )
    order = {f"{k}_flag": v for k, v in milestone_order_flags(True).items()}
    zeros = {
        "zero_book_price_flag": is_zero(bp),
        "zero_source_price_flag": is_zero(sp),
        "zero_pnl_flag": is_zero(pnl),
        "zero_mileage_flag": is_zero(mileage),
    }
    z = F.lit(0)
    cancelled_nonzero = is_true(cancelled) & ((F.coalesce(bp, z) != 0) | (F.coalesce(sp, z) != 0) | (F.coalesce(pnl, z) != 0))
    active_zero = is_false(cancelled) & (is_zero(bp) | is_zero(sp) | is_zero(pnl))
    calc = bp - sp
    flags = {
        "lane_format_invalid_flag": lane_format_invalid(
            col("lane"), col("pickup_city"), col("pickup_state"), col("delivery_city"), col("delivery_state")
        ),
        "dup_id_flag": col("dup_id_copies") > 1,
        **order,
        "pickup_gt_delivery_flag": order["pickup_after_delivery_flag"],
        "date_order_flag_count": count_true(list(order.values())),
        "any_date_order_flag": count_true(list(order.values())) > 0,
        **zeros,
        "zero_mileage_active_flag": is_zero(mileage) & is_false(cancelled),
        "zero_entry_count": count_true(list(zeros.values())),
        "cancelled_nonzero_price_flag": cancelled_nonzero,
        "zero_price_active_flag": active_zero,
        "price_analysis_exclude_flag": cancelled_nonzero | active_zero,
        "pnl_calculated": calc,
        "pnl_mismatch_flag": ~pnl.eqNullSafe(calc),
    }
    return flags
