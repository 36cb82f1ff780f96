"""Readers of the load export: the typed export and the untyped text export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, TimestampNTZType

from lanewise.schemas import RAW_COLUMNS, RAW_FIELDS, RAW_SCHEMA, TEXT_COLUMNS


def apply_raw_schema(df: DataFrame) -> DataFrame:
    """Names and types the 31 export columns by position.

    Header names are ignored (the export repeats one of them); each column
    gets its export name and is cast to its type with an ANSI cast, so a
    value that does not fit fails the load instead of turning into NULL.
    """
    if len(df.columns) != len(RAW_FIELDS):
        raise ValueError(f"the load export has {len(RAW_FIELDS)} columns, found {len(df.columns)}")
    positional = df.toDF(*RAW_COLUMNS)
    cols = []
    for (name, dtype), field in zip(RAW_FIELDS, positional.schema.fields):
        c = F.col(name)
        cols.append(c if field.dataType == dtype else c.cast(dtype).alias(name))
    return positional.select(*cols)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads a typed export stored as Parquet, enforcing the 31-column schema."""
    return apply_raw_schema(spark.read.parquet(path))


def read_export_csv(spark: SparkSession, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Reads the export CSV by position with the fixed schema.

    The header line is skipped but its names are not trusted; a line that
    does not fit the schema fails the read (FAILFAST).  A quoted empty field
    stays an empty string.
    """
    return (
        spark.read.schema(RAW_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", timestamp_format)
        # An unquoted empty field is NULL and a quoted empty field ("") is an
        # empty string; no text is read as NULL by its value.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )


def write_raw(df: DataFrame, path: str) -> None:
    """Writes the raw table to a new folder."""
    df.select(*RAW_COLUMNS).write.parquet(path)


# Timestamps are accepted as 'YYYY-MM-DD HH:MM:SS', with 'T' as separator,
# or without seconds; the text must also name a real calendar time.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"
# Numbers: optional minus, digits, optionally a point and one or two digits.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# Text that reads as true, after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "1", "yes"]


def lenient_timestamp(c: Column) -> Column:
    t = F.trim(c)
    # The text is checked against the accepted shapes first; the cast then
    # rejects impossible dates and times (month 0, 30 February, hour 24).
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def lenient_decimal(c: Column, dtype: DecimalType) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast(dtype))


def lenient_boolean(c: Column) -> Column:
    return F.coalesce(F.lower(F.trim(c)).isin(TRUE_WORDS), F.lit(False))


def lenient_value(name: str, dtype) -> Column:
    c = F.col(name)
    if isinstance(dtype, TimestampNTZType):
        return lenient_timestamp(c)
    if isinstance(dtype, DecimalType):
        return lenient_decimal(c, dtype)
    if isinstance(dtype, BooleanType):
        return lenient_boolean(c)
    return c


def parse_text_export(text: DataFrame) -> DataFrame:
    """Types an all-text export leniently: unparsable numbers and timestamps
    become NULL; booleans are true only for true, t, 1 or yes."""
    positional = text.toDF(*RAW_COLUMNS)
    return positional.select(*[lenient_value(n, t).alias(n) for n, t in RAW_FIELDS])


def unreadable_columns(text: DataFrame) -> Column:
    """Names of the timestamp and numeric columns holding non-blank text
    that does not parse, as an array (empty when the line is readable)."""
    checks = []
    for name, dtype in RAW_FIELDS:
        if isinstance(dtype, (TimestampNTZType, DecimalType)):
            c = F.col(name)
            nonblank = F.coalesce(F.trim(c) != "", F.lit(False))
            checks.append(F.when(nonblank & lenient_value(name, dtype).isNull(), F.lit(name)))
    return F.array_compact(F.array(*checks))


def read_text_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads an untyped CSV export: every column as text, by position."""
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(n, StringType(), True) for n in RAW_COLUMNS])
    return spark.read.schema(schema).option("header", True).option("enforceSchema", True).csv(path)


__all__ = [
    "apply_raw_schema",
    "read_export",
    "read_export_csv",
    "write_raw",
    "parse_text_export",
    "unreadable_columns",
    "read_text_export_csv",
    "TEXT_COLUMNS",
]


# Expected-result SQL (DuckDB) over the tables as views.

EXPORT_INGEST_SQL = "SELECT * FROM loads_raw"


def _lenient_sql(name: str, dtype) -> str:
    t = f"trim({name})"
    if isinstance(dtype, TimestampNTZType):
        return (
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?') "
            f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END AS {name}"
        )
    if isinstance(dtype, DecimalType):
        return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({t} AS DECIMAL(18, 2)) END AS {name}"
    if isinstance(dtype, BooleanType):
        return f"coalesce(lower({t}) IN ('true', 't', '1', 'yes'), false) AS {name}"
    return name


LENIENT_EXPORT_PARSE_SQL = "SELECT " + ", ".join(_lenient_sql(n, t) for n, t in RAW_FIELDS) + " FROM load_export_text"
