"""Readers, writers and the idempotent batch merge."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from lanewise.schemas import RAW_COLUMNS, RAW_SCHEMA
from lanewise.sources.export import parse_text_export, read_export, read_export_csv
from lanewise.sources.sinks import write_csv
from rows import line, raw_df


def test_csv_export_round_trip_by_position(spark, scratch):
    lines = [line(load_id=" 1", equipment_type=""), line(load_id=None, mileage=None), line(load_id="2", lane=None)]
    df = raw_df(spark, lines)
    path = f"{scratch}/export_csv"
    write_csv(df.coalesce(1), path)
    files = glob.glob(f"{path}/*.csv")
    assert len(files) == 1
    # The export repeats a header name; the reader must not rely on names.
    header = open(files[0]).readline().strip().split(",")
    header[24] = "has_mobile_app_tracking"
    body = open(files[0]).read().splitlines()[1:]
    os.makedirs(f"{scratch}/as_exported")
    with open(f"{scratch}/as_exported/export.csv", "w") as f:
        f.write(",".join(header) + "\n" + "\n".join(body) + "\n")
    back = read_export_csv(spark, f"{scratch}/as_exported")
    assert back.columns == RAW_COLUMNS
    got = sorted((tuple(r) for r in back.collect()), key=str)
    want = sorted((tuple(r) for r in df.collect()), key=str)
    # A written empty string comes back as an empty string, not NULL.
    assert got == want


def test_csv_reader_fails_on_a_bad_line(spark, scratch):
    path = f"{scratch}/bad_csv"
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as f:
        f.write(",".join(RAW_COLUMNS) + "\n")
        f.write("1,A,not a date" + ",".ljust(29, ",") + "\n")
    with pytest.raises(Exception):
        read_export_csv(spark, path).collect()


def test_parquet_export_is_typed_by_position(spark, scratch):
    df = raw_df(spark, [line()])
    renamed = df.toDF(*[f"c{i}" for i in range(31)])
    renamed.write.parquet(f"{scratch}/p")
    back = read_export(spark, f"{scratch}/p")
    assert back.schema == RAW_SCHEMA


def text_line(**over):
    # Made-up export text in the shapes a lenient reader meets.
    base = {c: None for c in RAW_COLUMNS}
    base.update(over)
    return tuple(base[c] for c in RAW_COLUMNS)


def text_df(spark, lines):
    return spark.createDataFrame(lines, ", ".join(f"{c} string" for c in RAW_COLUMNS))


@pytest.mark.parametrize(
    "text,value",
    [
        ("2024-01-02 03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("2024-01-02T03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
        (" 2024-01-02 03:04 ", dt.datetime(2024, 1, 2, 3, 4)),
        ("2024-02-30 00:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("not scheduled", None),
        ("N/A", None),
        ("", None),
    ],
)
def test_lenient_timestamps(spark, text, value):
    got = parse_text_export(text_df(spark, [text_line(quote_date=text)])).collect()[0].quote_date
    assert got == value


@pytest.mark.parametrize(
    "text,value",
    [
        ("1234.50", Decimal("1234.50")),
        ("1234", Decimal("1234.00")),
        (" 1234.50 ", Decimal("1234.50")),
        ("-12.5", Decimal("-12.50")),
        ("1,234.50", None),
        ("NaN", None),
        ("TBD", None),
        ("-", None),
        ("$", None),
        ("12..5", None),
        ("1.234", None),
    ],
)
def test_lenient_numbers(spark, text, value):
    got = parse_text_export(text_df(spark, [text_line(book_price=text)])).collect()[0].book_price
    assert got == value


@pytest.mark.parametrize(
    "text,value",
    [("true", True), (" TRUE ", True), ("t", True), ("1", True), ("Yes", True), ("false", False), ("y", False),
     ("maybe", False), ("", False), (None, False), ("NULL", False)],
)
def test_lenient_booleans(spark, text, value):
    got = parse_text_export(text_df(spark, [text_line(vip_carrier=text)])).collect()[0].vip_carrier
    assert got is value
