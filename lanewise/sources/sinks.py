"""Writers: CSV exports and Parquet tables.

They write to new folders only and fail where one exists, so that a mistaken path
never costs a user their data."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Writes chosen columns, in order, as CSV with a header.

    Sorted input gives sorted part files, whose order by name is the order of
    the rows; a small result has one.
    """
    out = df.select(*columns) if columns else df
    (
        out.write
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        # Text is written exactly: Spark would otherwise trim padded values.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Writes a table as Parquet."""
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes a table and returns it read back with the known schema, so no
    job is spent inferring the schema from file footers."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
