"""Streaming ingestion of the load export.

The export is read as a file stream.  Each micro-batch is merged into the load table by
id (see ``plans.merge``): the kept line and the number of lines don't depend on how lines
are batched.  The stream's checkpoint records progress, so a restarted job resumes where
it stopped, and the table knows the batches that it holds, so one that is replayed counts
once.  A micro-batch takes all files that wait: each may rewrite the whole table, so files
merged one by one would make a backlog's cost grow with its square.

The delivered loads per month are counted in each bucket that a batch rewrites.  All
months are the sum over the buckets' current versions, whatever the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewise.functions.lanes import lane_format_invalid, lane_parts
from lanewise.plans.merge import BUCKETS, bucket_versions, prepare_merge, read_buckets, read_load_table
from lanewise.schemas import RAW_SCHEMA

ID_TABLE = "loads"
MONTHLY_TABLE = "monthly_delivered"
MONTHLY_SCHEMA = "bucket int, year_month string, delivered_loads long"


def export_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The export folder as a stream of lines, in file order.  A micro-batch has all files
    that arrived since the last one, or at most ``files_per_batch``."""
    stream = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(source_dir)


def delivered_months(loads: DataFrame) -> DataFrame:
    """The ``year_month`` of each load that counts as a delivered fact load: a valid lane,
    no pickup after delivery, a false cancelled flag and a delivery date."""
    parts = lane_parts(F.col("lane"))
    cities = (parts[c] for c in ("pickup_city", "pickup_state", "delivery_city", "delivery_state"))
    return loads.where(
        ~lane_format_invalid(F.col("lane"), *cities)
        & ~F.coalesce(F.col("pickup_date") > F.col("delivery_date"), F.lit(False))
        & F.col("load_was_cancelled").eqNullSafe(F.lit(False))
        & F.col("delivery_date").isNotNull()
    ).withColumn("year_month", F.date_format("delivery_date", "yyyy-MM"))


def apply_batch(
    spark: SparkSession, out_dir: str, lines: DataFrame, batch_id: str, monthly: bool = False, buckets: int = BUCKETS
) -> None:
    """Merges a batch of lines into the load table in ``out_dir``.  With ``monthly`` the
    delivered loads of the buckets that it changes are counted too, before it counts as
    merged."""
    merge = prepare_merge(spark, f"{out_dir}/{ID_TABLE}", lines, batch_id, buckets)
    if monthly and merge.changed:
        rows = read_buckets(spark, merge.table_dir, dict.fromkeys(merge.changed, merge.version))
        bucket = F.pmod(F.xxhash64("__key"), F.lit(merge.buckets)).cast("int").alias("bucket")
        counts = delivered_months(rows).groupBy(bucket, "year_month").agg(F.count("*").alias("delivered_loads"))
        counts.coalesce(1).write.parquet(f"{out_dir}/{MONTHLY_TABLE}/{merge.version}")
    merge.commit(spark)


def start_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None, monthly: bool = False
) -> StreamingQuery:
    """Starts the upsert stream into the table ``out_dir/loads``; with ``monthly`` it keeps
    the delivered loads per month too."""

    def merge(lines: DataFrame, epoch: int) -> None:
        apply_batch(spark, out_dir, lines, f"{checkpoint_dir}#{epoch}", monthly)

    lines = export_stream(spark, source_dir, files_per_batch)
    return lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge).start()


def read_current_ids(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per id with its kept line's columns and the number of its lines."""
    return read_load_table(spark, f"{out_dir}/{ID_TABLE}")


def read_monthly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Delivered loads per month, months with at least one."""
    versions = bucket_versions(spark, f"{out_dir}/{ID_TABLE}")
    current = F.struct("version", "bucket").isin([F.struct(F.lit(v), F.lit(b)) for b, v in versions.items()])
    paths = [f"{out_dir}/{MONTHLY_TABLE}/{v}" for v in sorted(set(versions.values()))]
    if not paths:
        return spark.createDataFrame([], "year_month string, delivered_loads long")
    rows = spark.read.schema(MONTHLY_SCHEMA).parquet(*paths)
    rows = rows.withColumn("version", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2))
    return rows.where(current).groupBy("year_month").agg(F.sum("delivered_loads").alias("delivered_loads"))


def run_to_completion(query: StreamingQuery) -> None:
    """Processes everything available, then stops the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
