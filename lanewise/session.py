"""Session helpers: the shared work folder and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for materialized intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set with ``SparkContext.setCheckpointDir``).  Every executor must see it,
    so a machine-local folder is never chosen here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "lanewise writes its intermediate layers there"
            )
        # A local session (one machine) without a setting gets a scratch folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lanewise-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the work root, unique to one run."""
    return f"{work_root(spark)}/lanewise-{prefix}-{uuid.uuid4().hex}"


def _place(spark: SparkSession, path: str):
    """A path and the file system that holds it, as Spark itself reaches it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, files = _place(spark, path)
    return files.exists(place)


def modified_at(spark: SparkSession, path: str) -> int:
    """When a file or folder last changed, in milliseconds."""
    place, files = _place(spark, path)
    return files.getFileStatus(place).getModificationTime()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder,
    with its lineage cut (a reliable checkpoint survives executor loss)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
