"""Session-level helpers: the shared work folder, table paths and stored intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def dealt_out(df: DataFrame) -> DataFrame:
    """The rows of ``df``, dealt out evenly to tasks of the session's advisory partition size.

    One task reads a whole row group, however large that is. Parsing text after such a scan, or
    keeping what was parsed, would leave very large partitions to a few tasks.
    """
    return df.hint("rebalance")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the session's parallelism before costly parsing.

    A small table is dealt to as many tasks as the session runs at once. A scan of a larger one
    has enough partitions by number, but all rows may be in a few of them, as splits that hold no
    start of a row group are empty; so its rows are dealt out by size.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return dealt_out(df)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder for models, stores, sinks and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session with no
    such setting gets a private temporary folder, since a machine-local folder is
    not visible to executors on a cluster.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster; "
                "jobs keep models, stores and stream checkpoints there"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="flowsieve-"))
        root = context.getCheckpointDir()  # later calls find it here
    if not context.getCheckpointDir():
        context.setCheckpointDir(os.path.join(root, "flowsieve", "rdd-checkpoints"))
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return os.path.join(work_root(spark), "flowsieve", job, uuid.uuid4().hex)


def materialize(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` (a run folder) and read it back.

    Used where parsed rows are read several times or filtered on flags derived from
    costly parsing: later reads start from columns, not from re-parsing, and the lineage
    ends at a durable table.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    if partition_by:
        out = out.withColumn(partition_by, F.col(partition_by).cast(df.schema[partition_by].dataType))
    return out


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, finite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
