"""Shared plumbing for named jobs: inputs, scratch folders and dense indexes."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstream.operators import messages as msg
from flatstream.sources import tables

ALL_BUT_PURCHASES = ["store.purchases"]


def records(spark: SparkSession, data_dir: str, topics=None, exclude=None,
            columns=("topic", "kafka_partition", "kafka_offset", "msg_value")) -> DataFrame:
    """Topic records with copies removed, limited to the needed columns."""
    df = tables.topic_records(spark, data_dir, topics=topics, exclude=exclude)
    return msg.drop_copies(df.select(*columns))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` of the session.

    A local session without one gets a fresh folder of its own; a cluster
    session must name a shared folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        path = tempfile.mkdtemp(prefix="flatstream-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    base = work_dir(spark).rstrip("/")
    path = f"{base}/{name}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def dense_index(df: DataFrame, order: list[str], name: str = "idx") -> DataFrame:
    """Adds a gap-free 0-based index in the order of ``order`` (unique keys).

    No single task sees all rows: rows are range-partitioned and sorted, each
    partition counts its rows, and the small table of per-partition counts
    (one row per partition) becomes start offsets joined back by broadcast.
    The sorted rows are checkpointed first so both passes see the same
    partitioning. The rows are written before they are sorted, since finding the
    ranges reads them once more.
    """
    path = f"{run_dir(df.sparkSession, 'unsorted')}/rows"
    df.write.parquet(path)
    df = df.sparkSession.read.schema(df.schema).parquet(path)
    sorted_rows = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sorted_rows = sorted_rows.checkpoint(eager=True)
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    starts = counts.withColumn(
        "_start", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_start", F.lit(0)).alias("_start"), "_first")
    return (
        sorted_rows.join(F.broadcast(starts), "_pid")
        .withColumn(name, F.col("_start") + F.col("_mid") - F.col("_first"))
        .drop("_pid", "_mid", "_start", "_first")
    )
