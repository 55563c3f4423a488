"""Readers for the Parquet tables a deployment keeps in one folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_LOG_COLUMNS = [
    "topic",
    "kafka_partition",
    "kafka_offset",
    "msg_key",
    "msg_value",
    "record_ts",
    "headers",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def topic_records(
    spark: SparkSession,
    data_dir: str,
    topics: Iterable[str] | None = None,
    exclude: Iterable[str] | None = None,
) -> DataFrame:
    """The topic log, optionally limited to some topics (pushed to the scan)."""
    df = read_table(spark, data_dir, "topic_records")
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    if exclude is not None:
        df = df.filter(~F.col("topic").isin(list(exclude)))
    return df
