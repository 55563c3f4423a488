"""The topic log as a stream, with start positions.

On a cluster the records come from ``format("kafka")``; here and in tests the
topic log is a folder of Parquet files with the same columns, read with the
file stream source (``maxFilesPerTrigger`` cuts it into micro-batches).

Start positions are per ``(topic, kafka_partition)`` offsets: the stream
keeps records at or after the start offset of their partition. They are
computed once, at the first start, saved beside the checkpoint, and read
back on every restart, so a restart never starts over at "latest".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatstream.sources import stored

TOPIC_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField(
            "headers",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])),
        ),
    ]
)


def topic_stream(
    spark: SparkSession,
    path: str,
    topics: list[str] | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of topic records (one subscription, several topics).

    ``path`` may be a pattern; ``glob`` limits which files of the folder belong to
    the log. Copies of a record come through: the pipeline drops them.
    """
    reader = spark.readStream.schema(TOPIC_LOG_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(path)
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def kafka_records(raw: DataFrame) -> DataFrame:
    """Spark's Kafka source columns as topic-log columns (key and value as text)."""
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("record_ts"),
        F.transform(
            F.col("headers"),
            lambda h: F.struct(h["key"].alias("key"), h["value"].cast("string").alias("value")),
        ).alias("headers"),
    )


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Topic records read from Kafka (``subscribe``, ``startingOffsets`` and so on in ``options``).

    Needs the Kafka connector on the classpath; offsets are then tracked by
    the query's checkpoint.
    """
    reader = spark.readStream.format("kafka").option("includeHeaders", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    return kafka_records(reader.load())


def split_by_topic(stream: DataFrame, topics: list[str]) -> dict[str, DataFrame]:
    """One stream per topic from a mixed subscription (matched exactly)."""
    return {t: stream.filter(F.col("topic") == F.lit(t)) for t in topics}


# ---- start positions ----------------------------------------------------------

def offsets_for_time(existing: DataFrame, instant: dt.datetime) -> DataFrame:
    """The first offset of each partition whose record time reaches ``instant``."""
    return (
        existing.filter(F.col("record_ts") >= F.lit(instant))
        .groupBy("topic", "kafka_partition")
        .agg(F.min("kafka_offset").alias("start_offset"))
    )


def committed_offsets(commits: DataFrame, group: str) -> DataFrame:
    """A consumer group's latest commit per partition (ties to the larger offset)."""
    latest = commits.filter(F.col("group_id") == F.lit(group)).groupBy("topic", "kafka_partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("start_offset")
    )
    return latest


def saved_start(spark: SparkSession, checkpoint: str, compute) -> DataFrame:
    """Start offsets saved at the first start beside the checkpoint, computed once."""
    return stored.saved_once(spark, f"{checkpoint.rstrip('/')}_start_offsets", compute)


def from_offsets(stream: DataFrame, starts: DataFrame, unlisted: str = "earliest") -> DataFrame:
    """Keeps records at or after their partition's start offset.

    Partitions missing from ``starts`` are read from the first offset
    (``unlisted='earliest'``) or not at all (``'none'``). The start table has
    one row per partition, a bound that makes the broadcast safe.
    """
    joined = stream.join(F.broadcast(starts), ["topic", "kafka_partition"], "left")
    keep = F.col("kafka_offset") >= F.col("start_offset")
    if unlisted == "earliest":
        keep = F.col("start_offset").isNull() | keep
    return joined.filter(keep).drop("start_offset")
