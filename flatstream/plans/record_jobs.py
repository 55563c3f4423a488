"""Named jobs over raw topic records, purchases and consumer offsets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstream.operators import messages as msg
from flatstream.operators import purchases as pu
from flatstream.operators import wide
from flatstream.plans.common import records
from flatstream.sources import tables
from flatstream.sources import topic_stream as ts

COORDS = msg.COORDS
NO_HEADERS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "record_ts"]
UTC = dt.timezone.utc


def _at(text: str) -> F.Column:
    """A timestamp literal for an instant given in UTC."""
    return F.lit(dt.datetime.fromisoformat(text).replace(tzinfo=UTC))


def dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (topic, kafka_partition, kafka_offset): records read twice count once."""
    return msg.drop_copies(tables.topic_records(spark, data_dir))


def record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic, key and value of every record, copies included."""
    return tables.topic_records(spark, data_dir).select("topic", "msg_key", "msg_value")


def topic_filter(spark: SparkSession, data_dir: str, topic: str = "store.customers") -> DataFrame:
    """The records of one topic (matched exactly), copies included."""
    return tables.topic_records(spark, data_dir).filter(F.col("topic") == F.lit(topic)).select(*NO_HEADERS)


def topic_read(spark: SparkSession, data_dir: str, topics=("store.orders", "store.clicks")) -> DataFrame:
    """The records of a set of topics from the earliest offset, each once."""
    df = tables.topic_records(spark, data_dir, topics=list(topics)).select(*NO_HEADERS)
    return msg.drop_copies(df)


def batch_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per topic, the first ``n`` records by (kafka_partition, kafka_offset).

    The rank filter lets Spark keep only the top ``n`` per topic in every task
    before the shuffle, so a hot topic never reaches one task whole. Copies
    share a dense rank, so the limit applies to distinct records and only the
    few rows kept are deduplicated.
    """
    df = tables.topic_records(spark, data_dir).select("topic", "kafka_partition", "kafka_offset", "msg_value")
    w = Window.partitionBy("topic").orderBy("kafka_partition", "kafka_offset")
    top = df.withColumn("_rank", F.dense_rank().over(w)).filter(F.col("_rank") <= n).drop("_rank")
    return msg.drop_copies(top)


def latest_per_message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted keyed topics: the latest record per key, deletes (null values) applied.

    ``max_by`` aggregates map-side first, so a hot key costs one partial
    row per task; copies do not change a maximum and need no removal.
    """
    df = tables.topic_records(spark, data_dir).filter(F.col("msg_key").isNotNull())
    order = F.struct("record_ts", "kafka_partition", "kafka_offset")
    latest = df.groupBy("topic", "msg_key").agg(
        F.max_by(F.struct("kafka_partition", "kafka_offset", "record_ts", "msg_value"), order).alias("_r")
    )
    return latest.filter(F.col("_r.msg_value").isNotNull()).select(
        "topic", "msg_key", "_r.kafka_partition", "_r.kafka_offset", "_r.record_ts", "_r.msg_value"
    )


def relax_nullability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic log unchanged, with every column and nested field nullable."""
    return wide.relax_nullability(tables.topic_records(spark, data_dir))


# ---- purchases ---------------------------------------------------------------

def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    df = records(spark, data_dir, topics=["store.purchases"],
                 columns=("topic", "kafka_partition", "kafka_offset", "msg_value", "record_ts"))
    return df.filter(F.col("msg_value").isNotNull())


def strip_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase messages without their 40-character envelope, uncapped."""
    df = _purchases(spark, data_dir)
    return df.select(*COORDS, pu.strip_envelope(F.col("msg_value")).alias("payload"))


def strip_envelope_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope cut and payload capped at 560 characters, flagging what the cap breaks."""
    df = _purchases(spark, data_dir)
    capped = df.select(*COORDS, pu.strip_envelope(F.col("msg_value"), cap=pu.PAYLOAD_CAP).alias("payload"))
    return capped.withColumn("parsed", pu.parses_as_object(F.col("payload")))


def extracted_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """All purchase records with ``_found`` and the four ids (internal)."""
    df = _purchases(spark, data_dir).withColumn("payload", pu.strip_envelope(F.col("msg_value")))
    return pu.extract_records(df)


def extract_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase record found at any depth of each payload, its four 32-bit ids."""
    out = extracted_purchases(spark, data_dir)
    items = F.expr(
        "IF(_found, array(named_struct('rowkey', rowkey, 'id_compra', id_compra, "
        "'id_compra_entrega', id_compra_entrega, 'id_frete_entrega_tipo', id_frete_entrega_tipo)), array())"
    )
    return (
        out.select(*COORDS, F.explode_outer(items).alias("_p"))
        .filter(F.col("_p").isNotNull())
        .select(*COORDS, "_p.*")
    )


def parse_untyped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload parsed with no schema: valid or not, and its sorted top-level keys."""
    df = _purchases(spark, data_dir).select(*COORDS, pu.strip_envelope(F.col("msg_value")).alias("payload"))
    return df.select(
        *COORDS,
        msg.json_document(F.col("payload")).isNotNull().alias("is_valid"),
        pu.top_keys(F.col("payload")).alias("top_keys"),
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchase rows with 32-bit ints as text and the record time as a UTC date."""
    out = extracted_purchases(spark, data_dir)
    items = F.expr(
        "IF(_found, array(named_struct('rowkey', rowkey, 'id_compra', id_compra, "
        "'id_compra_entrega', id_compra_entrega, 'id_frete_entrega_tipo', id_frete_entrega_tipo, "
        "'record_ts', record_ts)), array())"
    )
    typed = (
        out.select(*COORDS, F.explode_outer(items).alias("_p"))
        .filter(F.col("_p").isNotNull())
        .select(*COORDS, "_p.*")
    )
    # The coordinates keep their types; only the purchase columns are coerced.
    ids = typed.select(
        *[F.col(c).cast("string" if c == "topic" else "long").alias(f"_k{i}") for i, c in enumerate(COORDS)],
        "rowkey", "id_compra", "id_compra_entrega", "id_frete_entrega_tipo", "record_ts",
    )
    coerced = wide.coerce_types(ids, rename={"record_ts": "record_date"})
    return coerced.select(
        F.col("_k0").alias("topic"), F.col("_k1").cast("int").alias("kafka_partition"),
        F.col("_k2").alias("kafka_offset"),
        "rowkey", "id_compra", "id_compra_entrega", "id_frete_entrega_tipo", "record_date",
    )


# ---- consumer offsets --------------------------------------------------------

def _latest_commits(spark: SparkSession, data_dir: str, group: str | None = None) -> DataFrame:
    df = tables.read_table(spark, data_dir, "consumer_offsets")
    if group is not None:
        df = df.filter(F.col("group_id") == F.lit(group))
    latest = df.groupBy("group_id", "topic", "kafka_partition").agg(
        F.max_by(F.struct("committed_offset", "committed_at"), F.struct("committed_at", "committed_offset")).alias("_c")
    )
    return latest.select("group_id", "topic", "kafka_partition", "_c.committed_offset", "_c.committed_at")


def latest_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current committed offset of each consumer group and partition.

    The latest commit wins (ties to the larger offset), even when it moved
    the offset back; repeated commit rows change nothing.
    """
    return _latest_commits(spark, data_dir)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group is behind the end of every partition it has committed on.

    The committed offsets of a partition cut it into gaps. Records are counted
    once per gap, whatever the number of groups; a group is behind by the gaps
    from its own offset on.
    """
    part = ["topic", "kafka_partition"]
    commits = _latest_commits(spark, data_dir)
    cuts = commits.groupBy(*part).agg(F.array_sort(F.collect_set("committed_offset")).alias("cuts"))
    offsets = records(spark, data_dir, columns=(*part, "kafka_offset"))
    passed = F.size(F.filter("cuts", lambda cut: cut <= F.col("kafka_offset")))
    gaps = offsets.join(cuts, part).groupBy(*part, passed.alias("passed")).agg(
        F.count(F.lit(1)).alias("n"), F.max("kafka_offset").alias("last"))
    own = commits.join(cuts, part).withColumn("place", F.array_position("cuts", F.col("committed_offset")))
    end = F.coalesce(F.max("last") + 1, F.lit(0)).cast("long")
    return own.join(gaps, part, "left").groupBy("group_id", *part, "committed_offset").agg(
        end.alias("end_offset"),
        F.greatest(end - F.col("committed_offset"), F.lit(0)).cast("long").alias("lag"),
        F.coalesce(F.sum(F.when(F.col("passed") >= F.col("place"), F.col("n"))), F.lit(0)).cast("long").alias("behind"))


def resume_after_stop(spark: SparkSession, data_dir: str, group: str = "ingest-main") -> DataFrame:
    """The records a stopped group reads on restart: from its committed offsets on, each once."""
    commits = _latest_commits(spark, data_dir, group).select("topic", "kafka_partition", "committed_offset")
    df = records(spark, data_dir, columns=("topic", "kafka_partition", "kafka_offset", "msg_key", "record_ts"))
    return (
        df.join(commits, ["topic", "kafka_partition"], "left")
        .filter(F.col("committed_offset").isNull() | (F.col("kafka_offset") >= F.col("committed_offset")))
        .select(*COORDS, "msg_key", "record_ts")
    )


def start_from_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the oldest offsets: per partition, records read and the offset range."""
    df = records(spark, data_dir, columns=("topic", "kafka_partition", "kafka_offset"))
    return df.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )


def start_from_timestamp(spark: SparkSession, data_dir: str, instant: str = "2026-05-08T00:00:00") -> DataFrame:
    """Records from the first offset of each partition whose time reaches ``instant``.

    Later records whose time is before the instant (late ones) are read all
    the same; partitions with no record at or after it give nothing.
    """
    df = records(spark, data_dir, columns=("topic", "kafka_partition", "kafka_offset", "record_ts"))
    starts = ts.offsets_for_time(df, dt.datetime.fromisoformat(instant).replace(tzinfo=UTC))
    return ts.from_offsets(df, starts, unlisted="none").select(*COORDS, "record_ts")


# ---- SQL stating the result (DuckDB, tables as views named after them) --------
# Each constant states what the job of the same name returns, for tests.

DEDUPE_REDELIVERED_SQL = """
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
FROM topic_records
"""

RECORD_FIELDS_SQL = "SELECT topic, msg_key, msg_value FROM topic_records"

TOPIC_FILTER_SQL = """
SELECT topic, kafka_partition, kafka_offset, msg_key, msg_value, record_ts
FROM topic_records WHERE topic = 'store.customers'
"""

TOPIC_READ_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value, record_ts
FROM topic_records WHERE topic IN ('store.orders', 'store.clicks')
"""

BATCH_PREVIEW_SQL = """
SELECT topic, kafka_partition, kafka_offset, msg_value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY kafka_partition, kafka_offset) AS rn
  FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM topic_records)
) WHERE rn <= 20
"""

LATEST_PER_MESSAGE_KEY_SQL = """
SELECT topic, msg_key, kafka_partition, kafka_offset, record_ts, msg_value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, msg_key
                               ORDER BY record_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM topic_records WHERE msg_key IS NOT NULL
) WHERE rn = 1 AND msg_value IS NOT NULL
"""

RELAX_NULLABILITY_SQL = "SELECT * FROM topic_records"

STRIP_ENVELOPE_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, substr(msg_value, 41) AS payload
FROM topic_records WHERE topic = 'store.purchases' AND msg_value IS NOT NULL
"""

LATEST_COMMITTED_OFFSETS_SQL = """
SELECT group_id, topic, kafka_partition, committed_offset, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, kafka_partition
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_offsets
) WHERE rn = 1
"""

CONSUMER_LAG_SQL = """
WITH c AS (""" + LATEST_COMMITTED_OFFSETS_SQL + """),
r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM topic_records),
e AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset FROM r GROUP BY ALL)
SELECT c.group_id, c.topic, c.kafka_partition, c.committed_offset,
       coalesce(e.end_offset, 0) AS end_offset,
       greatest(coalesce(e.end_offset, 0) - c.committed_offset, 0) AS lag,
       (SELECT count(*) FROM r WHERE r.topic = c.topic AND r.kafka_partition = c.kafka_partition
          AND r.kafka_offset >= c.committed_offset) AS behind
FROM c LEFT JOIN e USING (topic, kafka_partition)
"""

RESUME_AFTER_STOP_SQL = """
WITH c AS (SELECT * FROM (""" + LATEST_COMMITTED_OFFSETS_SQL + """) WHERE group_id = 'ingest-main')
SELECT DISTINCT r.topic, r.kafka_partition, r.kafka_offset, r.msg_key, r.record_ts
FROM topic_records r LEFT JOIN c USING (topic, kafka_partition)
WHERE c.committed_offset IS NULL OR r.kafka_offset >= c.committed_offset
"""

START_FROM_EARLIEST_SQL = """
SELECT topic, kafka_partition, count(*) AS records, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM topic_records) GROUP BY ALL
"""

START_FROM_TIMESTAMP_SQL = """
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, record_ts FROM topic_records),
s AS (SELECT topic, kafka_partition, min(kafka_offset) AS start FROM r
      WHERE record_ts >= TIMESTAMPTZ '2026-05-08 00:00:00+00' GROUP BY ALL)
SELECT r.topic, r.kafka_partition, r.kafka_offset, r.record_ts
FROM r JOIN s USING (topic, kafka_partition) WHERE r.kafka_offset >= s.start
"""
