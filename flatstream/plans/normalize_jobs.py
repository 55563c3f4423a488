"""Named jobs that normalize and flatten the topic log.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the topic log
as ``topic_records.parquet``, and returns a DataFrame. Copies of a record
(equal topic, partition and offset) count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstream.functions import json_items as ji
from flatstream.operators import flatten as fl
from flatstream.operators import messages as msg
from flatstream.operators import normalize as nz
from flatstream.plans.common import ALL_BUT_PURCHASES, dense_index, records, run_dir

COORDS = msg.COORDS


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of every topic but purchases as flat rows, one row per non-null leaf."""
    rec = records(spark, data_dir, exclude=ALL_BUT_PURCHASES)
    return nz.normalize_leaves(rec)


def normalize_depth_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like normalize_messages, exploding top-level arrays only; deeper arrays stay JSON text."""
    rec = records(spark, data_dir, exclude=ALL_BUT_PURCHASES)
    return nz.normalize_leaves(rec, max_levels=1)


def normalize_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per normalized row with the array position taken at every exploded level."""
    rec = records(spark, data_dir, exclude=ALL_BUT_PURCHASES)
    return nz.normalize_positions(rec)


def normalized_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: valid messages, the normalized rows they give, and rejected records."""
    rec = records(spark, data_dir, exclude=ALL_BUT_PURCHASES)
    normal = nz.normalized(rec, with_values=False)
    per_record = normal.select(
        "topic",
        F.when(F.col("_reason").isNull(), F.size("_elems")).otherwise(0).alias("m"),
        F.size("_rows").alias("r"),
        F.col("_reason").isNotNull().cast("long").alias("x"),
    )
    return per_record.groupBy("topic").agg(
        F.sum("m").cast("long").alias("messages"),
        F.sum("r").cast("long").alias("rows"),
        F.sum("x").cast("long").alias("rejected"),
    )


def rejected_records(prep: DataFrame) -> DataFrame:
    """Records that cannot be normalized, with the first reason that applies."""
    items = F.expr(
        "IF(_reason IS NULL, array(), array(named_struct('reason', _reason, 'msg_value', msg_value)))"
    )
    out = prep.select(*COORDS, F.explode_outer(items).alias("_i")).filter(F.col("_i").isNotNull())
    return out.select(*COORDS, F.col("_i.reason").alias("reason"), F.col("_i.msg_value").alias("msg_value"))


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets aside every record that cannot be normalized, written to a rejects table."""
    rec = records(spark, data_dir, exclude=ALL_BUT_PURCHASES)
    rejects = rejected_records(msg.checked(rec))
    path = run_dir(spark, "rejects")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def position_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense, gap-free index over all normalized rows, ordered by their keys."""
    rec = records(spark, data_dir, exclude=ALL_BUT_PURCHASES)
    rows = nz.normalize_positions(rec).drop("pos")
    return dense_index(rows, [*COORDS, "elem", "row_no"], "idx")


def topic_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized orders and customers merged by column name into one stream."""
    parts = []
    for t in ("store.orders", "store.customers"):
        rec = records(spark, data_dir, topics=[t])
        parts.append(nz.normalize_leaves(rec))
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def _text_prepared(spark: SparkSession, data_dir: str, topics=None, exclude=None) -> DataFrame:
    rec = records(spark, data_dir, topics=topics, exclude=exclude)
    return fl.prepared_text(rec)


def flatten_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structs flattened to path names, leaves under arrays of structs as parallel arrays."""
    out = fl.flatten_messages(_text_prepared(spark, data_dir, exclude=ALL_BUT_PURCHASES))
    return out.drop("is_array")


def scalar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaves of flatten_messages whose path crosses no array."""
    out = fl.flatten_messages(_text_prepared(spark, data_dir, exclude=ALL_BUT_PURCHASES))
    return out.filter(~F.col("is_array")).drop("is_array")


def array_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaves of flatten_messages that are arrays."""
    out = fl.flatten_messages(_text_prepared(spark, data_dir, exclude=ALL_BUT_PURCHASES))
    return out.filter(F.col("is_array")).drop("is_array")


def flatten_structs_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structs flattened to path names; every array kept whole as JSON text."""
    return fl.flatten_structs_only(_text_prepared(spark, data_dir, exclude=ALL_BUT_PURCHASES))


def expand_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The direct fields of each order message's ``order`` object."""
    return fl.expand_struct(_text_prepared(spark, data_dir, topics=["store.orders"]), "order")


def explode_each_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every array leaf of flattened order messages exploded on its own."""
    out = fl.array_leaves(_text_prepared(spark, data_dir, topics=["store.orders"]))
    return out.select("array_path", *COORDS, "elem", "position", "value")


def name_collision_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose distinct key paths flatten to names equal ignoring case."""
    rec = records(spark, data_dir, exclude=ALL_BUT_PURCHASES)
    pairs = lambda elem, message: ((elem, *pair) for pair in ji.collision_pairs(message))
    return ji.item_rows(msg.parse(rec, as_written=True), COORDS, pairs, "elem int, path_a string, path_b string, flat_name string")


def path_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key path of a topic's messages with its kind and how many messages hold it.

    A key whose value is an array is written with ``[]``; kind is
    ``object``, ``array`` or ``leaf`` (non-null scalar).
    """
    rec = records(spark, data_dir, exclude=ALL_BUT_PURCHASES)
    per_message = ji.item_rows(msg.parse(rec, as_written=True), ["topic"], message_paths, "path string, kind string")
    return per_message.groupBy("topic", "path", "kind").agg(F.count(F.lit(1)).alias("n_messages"))


def message_paths(elem: int, message: dict) -> set[tuple[str, str]]:
    """Key paths of one message with their kinds; an array and its elements share a path."""
    found, todo = set(), [("", message)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            found.add((path, "object"))
            todo += [(f"{path}/{k}" + "[]" * isinstance(v, list), v) for k, v in value.items()]
        elif isinstance(value, list):
            found.add((path, "array"))
            todo += [(path, v) for v in value]
        elif value is not None:
            found.add((path, "leaf"))
    return {(path[1:], kind) for path, kind in found if path}


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each topic's leaf fields appear, vanish and change kind over time."""
    rec = records(spark, data_dir, exclude=ALL_BUT_PURCHASES,
                  columns=("topic", "kafka_partition", "kafka_offset", "msg_value", "record_ts"))
    def kinds(elem: int, message: dict) -> set[tuple[str, str]]:
        found = ((path, ji.kind_of(v)) for path, v in ji.nodes(message) if v is not None and not isinstance(v, (dict, list)))
        return {("_".join(k.replace(".", "_") for k in path if k is not ji.ARRAY), kind) for path, kind in found}

    per_message = ji.item_rows(msg.parse(rec, as_written=True), ["topic", "record_ts"], kinds, "path string, kind string")
    return per_message.groupBy("topic", "path", "kind").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )
