"""Named jobs that read known paths of messages into typed, wide tables.

Messages are parsed once into VARIANT values; known paths are read with
``try_variant_get`` and the wide-table operators do the exploding and lining
up. No schema inference pass is needed when the paths are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstream.functions import json_walk as jw
from flatstream.operators import messages as msg
from flatstream.operators import wide
from flatstream.plans.common import records
from flatstream.sources import tables

COORDS = msg.COORDS


def messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Valid messages of one topic, one row per element: coordinates, elem, doc (variant)."""
    parsed = msg.parse(records(spark, data_dir, topics=[topic]))
    out = parsed.select(*COORDS, F.posexplode_outer("_elems").alias("elem", "doc"))
    return out.filter(F.col("doc").isNotNull())


def _get(doc: str, path: str, dtype: str = "string") -> Column:
    return F.try_variant_get(F.col(doc), path, dtype)




def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per order line; an order without lines keeps one row of nulls."""
    orders = messages(spark, data_dir, "store.orders").filter(
        _get("doc", "$.order", "map<string,variant>").isNotNull()
    )
    flat = orders.select(
        *COORDS,
        F.col("elem").cast("int").alias("elem"),
        _get("doc", "$.order.id", "bigint").alias("order_id"),
        _get("doc", "$.order.status").alias("status"),
        _get("doc", "$.order.placed_at").alias("placed_at"),
        _get("doc", "$.order.customer.id", "bigint").alias("customer_id"),
        _get("doc", "$.order.items", "array<variant>").alias("items"),
    )
    lines = wide.explode_column(flat, "items", pos="item_pos", outer=True)
    item = F.col("items")
    return lines.select(
        *COORDS,
        "elem",
        F.col("item_pos").cast("int").alias("item_pos"),
        "order_id",
        "status",
        "placed_at",
        "customer_id",
        F.try_variant_get(item, "$.line", "bigint").alias("line_no"),
        F.try_variant_get(item, "$.sku", "string").alias("sku"),
        F.expr(jw.scalar_text("try_variant_get(items, '$.qty', 'variant')")).alias("qty"),
        F.try_variant_get(item, "$.price", "double").alias("price"),
    )


def explode_one_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag of each order, with the order's id and status."""
    orders = messages(spark, data_dir, "store.orders")
    flat = orders.select(
        *COORDS,
        F.col("elem").cast("int").alias("elem"),
        _get("doc", "$.order.id", "bigint").alias("order_id"),
        _get("doc", "$.order.status").alias("status"),
        _get("doc", "$.order.tags", "array<variant>").alias("tag"),
    )
    out = wide.explode_column(flat, "tag", pos="position")
    return out.select(
        *COORDS, "elem", F.col("position").cast("int").alias("position"), "order_id", "status",
        F.expr(jw.scalar_text("tag")).alias("tag"),
    )


SURVEY_ARRAYS = {
    "delivery_q1_option": "$.survey.delivery.q1.options",
    "delivery_q2_option": "$.survey.delivery.q2.options",
    "product_q1_option": "$.survey.product.q1.options",
}


def _surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    surveys = messages(spark, data_dir, "store.surveys")
    return surveys.select(
        *COORDS,
        _get("doc", "$.respondent").alias("respondent"),
        *[_get("doc", p, "array<string>").alias(n) for n, p in SURVEY_ARRAYS.items()],
        _get("doc", "$.survey.delivery.q1.answer").alias("delivery_q1_answer"),
    )


def _survey_rows(spark: SparkSession, data_dir: str, align: str) -> DataFrame:
    out = wide.zip_explode(_surveys(spark, data_dir), list(SURVEY_ARRAYS), align=align, pos="pos")
    return out.select(
        *COORDS, F.col("pos").cast("int").alias("pos"), "respondent", *SURVEY_ARRAYS, "delivery_q1_answer"
    )


def zip_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey options per question side by side: max(1, longest) rows per message."""
    return _survey_rows(spark, data_dir, "longest")


def zip_explode_shortest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey options side by side, cut to the shortest array."""
    return _survey_rows(spark, data_dir, "shortest")


def _order_arrays(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = messages(spark, data_dir, "store.orders").select(
        *COORDS,
        _get("doc", "$.order.items", "array<variant>").alias("item"),
        _get("doc", "$.order.payments", "array<variant>").alias("payment"),
    )
    items = wide.explode_column(orders.select(*COORDS, "item"), "item", pos="position").select(
        *COORDS, F.col("position").cast("int").alias("position"),
        F.try_variant_get(F.col("item"), "$.sku", "string").alias("sku"),
    )
    payments = wide.explode_column(orders.select(*COORDS, "payment"), "payment", pos="position").select(
        *COORDS, F.col("position").cast("int").alias("position"),
        F.try_variant_get(F.col("payment"), "$.method", "string").alias("method"),
    )
    return items, payments


def align_arrays_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items and payments lined up by position, positions present in both."""
    items, payments = _order_arrays(spark, data_dir)
    return wide.align_by_position(items, payments, COORDS, how="inner").select(
        *COORDS, "position", "sku", "method"
    )


def align_arrays_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items and payments lined up by position, the shorter side padded with nulls."""
    items, payments = _order_arrays(spark, data_dir)
    return wide.align_by_position(items, payments, COORDS, how="full").select(
        *COORDS, "position", "sku", "method"
    )


def order_lines_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as a typed wide table, one column per flat name.

    The schema covering every order message is inferred first; messages are
    parsed with it, their structs flattened into path-named columns (leaves
    under ``order.items`` become parallel arrays), and the item arrays are
    exploded side by side: one row per item, or one row for an order with
    none. Messages whose flat names collide are left out.
    """
    from flatstream.operators import schema as sc

    records = msg.drop_copies(
        tables.topic_records(spark, data_dir, topics=["store.orders"]).select(*COORDS, "msg_value")
    )
    prep = msg.checked(records)
    usable = prep.select(*COORDS, F.explode_outer(F.expr("IF(_reason IS NULL, array(msg_value), array())")).alias("_t"))
    usable = usable.filter(F.col("_t").isNotNull())
    ddl = sc.infer(usable.withColumnRenamed("_t", "msg_value").withColumn("topic", F.lit("store.orders")),
                   keep_collisions=False).get("store.orders", "struct<>")
    typed = usable.select(*COORDS, F.from_json("_t", ddl).alias("_m")).select(*COORDS, "_m.*")
    flat = wide.flatten(typed, exclude=COORDS)
    items = [f.name for f in flat.schema.fields if f.name.startswith("order_items_")]
    if not items:
        return flat
    return wide.zip_explode(flat, items, pos="item_pos")


# ---- SQL stating the result (DuckDB, tables as views named after them) --------

ORDER_LINES_SQL = """
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, trim(msg_value, E' \\t\\n\\r') AS v
           FROM topic_records WHERE topic = 'store.orders' AND msg_value IS NOT NULL),
o AS (SELECT topic, kafka_partition, kafka_offset, 0 AS elem, CAST(v AS JSON) AS doc FROM r
      WHERE json_valid(v) AND json_type(CAST(v AS JSON)) = 'OBJECT'
        AND json_type(CAST(v AS JSON), '$.order') = 'OBJECT'),
i AS (SELECT o.*, CASE WHEN json_type(doc, '$.order.items') = 'ARRAY'
                        THEN CAST(json_array_length(doc, '$.order.items') AS BIGINT) ELSE 0 END AS n FROM o),
lines AS (SELECT *, unnest(CASE WHEN n > 0 THEN range(n) ELSE [NULL] END) AS item_pos FROM i)
SELECT topic, kafka_partition, kafka_offset, CAST(elem AS INTEGER) AS elem, CAST(item_pos AS INTEGER) AS item_pos,
  TRY_CAST(doc->>'$.order.id' AS BIGINT) AS order_id,
  doc->>'$.order.status' AS status,
  doc->>'$.order.placed_at' AS placed_at,
  TRY_CAST(doc->>'$.order.customer.id' AS BIGINT) AS customer_id,
  TRY_CAST(doc->>('$.order.items[' || item_pos || '].line') AS BIGINT) AS line_no,
  doc->>('$.order.items[' || item_pos || '].sku') AS sku,
  CASE WHEN json_type(doc, '$.order.items[' || item_pos || '].qty') IN ('NULL') THEN NULL
       ELSE doc->>('$.order.items[' || item_pos || '].qty') END AS qty,
  TRY_CAST(doc->>('$.order.items[' || item_pos || '].price') AS DOUBLE) AS price
FROM lines
"""
