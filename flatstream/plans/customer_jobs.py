"""Named jobs that bring the messages of several topics together by customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstream.functions import json_walk as jw
from flatstream.operators import messages as msg
from flatstream.plans.common import records

COORDS = msg.COORDS
#: What puts the messages of a customer in order.
ORDER = ["record_ts", "kafka_partition", "kafka_offset", "elem"]


def timed_messages(spark: SparkSession, data_dir: str, topics: list[str]) -> DataFrame:
    """Valid messages of some topics, one row per element, with the time of their record."""
    parsed = msg.parse(records(spark, data_dir, topics=topics, columns=(*COORDS, "msg_value", "record_ts")))
    found = parsed.select(*COORDS, "record_ts", F.posexplode_outer("_elems").alias("elem", "doc"))
    return found.filter(F.col("doc").isNotNull())


def whole_number(path: str) -> Column:
    """The 64-bit integer at a path of ``doc``; null if anything else is there."""
    kind = F.schema_of_variant(F.try_variant_get("doc", path, "variant"))
    return F.when(kind == "BIGINT", F.try_variant_get("doc", path, "bigint"))


def text_at(path: str) -> Column:
    """The scalar at a path of ``doc`` as text."""
    return F.expr(jw.scalar_text(f"try_variant_get(doc, '{path}', 'variant')"))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: latest profile, numbers of orders and clicks, last activity.

    Messages are combined by customer and item first, so a customer with very
    many orders is spread over tasks.
    """
    topic = F.col("topic")
    by_topic = lambda customers, orders, clicks: (
        F.when(topic == "store.customers", customers).when(topic == "store.orders", orders).when(topic == "store.clicks", clicks))
    profile = F.struct(text_at("$.customer.name").alias("name"), text_at("$.customer.email").alias("email"),
                       text_at("$.customer.nation.name").alias("nation"))
    found = timed_messages(spark, data_dir, ["store.customers", "store.orders", "store.clicks"]).select(
        "topic", *ORDER,
        by_topic(whole_number("$.customer.id"), whole_number("$.order.customer.id"), whole_number("$.event.user")).alias("customer_id"),
        by_topic(F.lit(None), text_at("$.order.id"), text_at("$.event.id")).alias("item"),
        F.when(topic == "store.customers", profile).alias("profile"),
    ).filter("customer_id is not null")
    when = F.when(topic == "store.customers", F.struct(*ORDER))
    items = found.groupBy("customer_id", "topic", "item").agg(
        F.max_by("profile", when).alias("profile"), F.max(when).alias("profile_order"), F.max("record_ts").alias("last_seen"))
    has_item = F.col("item").isNotNull()
    return items.groupBy("customer_id").agg(
        F.max_by("profile", "profile_order").alias("p"),
        F.count_if((topic == "store.orders") & has_item).alias("orders"),
        F.count_if((topic == "store.clicks") & has_item).alias("clicks"),
        F.max("last_seen").alias("last_seen"),
    ).select("customer_id", "p.name", "p.email", "p.nation", "orders", "clicks", "last_seen")


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the campaign source of its customer's latest click up to the order.

    A customer's messages are searched hour by hour. Only the last click of each
    hour is carried on to later hours, so no task holds all messages of a busy customer.
    """
    found = timed_messages(spark, data_dir, ["store.orders", "store.clicks"])
    orders = found.filter((F.col("topic") == "store.orders") & F.try_variant_get("doc", "$.order", "map<string,variant>").isNotNull())
    orders = orders.select(*ORDER, F.lit(True).alias("is_order"), whole_number("$.order.id").alias("order_id"),
                           whole_number("$.order.customer.id").alias("customer_id"), F.lit(None).cast("string").alias("source"))
    source = F.try_variant_get("doc", "$.event.props['utm.source']", "variant")
    clicks = found.filter((F.col("topic") == "store.clicks") & (F.schema_of_variant(source) == "STRING"))
    clicks = clicks.select(*ORDER, F.lit(False).alias("is_order"), F.lit(None).cast("bigint").alias("order_id"),
                           whole_number("$.event.user").alias("customer_id"), source.cast("string").alias("source"))
    click = F.when(~F.col("is_order"), F.struct("source", F.col("record_ts").alias("click_ts")))
    events = orders.union(clicks).filter("customer_id is not null").withColumn("click", click).withColumn("hour", F.date_trunc("hour", "record_ts"))

    up_to_now = Window.partitionBy("customer_id", "hour").orderBy("record_ts", "is_order", "kafka_partition", "kafka_offset", "elem")
    within = events.withColumn("recent", F.last("click", ignorenulls=True).over(up_to_now.rowsBetween(Window.unboundedPreceding, 0)))
    hours = events.groupBy("customer_id", "hour").agg(F.max_by("click", F.when(~F.col("is_order"), F.struct(*ORDER))).alias("click"))
    before = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("customer_id", "hour", F.last("click", ignorenulls=True).over(before).alias("earlier"))
    known = within.filter("is_order").join(carried, ["customer_id", "hour"]).withColumn("c", F.coalesce("recent", "earlier"))

    columns = ["kafka_partition", "kafka_offset", "elem", "order_id", "customer_id"]
    unknown = orders.filter("customer_id is null").select(*columns, "source", F.lit(None).cast("timestamp").alias("click_ts"))
    return known.select(*columns, "c.source", "c.click_ts").union(unknown)
