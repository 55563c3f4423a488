"""Named jobs that write normalized rows as cells or documents in one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatstream.operators import normalize as nz
from flatstream.operators import rows as fr
from flatstream.plans.common import records, run_dir
from flatstream.streaming import sinks as sk

ROW_KEYS = [*fr.COORDS, "elem", "row_no"]


def _rows(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    rec = records(spark, data_dir, topics=[topic],
                  columns=("topic", "kafka_partition", "kafka_offset", "msg_value", "record_ts"))
    rows, _ = fr.flat_rows(rec)
    return rows


def _current(cells: DataFrame) -> DataFrame:
    return sk.current_cells(cells).select("row_key", "family", "qualifier", "value")


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows as cells of family ``dados`` keyed by customer_id, newest write winning."""
    sink = sk.CellSink("", "shop:customers", key="customer_id")
    return _current(sink.cells(_rows(spark, data_dir, "store.customers"), 0))


# Order fields written as cells, and their qualifiers.
ORDER_QUALIFIERS = {"order_status": "st", "order_channel": "ch", "order_customer_id": "cust"}


def mapped_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen order fields under chosen qualifiers, keyed by order_id."""
    sink = sk.CellSink("", "shop:orders", key="order_id", fields=ORDER_QUALIFIERS)
    return _current(sink.cells(_rows(spark, data_dir, "store.orders"), 0))


def surrogate_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with a row key derived from their source coordinates."""
    rec = records(spark, data_dir, topics=["store.catalog"])
    rows = nz.normalize_positions(rec).drop("pos")
    return rows.withColumn("row_key", fr.surrogate_key())


def surrogate_key_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows stored as cells of ``shop:catalog`` under their surrogate keys."""
    path = run_dir(spark, "surrogate_key_ingest")
    sink = sk.CellSink(path, "shop:catalog", writer="surrogate_key_ingest")
    sink.write(_rows(spark, data_dir, "store.catalog"), 0)
    return _current(sk.read_cell_log(spark, path))


def rows_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows appended as documents to ``shop.catalog``; one document per row."""
    path = run_dir(spark, "rows_to_documents")
    sink = sk.DocumentSink(path, "shop", "catalog", writer="rows_to_documents")
    sink.write(_rows(spark, data_dir, "store.catalog"), 0)
    return sk.document_fields(sk.read_collection(spark, sink.collection_path)).select(*ROW_KEYS, "field", "value")
