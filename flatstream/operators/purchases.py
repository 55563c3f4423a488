"""Enveloped purchase messages: strip the envelope, parse, find the record.

A purchase message is a 40-character envelope (``$``, a 36-character id, two
characters and ``:``) followed by JSON. The purchase itself is the object
under a key named ``Compra``, which may sit at any depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstream.functions import json_walk as jw
from flatstream.operators import messages as msg

ENVELOPE = 40
PAYLOAD_CAP = 560

# Fields of a purchase record, as written in the message, and our column names.
PURCHASE_FIELDS = [
    ("rowkey", "rowkey"),
    ("IdCompra", "id_compra"),
    ("IdCompraEntrega", "id_compra_entrega"),
    ("IdFreteEntregaTipo", "id_frete_entrega_tipo"),
]
RECORD_KEY = "Compra"


def strip_envelope(value: Column, prefix: int = ENVELOPE, cap: int | None = None) -> Column:
    """The text after the first ``prefix`` characters (not bytes), at most ``cap`` long."""
    start = F.lit(prefix + 1)
    if cap is None:
        return F.substr(value, start)
    return F.substr(value, start, F.lit(cap))


def parses_as_object(text: Column) -> Column:
    doc = msg.json_document(msg.trimmed(text))
    return F.coalesce(F.try_variant_get(doc, "$", "map<string,variant>").isNotNull(), F.lit(False))


def top_keys(text: Column) -> Column:
    """Sorted top-level keys when the text is a JSON object, else null."""
    doc = msg.json_document(text)
    return F.array_sort(F.map_keys(F.try_variant_get(doc, "$", "map<string,variant>")))


def extract_records(payloads: DataFrame, text_col: str = "payload") -> DataFrame:
    """Finds the purchase object at any depth and reads its four 32-bit ids.

    The last match wins, ordering matches by key path (key names, then array
    positions). Adds ``_found`` (true when a complete record was read) and
    one int column per field; incomplete or out-of-range records are not
    found.
    """
    marked = payloads.withColumn("_text", jw.with_marked_numbers(F.col(text_col)))
    doc = msg.json_document(F.col("_text"), as_written=True)
    walked = msg.walk(marked.withColumn("_elems", F.when(doc.isNotNull(), F.array(doc))))
    match = (
        f"array_max(transform(filter(_nodes, x -> x.c = {jw.OBJECT} AND size(x.p) > 0 "
        f"AND element_at(x.p, -1) = '{RECORD_KEY}'), x -> named_struct('p', x.p, 'q', x.q)))"
    )
    out = walked.withColumn("_match", F.expr(match))
    for src, dst in PURCHASE_FIELDS:
        node = (
            f"try_element_at(filter(_nodes, x -> x.c = {jw.SCALAR} AND x.q = _match.q "
            f"AND x.p = concat(_match.p, array('{src}'))), 1)"
        )
        value = (
            f"IF({node}.y = 'integer' AND try_cast({node}.s AS BIGINT) BETWEEN -2147483648 AND 2147483647, "
            f"CAST({node}.s AS INT), NULL)"
        )
        out = out.withColumn(dst, F.expr(f"IF(_match IS NULL, NULL, {value})"))
    found = F.lit(True)
    for _, dst in PURCHASE_FIELDS:
        found = found & F.col(dst).isNotNull()
    return out.withColumn("_found", F.coalesce(found, F.lit(False))).drop("_nodes", "_match", "_elems", "_text")
