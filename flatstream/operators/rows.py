"""Flat rows: the normalized form every sink and transform receives.

A flat-rows DataFrame has one Spark row per normalized row:

``topic, kafka_partition, kafka_offset, record_ts, elem, row_no, fields``

where ``fields`` is ``array<struct<field:string, value:string>>`` holding the
row's non-null leaves (flat name and text). Keeping the fields of a row
together lets a sink read a key field of the row, build one document per row,
or write one cell per field, without regrouping anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstream.functions import json_walk as jw
from flatstream.operators import messages as msg
from flatstream.operators import normalize as nz

COORDS = msg.COORDS
SOURCE = [*COORDS, "record_ts", "elem", "row_no"]


def flat_rows(records: DataFrame, keys: list[str] | None = None,
              value_col: str = "msg_value") -> tuple[DataFrame, DataFrame]:
    """Normalizes records into flat rows; also returns the rejected records.

    ``records`` needs its key columns (by default the topic-log coordinates
    and ``record_ts``) and the message text. Returns ``(rows, rejects)``.
    """
    rows, rejects, _ = flat_rows_cached(records, keys, value_col, cache=False)
    return rows, rejects


def flat_rows_cached(records: DataFrame, keys: list[str] | None = None,
                     value_col: str = "msg_value", cache: bool = True, by_element: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Like :func:`flat_rows`, from one normalized frame that is persisted.

    Writing rows and rejects then runs the normalization once. Returns
    ``(rows, rejects, normalized)``; the caller unpersists ``normalized``.

    With ``by_element``, rejects also list single elements whose names collide, by
    their number ``elem``; it is null where a record is rejected whole.
    """
    keep = keys if keys is not None else [*COORDS, "record_ts"]
    normal = nz.normalized(records, value_col=value_col, by_element=by_element)
    normal = normal.select(*keep, value_col, "_reason", "_rows", *(["_refused"] if by_element else []))
    if cache:
        normal = normal.persist()
    rows = nz.row_table(normal, keep=keep).select(
        *keep,
        "elem",
        "row_no",
        F.expr(
            f"transform(filter(leaves, l -> l.c = {jw.SCALAR}), l -> named_struct('field', l.n, 'value', l.s))"
        ).alias("fields"),
    )
    whole = f"array(named_struct('elem', CAST(NULL AS INT), 'reason', _reason, 'msg_value', {value_col}))"
    single = f"transform(_refused, e -> named_struct('elem', e, 'reason', 'name_collision', 'msg_value', {value_col}))"
    items = F.expr(f"IF(_reason IS NULL, {single if by_element else 'array()'}, {whole})")
    rejects = (
        normal.select(*keep, F.explode_outer(items).alias("_i"))
        .filter(F.col("_i").isNotNull())
        .select(*keep, *(["_i.elem"] if by_element else []), "_i.reason", "_i.msg_value")
    )
    return rows, rejects, normal


def field_value(name: str) -> Column:
    """The text of one field of each flat row (null when the row lacks it)."""
    return F.expr(f"try_element_at(filter(fields, f -> f.field = '{name}'), 1).value")


def surrogate_key(*cols: str) -> Column:
    """Lower-case hex MD5 of ``topic:partition:offset:elem:row_no`` (numbers in decimal)."""
    parts = cols or ("topic", "kafka_partition", "kafka_offset", "elem", "row_no")
    return F.md5(F.concat_ws(":", *[F.col(c).cast("string") for c in parts]))


def long_form(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per field: the row's source columns, ``field`` and ``value``."""
    keep = keep if keep is not None else SOURCE
    return (
        rows.select(*keep, F.explode_outer("fields").alias("_f"))
        .filter(F.col("_f").isNotNull())
        .select(*keep, "_f.field", "_f.value")
    )


def document_id() -> Column:
    """Stable document id of a flat row: equal coordinates always give the same id."""
    return surrogate_key()
