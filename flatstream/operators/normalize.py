"""Normalization: nested JSON messages to flat rows.

A message (one JSON object, or each object of a top-level array, numbered
``elem``) becomes flat rows:

* struct fields are followed down and named by their key path joined with
  ``_`` (dots inside keys become ``_``, case is kept);
* arrays that sit side by side are zipped by position, not crossed: an object
  gives ``max(1, longest array)`` rows and shorter arrays pad with null;
* elements that are objects are flattened the same way and arrays found in
  them are exploded at the next level, until no array is left.

Rows of a message are numbered ``row_no`` in lexicographic order of ``pos``,
the array position taken at each exploded level. Everything happens inside
each record's own Spark row, so normalization needs no shuffle and its
result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstream.functions import json_walk as jw
from flatstream.operators import messages as msg

COORDS = msg.COORDS


def normalized(records: DataFrame, value_col: str = "msg_value", max_levels: int | None = None,
               with_values: bool = True, by_element: bool = False) -> DataFrame:
    """Records with their normalized rows in ``_rows`` (one Spark row per record).

    Unusable records keep their ``_reason`` and get no rows.

    ``max_levels`` limits how many array levels are exploded; arrays below
    that stay whole as compact JSON text.
    ``with_values=False`` skips reading leaf texts when only the rows'
    structure is wanted. With ``by_element``, colliding names refuse one
    element of a record and not all of them (see :func:`messages.rows`).
    """
    return msg.rows(records, value_col, max_levels, with_values, by_element)


def row_table(normal: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One Spark row per normalized row: coordinates, elem, row_no, pos, leaves."""
    keep = keep if keep is not None else COORDS
    # explode_outer plus a filter on its output: a plain explode makes the
    # optimizer add size(_rows) > 0 below the generator and push it down,
    # which would compute the whole walk a second time.
    return normal.select(*keep, F.explode_outer("_rows").alias("_r")).filter(F.col("_r").isNotNull()).select(
        *keep,
        F.col("_r.elem").alias("elem"),
        F.col("_r.row_no").alias("row_no"),
        F.col("_r.pos").alias("pos"),
        F.col("_r.leaves").alias("leaves"),
    )


def leaf_table(rows: DataFrame, keep: list[str] | None = None, include_json: bool = True) -> DataFrame:
    """Long form: one row per non-null leaf of each normalized row (path, value)."""
    keep = keep if keep is not None else COORDS
    classes = [jw.SCALAR, jw.JSON_LEAF] if include_json else [jw.SCALAR]
    cls = ", ".join(str(c) for c in classes)
    return (
        rows.select(
            *keep,
            "elem",
            "row_no",
            F.explode_outer(F.expr(f"filter(leaves, l -> l.c IN ({cls}))")).alias("_l"),
        )
        .filter(F.col("_l").isNotNull())
        .select(
            *keep,
            "elem",
            "row_no",
            F.col("_l.n").alias("path"),
            F.when(F.col("_l.c") == jw.JSON_LEAF, jw.json_text("_l.s")).otherwise(F.col("_l.s")).alias("value"),
        )
    )


def normalize_leaves(records: DataFrame, max_levels: int | None = None) -> DataFrame:
    """Records -> (topic, kafka_partition, kafka_offset, elem, row_no, path, value)."""
    return leaf_table(row_table(normalized(records, max_levels=max_levels)))


def normalize_positions(records: DataFrame) -> DataFrame:
    """Records -> one row per normalized row with its ``pos`` vector."""
    return row_table(normalized(records, with_values=False)).drop("leaves")
