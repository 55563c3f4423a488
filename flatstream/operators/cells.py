"""A wide-column store kept as an append-only log of cell puts.

A cell is ``(table_name, row_key, family, qualifier)``, compared exactly.
Its current value is the put with the highest ``cell_version``, then the
highest ``put_seq`` (the newest version of a cell is the one read). All
reads are aggregations with ``max_by``, which combine map-side, so a hot row
costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = ["table_name", "row_key", "family", "qualifier"]


def current_cells(puts: DataFrame, keep_seq: bool = False) -> DataFrame:
    """The current value and version of every cell in a put log."""
    best = F.max_by(
        F.struct("cell_value", "cell_version", "put_seq"), F.struct("cell_version", "put_seq")
    ).alias("_b")
    out = puts.groupBy(*CELL).agg(best)
    cols = [*CELL, "_b.cell_value", "_b.cell_version"]
    if keep_seq:
        cols.append("_b.put_seq")
    return out.select(*cols)


def key_bucket(row_key: Column, buckets: int) -> Column:
    """A stable bucket of the row key, used to partition snapshots."""
    return F.pmod(F.xxhash64(row_key), F.lit(buckets)).cast("int")


def cells_from_rows(rows: DataFrame, key_col: str, family: str, order: list[str],
                    fields: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Turns long-form rows (``path``, ``value``) into current cells of one family.

    ``rows`` has a key column, an ordering (greatest wins per cell), and one
    row per leaf. ``fields`` maps source paths to qualifiers (others are not
    written); by default every leaf is written under its own name. Returns
    ``(cells, rejected)`` where rejected rows are those with a null key.
    """
    df = rows
    if fields is not None:
        mapping = F.create_map(*[x for kv in fields.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
        df = df.withColumn("qualifier", mapping[F.col("path")]).filter(F.col("qualifier").isNotNull())
    else:
        df = df.withColumn("qualifier", F.col("path"))
    rejected = df.filter(F.col(key_col).isNull())
    kept = df.filter(F.col(key_col).isNotNull() & F.col("value").isNotNull())
    cells = kept.groupBy(F.col(key_col).alias("row_key"), "qualifier").agg(
        F.max_by("value", F.struct(*order)).alias("value")
    )
    return cells.select("row_key", F.lit(family).alias("family"), "qualifier", "value"), rejected
