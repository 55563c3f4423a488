"""Tables that jobs write to the shared work folder, and joins with sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstream.plans.common import run_dir

#: Rows of a narrow table that may be broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    The files survive the loss of any executor, and readers start from them
    instead of repeating the work that led to them.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame) -> DataFrame:
    """A stored, narrow table, marked for broadcast if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def without(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose id is in the first column of ``dropped``.

    Only ids are looked up: if they are few enough to broadcast, no text is
    shuffled. A row with a null id is never dropped.
    """
    ids = stored(dropped.select(dropped[dropped.columns[0]].alias("dropped_id")), "dropped-ids")
    return docs.join(small_side(ids), docs[id_col] == ids["dropped_id"], "left_anti")
