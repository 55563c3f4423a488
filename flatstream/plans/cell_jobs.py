"""Named jobs over the wide-column store's put log and lookup requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstream.operators import cells as ce
from flatstream.plans.common import dense_index, run_dir
from flatstream.sources import tables

UTC = dt.timezone.utc
SNAPSHOT_BUCKETS = 16
CELL = ce.CELL
SNAPSHOT_SCHEMA = ("row_key string, family string, qualifier string, cell_value string, cell_version bigint, put_seq bigint, "
                   "table_name string, key_bucket int")
DOCUMENT_SCHEMA = ("table_name string, row_key string, "
                   "cells array<struct<family:string, qualifier:string, cell_value:string, changed:boolean>>, synced string")


def _instant(text: str):
    return F.lit(dt.datetime.fromisoformat(text).replace(tzinfo=UTC))


def _puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "cell_puts")


def write_snapshot(cells: DataFrame, path: str, mode: str = "overwrite", buckets: int = SNAPSHOT_BUCKETS) -> None:
    """Writes cells partitioned by table and a bucket of the row key.

    The cells of a partition are brought together first, so that it gets few
    files; a large one is split over several tasks. With dynamic partition
    overwrite only the partitions present in ``cells`` are replaced.
    """
    (
        cells.withColumn("key_bucket", ce.key_bucket(F.col("row_key"), buckets))
        .hint("rebalance", "table_name", "key_bucket")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table_name", "key_bucket")
        .parquet(path)
    )


def snapshot_rows(spark: SparkSession, path: str) -> DataFrame:
    """The stored snapshot with its bucket; table names stay text, whatever they look like."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return snapshot_rows(spark, path).select(*CELL, "cell_value", "cell_version")


def merge_snapshot(spark: SparkSession, puts: DataFrame, path: str, buckets: int = SNAPSHOT_BUCKETS) -> None:
    """Upserts ``puts`` into the snapshot at ``path``, which was written with as many ``buckets``.

    Only the partitions (table and key bucket) that the puts touch are read,
    merged and rewritten; the rest stay as they are.
    """
    delta = ce.current_cells(puts, keep_seq=True).withColumn("key_bucket", ce.key_bucket(F.col("row_key"), buckets))
    touched = delta.select("table_name", "key_bucket").distinct()
    old = snapshot_rows(spark, path).join(touched, ["table_name", "key_bucket"], "left_semi")
    merged = ce.current_cells(old.unionByName(delta).drop("key_bucket"), keep_seq=True)
    # The merged partitions are staged first: a job may not overwrite the
    # files it is still reading.
    staged = run_dir(spark, "cell_snapshot_stage")
    write_snapshot(merged, staged, buckets=buckets)
    write_snapshot(snapshot_rows(spark, staged).drop("key_bucket"), path, buckets=buckets)


def cell_snapshot_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The put log compacted into a snapshot table of every cell's current value."""
    path = run_dir(spark, "cell_snapshot")
    write_snapshot(ce.current_cells(_puts(spark, data_dir), keep_seq=True), path)
    return read_snapshot(spark, path)


def cell_latest_view(spark: SparkSession, data_dir: str, instant: str = "2026-05-10T00:00:00") -> DataFrame:
    """The store as it stood at ``instant``: newest version among puts arrived by then."""
    puts = _puts(spark, data_dir).filter(F.col("written_at") <= _instant(instant))
    return ce.current_cells(puts)


def cell_snapshot_merge(spark: SparkSession, data_dir: str, cut: str = "2026-05-08T00:00:00") -> DataFrame:
    """Upserts puts arrived from ``cut`` on into the snapshot of the puts before it."""
    puts = _puts(spark, data_dir)
    path = run_dir(spark, "cell_snapshot_merge")
    write_snapshot(ce.current_cells(puts.filter(F.col("written_at") < _instant(cut)), keep_seq=True), path)
    merge_snapshot(spark, puts.filter(F.col("written_at") >= _instant(cut)), path)
    return read_snapshot(spark, path)


def cell_family_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of the requested rows: one family, or all when the request names none.

    The put log is cut to the requested rows before it is compacted.
    """
    requests = tables.read_table(spark, data_dir, "cell_requests")
    keys = requests.select("table_name", "row_key").distinct()
    puts = _puts(spark, data_dir).join(keys, ["table_name", "row_key"], "left_semi")
    current = ce.current_cells(puts)
    cond = (
        (requests["table_name"] == current["table_name"])
        & (requests["row_key"] == current["row_key"])
        & (requests["family"].isNull() | (requests["family"] == current["family"]))
    )
    return requests.join(current, cond).select(
        requests["request_id"], current["family"], current["qualifier"], current["cell_value"]
    )


PIVOT_QUALIFIERS = ["order_status", "order_channel", "order_customer_id", "order_placed_at"]


def cell_family_pivot(spark: SparkSession, data_dir: str, table: str = "shop:orders", family: str = "d") -> DataFrame:
    """One row per order lookup with chosen qualifiers of family ``d`` as columns."""
    requests = tables.read_table(spark, data_dir, "cell_requests").filter(F.col("table_name") == table)
    keys = requests.select("row_key").distinct()
    puts = (
        _puts(spark, data_dir)
        .filter((F.col("table_name") == table) & (F.col("family") == family) & F.col("qualifier").isin(PIVOT_QUALIFIERS))
        .join(keys, "row_key", "left_semi")
    )
    wide = ce.current_cells(puts).groupBy("row_key").pivot("qualifier", PIVOT_QUALIFIERS).agg(F.first("cell_value"))
    return requests.join(wide, "row_key", "left").select("request_id", "row_key", *PIVOT_QUALIFIERS)


def cell_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct version of every cell, newest first, with its rank.

    Ranks come from a global dense index over (cell, version desc, seq desc)
    minus the index of the cell's first row, so a cell with very many
    versions is spread over many tasks instead of one window partition.
    """
    versions = _puts(spark, data_dir).groupBy(*CELL, "cell_version", "cell_value").agg(
        F.max("put_seq").alias("last_seq")
    )
    return ranked(versions).select(*CELL, "cell_version", "cell_value", "last_seq", "rank")


def ranked(versions: DataFrame) -> DataFrame:
    """Versions of cells with their ``rank`` in the cell, newest first, from 1."""
    order = [*CELL, F.col("cell_version").desc(), F.col("last_seq").desc()]
    indexed = dense_index(versions, order, "_i")
    firsts = indexed.groupBy(*CELL).agg(F.min("_i").alias("_f"))
    return indexed.join(firsts, CELL).withColumn("rank", (F.col("_i") - F.col("_f") + 1).cast("int"))


def cell_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every cell of the rows that were asked for, with its first arrival.

    A retried put is the same version; ``puts`` counts them.
    """
    asked = tables.read_table(spark, data_dir, "cell_requests").select("table_name", "row_key").distinct()
    versions = _puts(spark, data_dir).join(asked, ["table_name", "row_key"], "left_semi").groupBy(*CELL, "cell_version", "cell_value").agg(
        F.max("put_seq").alias("last_seq"), F.min("written_at").alias("first_written_at"), F.count(F.lit(1)).alias("puts"))
    return ranked(versions).select(*CELL, "rank", "cell_version", "cell_value", "first_written_at", "puts")


def changed_documents(puts: DataFrame, since: str, until: str) -> DataFrame:
    """One document per row of the store with a cell that changed between two instants.

    A document holds all cells of its row as of ``until``, each marked if its
    value is new. Both states come from one pass over the put log.
    """
    def value_at(instant: str):
        arrived = F.when(F.col("written_at") <= _instant(instant), F.struct("cell_version", "put_seq"))
        return F.max_by("cell_value", arrived)

    cells = puts.filter(F.col("written_at") <= _instant(until)).groupBy(*CELL).agg(
        value_at(until).alias("cell_value"), value_at(since).alias("_old"))
    cells = cells.withColumn("changed", ~F.col("cell_value").eqNullSafe(F.col("_old")))
    documents = cells.groupBy("table_name", "row_key").agg(
        F.collect_list(F.struct("family", "qualifier", "cell_value", "changed")).alias("cells"), F.max("changed").alias("_changed"))
    return documents.filter("_changed").drop("_changed")


def newest_documents(spark: SparkSession, path: str) -> DataFrame:
    """The document copy at ``path``: of each row, the document of its latest sync."""
    found = spark.read.schema(DOCUMENT_SCHEMA).parquet(path)
    newest = found.groupBy("table_name", "row_key").agg(F.max_by("cells", "synced").alias("cells"))
    return newest.select("table_name", "row_key", F.explode("cells").alias("c")).select("table_name", "row_key", "c.*")


def sync_documents(puts: DataFrame, path: str, since: str, until: str) -> None:
    """Adds the documents of all changed rows to the copy at ``path``, in place of their older ones.

    Documents are kept by the instant of their sync, so other rows' documents
    are not touched and a repeated sync replaces its own output only.
    """
    (changed_documents(puts, since, until).withColumn("synced", F.lit(until.replace(":", "-")))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("synced").parquet(path))


def cell_store_sync(spark: SparkSession, data_dir: str, since: str = "2026-05-08T00:00:00",
                    until: str = "2026-05-10T00:00:00") -> DataFrame:
    """The rows changed since the last run, each written as one whole document."""
    path = run_dir(spark, "cell_documents")
    sync_documents(_puts(spark, data_dir), path, since, until)
    return newest_documents(spark, path)


# ---- SQL stating the result (DuckDB, tables as views named after them) --------

CELL_SNAPSHOT_COMPACTION_SQL = """
SELECT table_name, row_key, family, qualifier, cell_value, cell_version FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY cell_version DESC, put_seq DESC) AS rn
  FROM cell_puts
) WHERE rn = 1
"""

CELL_SNAPSHOT_MERGE_SQL = CELL_SNAPSHOT_COMPACTION_SQL

CELL_LATEST_VIEW_SQL = """
SELECT table_name, row_key, family, qualifier, cell_value, cell_version FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY cell_version DESC, put_seq DESC) AS rn
  FROM cell_puts WHERE written_at <= TIMESTAMPTZ '2026-05-10 00:00:00+00'
) WHERE rn = 1
"""

CELL_FAMILY_LOOKUP_SQL = """
WITH cur AS (""" + CELL_SNAPSHOT_COMPACTION_SQL + """)
SELECT q.request_id, c.family, c.qualifier, c.cell_value
FROM cell_requests q JOIN cur c
  ON q.table_name = c.table_name AND q.row_key = c.row_key AND (q.family IS NULL OR q.family = c.family)
"""

CELL_FAMILY_PIVOT_SQL = """
WITH cur AS (SELECT * FROM (""" + CELL_SNAPSHOT_COMPACTION_SQL + """)
             WHERE table_name = 'shop:orders' AND family = 'd')
SELECT q.request_id, q.row_key,
  (SELECT cell_value FROM cur WHERE cur.row_key = q.row_key AND qualifier = 'order_status') AS order_status,
  (SELECT cell_value FROM cur WHERE cur.row_key = q.row_key AND qualifier = 'order_channel') AS order_channel,
  (SELECT cell_value FROM cur WHERE cur.row_key = q.row_key AND qualifier = 'order_customer_id') AS order_customer_id,
  (SELECT cell_value FROM cur WHERE cur.row_key = q.row_key AND qualifier = 'order_placed_at') AS order_placed_at
FROM cell_requests q WHERE q.table_name = 'shop:orders'
"""

CELL_VERSION_HISTORY_SQL = """
SELECT table_name, row_key, family, qualifier, cell_version, cell_value, last_seq,
       CAST(row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY cell_version DESC, last_seq DESC) AS INTEGER) AS rank
FROM (SELECT table_name, row_key, family, qualifier, cell_version, cell_value, max(put_seq) AS last_seq
      FROM cell_puts GROUP BY ALL)
"""

CELL_ROW_HISTORY_SQL = """
SELECT table_name, row_key, family, qualifier,
       CAST(row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY cell_version DESC, max(put_seq) DESC) AS INTEGER) AS rank,
       cell_version, cell_value, min(written_at) AS first_written_at, count(*) AS puts
FROM cell_puts p
WHERE EXISTS (SELECT 1 FROM cell_requests q WHERE q.table_name = p.table_name AND q.row_key = p.row_key)
GROUP BY table_name, row_key, family, qualifier, cell_version, cell_value
"""

CELL_STORE_SYNC_SQL = """
WITH b AS (""" + CELL_LATEST_VIEW_SQL + """),
a AS (""" + CELL_LATEST_VIEW_SQL.replace("2026-05-10", "2026-05-08") + """),
c AS (SELECT b.table_name, b.row_key, b.family, b.qualifier, b.cell_value,
             b.cell_value IS DISTINCT FROM a.cell_value AS changed
      FROM b LEFT JOIN a USING (table_name, row_key, family, qualifier))
SELECT * FROM c WHERE EXISTS (SELECT 1 FROM c d WHERE d.changed AND d.table_name = c.table_name AND d.row_key = c.row_key)
"""
