"""Sinks for flat rows: a versioned cell log and document collections.

Every sink implements one contract, ``write(rows, batch_id)``, where
``rows`` is a flat-rows DataFrame (see :mod:`flatstream.operators.rows`).
The file-backed sinks overwrite exactly the output of the batch they are
given (dynamic partition overwrite on ``writer``/``batch_id``), so a batch
replayed after a failure replaces its own output instead of adding to it.
Readers resolve the logs to current state by key.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatstream.operators import rows as fr
from flatstream.sources import stored

DEFAULT_FAMILY = "dados"

CELL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("elem", T.IntegerType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("writer", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField(
            "_source",
            T.StructType(
                [
                    T.StructField("topic", T.StringType()),
                    T.StructField("kafka_partition", T.IntegerType()),
                    T.StructField("kafka_offset", T.LongType()),
                    T.StructField("elem", T.IntegerType()),
                    T.StructField("row_no", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("doc", T.MapType(T.StringType(), T.StringType())),
        T.StructField("writer", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


class Sink(Protocol):
    """What every destination implements: write one batch of flat rows."""

    def write(self, rows: DataFrame, batch_id: int) -> None: ...


def _overwrite_batch(df: DataFrame, path: str, partitions: list[str], fmt: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**({"compression": "gzip"} if fmt == "json" else {}))
        .partitionBy(*partitions)
        .format(fmt)
        .save(path)
    )


@dataclass
class CellSink:
    """Writes one cell per field into a wide-column table kept as a cell log.

    ``key`` names the field whose text is the row key; without it the key is
    the row's surrogate key (MD5 of its source coordinates). ``table`` may be
    a column expression (for one table per topic). ``fields`` maps source
    fields to qualifiers and drops the rest. Rows without a key are handed to
    ``on_reject`` instead.
    """

    path: str
    table: str | Column
    family: str = DEFAULT_FAMILY
    key: str | None = None
    fields: dict[str, str] | None = None
    writer: str = "default"
    on_reject: Callable[[DataFrame, int], None] | None = None

    def cells(self, rows: DataFrame, batch_id: int) -> DataFrame:
        key = fr.field_value(self.key) if self.key else fr.surrogate_key()
        keyed = rows.withColumn("_key", key)
        if self.on_reject is not None and self.key:
            self.on_reject(keyed.filter(F.col("_key").isNull()).drop("_key"), batch_id)
        exploded = fr.long_form(keyed.filter(F.col("_key").isNotNull()), keep=[*fr.SOURCE, "_key"])
        if self.fields is not None:
            mapping = F.create_map(*[x for kv in self.fields.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
            exploded = exploded.withColumn("field", mapping[F.col("field")]).filter(F.col("field").isNotNull())
        table = self.table if isinstance(self.table, Column) else F.lit(self.table)
        return exploded.select(
            F.col("_key").alias("row_key"),
            F.lit(self.family).alias("family"),
            F.col("field").alias("qualifier"),
            "value",
            "record_ts",
            "topic",
            F.col("kafka_partition").cast("int"),
            "kafka_offset",
            F.col("elem").cast("int"),
            F.col("row_no").cast("int"),
            table.alias("table_name"),
            F.lit(self.writer).alias("writer"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        _overwrite_batch(self.cells(rows, batch_id), self.path, ["table_name", "writer", "batch_id"], "parquet")


def read_cell_log(spark: SparkSession, path: str) -> DataFrame:
    found = stored.read_if_present(spark, path, "parquet", CELL_LOG_SCHEMA)
    return found if found is not None else spark.createDataFrame([], CELL_LOG_SCHEMA)


def current_cells(log: DataFrame) -> DataFrame:
    """Current cells of a cell log: per cell, the value of the greatest source order.

    The order is ``(record_ts, kafka_partition, kafka_offset, elem, row_no)``,
    so a later record overwrites and, within a message, the last row wins.
    """
    order = F.struct("record_ts", "kafka_partition", "kafka_offset", "elem", "row_no")
    return log.groupBy("table_name", "row_key", "family", "qualifier").agg(
        F.max_by("value", order).alias("value")
    )


@dataclass
class DocumentSink:
    """Appends one document per flat row to ``database/collection``.

    A document holds the row's non-null fields, its stable ``_id`` (from the
    source coordinates) and its source. Reading a collection keeps one
    document per ``_id``, so a record read twice yields one document.
    """

    path: str
    database: str
    collection: str
    writer: str = "default"

    @property
    def collection_path(self) -> str:
        return f"{self.path.rstrip('/')}/{self.database}/{self.collection}"

    def documents(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return rows.select(
            fr.document_id().alias("_id"),
            F.struct(
                "topic",
                F.col("kafka_partition").cast("int").alias("kafka_partition"),
                "kafka_offset",
                F.col("elem").cast("int").alias("elem"),
                F.col("row_no").cast("int").alias("row_no"),
            ).alias("_source"),
            F.map_from_entries("fields").alias("doc"),
            F.lit(self.writer).alias("writer"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        _overwrite_batch(self.documents(rows, batch_id), self.collection_path, ["writer", "batch_id"], "json")


def read_collection(spark: SparkSession, path: str) -> DataFrame:
    """A document collection, one row per document id."""
    docs = stored.read_if_present(spark, path, "json", DOCUMENT_SCHEMA)
    if docs is None:
        return spark.createDataFrame([], DOCUMENT_SCHEMA).select("_id", "_source", "doc")
    return docs.groupBy("_id").agg(F.max_by(F.struct("_source", "doc"), "batch_id").alias("_d")).select(
        "_id", "_d._source", "_d.doc"
    )


def document_fields(docs: DataFrame) -> DataFrame:
    """One row per document field with the document's source coordinates."""
    return docs.select(
        "_source.*", F.explode_outer("doc").alias("field", "value")
    ).filter(F.col("field").isNotNull())


@dataclass
class TableSink:
    """Writes flat rows (or any batch) to a table of their own, one partition per batch."""

    path: str
    writer: str = "default"
    fmt: str = "parquet"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        out = rows.withColumn("writer", F.lit(self.writer)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        _overwrite_batch(out, self.path, ["writer", "batch_id"], self.fmt)


@dataclass
class ConnectorSink:
    """Appends one document per flat row through any DataFrame writer format.

    For stores with a Spark connector (a document database, a wide-column
    store): ``fmt`` and ``options`` are the connector's. Delivery is
    at-least-once; the stable ``_id`` lets the store upsert a replayed batch.
    """

    fmt: str
    options: dict[str, str] = field(default_factory=dict)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        docs = rows.select(
            fr.document_id().alias("_id"),
            "topic", "kafka_partition", "kafka_offset", "elem", "row_no",
            F.map_from_entries("fields").alias("doc"),
        )
        docs.write.format(self.fmt).options(**self.options).mode("append").save()


@dataclass
class FunctionSink:
    """Adapts a user callable ``(rows, batch_id) -> None`` to the sink contract."""

    fn: Callable[[DataFrame, int], None]
    name: str = "custom"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self.fn(rows, batch_id)


@dataclass
class ConsoleSink:
    """Prints the first rows of every batch, in a repeatable order."""

    n: int = 20
    order: list[str] = field(default_factory=lambda: ["topic", "kafka_partition", "kafka_offset", "elem", "row_no"])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}")
        rows.orderBy(*self.order).limit(self.n).show(self.n, truncate=80)


def has_data(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a sink folder holds any rows yet."""
    return stored.has_rows(spark, path, fmt)


def claim(spark: SparkSession, path: str, writer: str, owner: str) -> None:
    """Ties a sink folder to one checkpoint; refuses output left by another.

    Batch ids restart with a new checkpoint, so pairing one with old output
    would overwrite unrelated batches. The marker lives in ``_writers``,
    which readers of the sink skip.
    """
    marker = stored.saved_once(
        spark, f"{path.rstrip('/')}/_writers/{writer}",
        lambda: spark.createDataFrame([(owner,)], "owner string"),
    )
    found = marker.first()["owner"]
    if found != owner:
        raise RuntimeError(
            f"{path} holds output of writer {writer!r} from another checkpoint ({found}); "
            "use a new writer name or the original checkpoint"
        )
