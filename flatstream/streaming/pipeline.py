"""Structured Streaming pipelines: topic -> normalize -> transform -> sinks.

Each route runs as its own named streaming query with its own checkpoint.
``foreachBatch`` receives one micro-batch as a static DataFrame, so the
batch's own shape is discovered there (no schema is fixed for the stream):
fields that appear, vanish or change type simply show up in that batch's
rows. Inside the batch function:

1. records that an earlier batch handled are dropped; batches left empty are
   skipped (no transform call, no write);
2. the batch is persisted, normalized, and records that cannot be
   normalized are written to a rejects table with their reason;
3. the route's transform runs on the flat rows (``row_count`` reports the
   batch's row count to a metrics table and passes the rows on);
4. the rows are written to every sink of the route, in route order.

Sinks overwrite exactly their own output for the batch id, so replaying a
batch after a failure (``foreachBatch`` is at-least-once) leaves them as one
clean run would.
"""

from __future__ import annotations

import importlib
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatstream.operators import rows as fr
from flatstream.sources import stored
from flatstream.streaming import sinks as sk
from flatstream.streaming.seen import SeenRecords

log = logging.getLogger(__name__)


@dataclass
class BatchContext:
    """What a transform may know about the batch it runs on."""

    query: str
    batch_id: int
    metrics: sk.TableSink | None = None
    spark: SparkSession | None = None

    def report(self, metric: str, value: int) -> None:
        log.info("%s batch %d %s=%d", self.query, self.batch_id, metric, value)
        if self.metrics is not None and self.spark is not None:
            df = self.spark.createDataFrame(
                [(self.query, metric, int(value))], "query string, metric string, value long"
            )
            self.metrics.write(df, self.batch_id)


Transform = Callable[[DataFrame, BatchContext], DataFrame]


def identity(rows: DataFrame, ctx: BatchContext) -> DataFrame:
    return rows


def row_count(rows: DataFrame, ctx: BatchContext) -> DataFrame:
    """Reports the batch's normalized row count and passes the rows on unchanged."""
    ctx.report("rows", rows.count())
    return rows


TRANSFORMS: dict[str, Transform] = {"identity": identity, "row_count": row_count}


def register_transform(name: str, fn: Transform) -> None:
    """Makes a user transform available to route lists under ``name``."""
    TRANSFORMS[name] = fn


def resolve_transform(name: str) -> Transform:
    """A registered transform, or one named by import path ``module:function``."""
    if name in TRANSFORMS:
        return TRANSFORMS[name]
    if ":" in name:
        module, _, attr = name.partition(":")
        return getattr(importlib.import_module(module), attr)
    raise KeyError(f"unknown transform {name!r}")


# A preparation returns (rows, rejects) and, after them, any frames it
# cached, which the batch function unpersists when the batch is done.
Prepare = Callable[[DataFrame], tuple[DataFrame, ...]]


def normalize_batch(batch: DataFrame) -> tuple[DataFrame, ...]:
    """Default batch preparation: flat rows and rejects of the batch's records.

    The normalized batch is cached so that rejects, transform and every sink
    share one normalization; it is returned third so the batch function
    releases it.
    """
    return fr.flat_rows_cached(batch)


@dataclass
class Route:
    """One streaming query: a source, a transform and sinks written in order."""

    name: str
    source: DataFrame
    sinks: list
    transform: Transform = identity
    prepare: Prepare = normalize_batch
    rejects: sk.TableSink | None = None
    metrics: sk.TableSink | None = None
    sink_paths: list[str] = field(default_factory=list)
    once_per_record: bool = True
    copies: sk.TableSink | None = None  # a report of each batch's dropped copies


def copy_report(read: DataFrame, kept: DataFrame) -> DataFrame:
    """Per topic: records of a batch, those dropped as copies, and the times that these and all records reach."""
    times = read.groupBy(*fr.COORDS).agg(F.count(F.lit(1)).alias("n"), F.min("record_ts").alias("least"), F.max("record_ts").alias("most"))
    found = times.join(kept.select(*fr.COORDS, F.lit(1).alias("kept")), fr.COORDS, "left")
    dropped = F.col("n") - F.coalesce("kept", F.lit(0))
    return found.groupBy("topic").agg(
        F.sum("n").alias("records_read"), F.sum(dropped).alias("copies_dropped"),
        F.min(F.when(dropped > 0, F.col("least"))).alias("oldest_copied_ts"), F.max("most").alias("newest_ts"))


def fit_partitions(stream: SparkSession) -> None:
    """Gives cached frames of a stream's own session as many partitions as their data needs.

    Otherwise a small batch is cut into ``spark.sql.shuffle.partitions`` tasks and files.
    Normalizing takes long for its bytes, so partitions may be smaller than a megabyte.
    """
    stream.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    stream.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")


def batch_function(route: Route, spark: SparkSession, seen: SeenRecords) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        fit_partitions(batch.sparkSession)
        read, batch = batch, (seen.unseen(batch, batch_id) if route.once_per_record else batch).persist()
        try:
            if route.copies is not None:
                route.copies.write(copy_report(read, batch), batch_id)
            if batch.isEmpty():
                return
            prepared = route.prepare(batch)
            rows, rejects, cached = prepared[0], prepared[1], prepared[2:]
            try:
                if route.rejects is not None:
                    route.rejects.write(rejects, batch_id)
                ctx = BatchContext(route.name, batch_id, route.metrics, spark)
                out = route.transform(rows, ctx)
                for sink in route.sinks:
                    sink.write(out, batch_id)
                if route.once_per_record:
                    seen.note(batch, batch_id)
            finally:
                for df in cached:
                    df.unpersist()
        finally:
            batch.unpersist()

    return run


def start(route: Route, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts a route as a named query; its sinks are tied to this checkpoint."""
    spark = route.source.sparkSession
    owner = _checkpoint_owner(spark, checkpoint)
    for path in route.sink_paths:
        sk.claim(spark, path, route.name, owner)
    writer = (
        route.source.writeStream.queryName(route.name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_function(route, spark, SeenRecords(f"{checkpoint.rstrip('/')}_seen")))
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(routes: list[Route], checkpoints: dict[str, str], max_restarts: int = 0) -> None:
    """Runs routes until their available input is processed (backfills, tests).

    A route whose query fails is started again from its checkpoint, up to
    ``max_restarts`` times: the unfinished batch is replayed and its sinks
    overwrite what the failed attempt left.
    """
    pending = {r.name: (r, start(r, checkpoints[r.name])) for r in routes}
    restarts = {r.name: 0 for r in routes}
    while pending:
        name, (route, query) = next(iter(pending.items()))
        try:
            query.awaitTermination()
            failure = query.exception()
        except Exception as exc:  # the query failed while we waited
            failure = exc
        del pending[name]
        if failure is None:
            continue
        if restarts[name] >= max_restarts:
            raise failure
        restarts[name] += 1
        log.warning("restarting %s after failure: %s", name, str(failure)[:200])
        pending[name] = (route, start(route, checkpoints[name]))


class RouteFailed(RuntimeError):
    """A route's query stopped on an error; the message starts with the route's name."""


def run_until_stopped(routes: list[Route], checkpoints: dict[str, str], stop_requested: Callable[[list[StreamingQuery]], bool],
                      every: str = "10 seconds") -> None:
    """Runs all routes side by side on a timer until ``stop_requested`` says so.

    Routes stay up while no records come. On a stop, batches under way are
    finished first; a later run goes on from the checkpoints. The first route
    that fails stops the others and is raised by name.
    """
    running = {}
    try:
        for route in routes:
            running[route.name] = start(route, checkpoints[route.name], {"processingTime": every})
        while True:
            stop = _asked(stop_requested, list(running.values()))
            for name, query in running.items():
                if query.exception() is not None:
                    raise RouteFailed(f"{name}: {query.exception()}") from query.exception()
            if stop:
                break
            time.sleep(0.5)
        for query in running.values():
            while query.isActive and query.status["isTriggerActive"]:
                time.sleep(0.1)
    finally:
        for query in running.values():
            query.stop()


def _asked(stop_requested: Callable[[list[StreamingQuery]], bool], queries: list[StreamingQuery]) -> bool:
    """The answer of ``stop_requested``, which may itself meet the error of a failed query."""
    try:
        return stop_requested(queries)
    except StreamingQueryException:
        return False


def _checkpoint_owner(spark: SparkSession, checkpoint: str) -> str:
    """A stable id for a checkpoint folder, made with it and kept beside it."""
    marker = stored.saved_once(
        spark, f"{checkpoint.rstrip('/')}_owner",
        lambda: spark.createDataFrame([(uuid.uuid4().hex,)], "owner string"),
    )
    return marker.first()["owner"]


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        "query string, metric string, value long, writer string, batch_id long"
    ).parquet(path)
