"""Named streaming jobs: each runs its streams to the end of the available input
(``availableNow``) under a fresh folder of the work directory, then returns
the final state of its sinks as a DataFrame.
"""

from __future__ import annotations

import logging
from collections import OrderedDict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstream.operators import purchases as pu
from flatstream.operators import rows as fr
from flatstream.plans import routes as rt
from flatstream.plans.common import run_dir
from flatstream.sources import tables
from flatstream.sources import topic_stream as ts
from flatstream.streaming import pipeline as pl
from flatstream.streaming import shared
from flatstream.streaming import sinks as sk
from flatstream.streaming.seen import SeenRecords, joined_runs, runs_of

log = logging.getLogger(__name__)

COORDS = fr.COORDS
ROW_KEYS = [*COORDS, "elem", "row_no"]


class Workspace:
    """Folders of one run: sinks, rejects, metrics and checkpoints."""

    def __init__(self, spark: SparkSession | None, name: str, base: str | None = None):
        self.base = base if base is not None else run_dir(spark, name)
        self.cells = f"{self.base}/cells"
        self.documents = f"{self.base}/documents"
        self.rejects = f"{self.base}/rejects"
        self.metrics = f"{self.base}/metrics"
        self.tables = f"{self.base}/tables"
        self.refused = f"{self.base}/refused_routes"

    @classmethod
    def at(cls, base: str) -> "Workspace":
        return cls(None, "", base=base)

    def checkpoint(self, query: str) -> str:
        return f"{self.base}/checkpoints/{query}"


def _source(spark: SparkSession, data_dir: str, topics: list[str], **kw) -> DataFrame:
    # The trailing * makes one Parquet file and a folder of part files read alike.
    return ts.topic_stream(spark, f"{data_dir}/topic_records.parquet*", topics=topics, **kw)


def _sink_for(ws: Workspace, dest: rt.Destination, writer: str):
    if dest.sink_kind == "cells":
        return sk.CellSink(ws.cells, dest.target, writer=writer)
    database, _, collection = dest.target.partition(".")
    return sk.DocumentSink(ws.documents, database, collection, writer=writer)


def build_routes(spark: SparkSession, data_dir: str, ws: Workspace, plan: list[rt.Destination],
                 transforms: dict | None = None, extra_sinks: dict | None = None, source=None, store=None, **options) -> list[pl.Route]:
    """One route (named query) per kept route of the resolved plan.

    ``source`` gives the stream of some topics and ``store`` the sink of a destination; without
    them, the topic log is read and file sinks are written. ``options`` are those of :class:`pipeline.Route`.
    """
    source = source or (lambda topics: _source(spark, data_dir, topics))
    store = store or (lambda d, writer: _sink_for(ws, d, writer))
    grouped: OrderedDict[int, list[rt.Destination]] = OrderedDict()
    for d in sorted(plan, key=lambda d: (d.route_no, d.sink_pos)):
        grouped.setdefault(d.route_no, []).append(d)
    out = []
    for route_no, dests in grouped.items():
        name = f"route{route_no}"
        transform_name = dests[0].transform
        transform = (transforms or {}).get(transform_name) or pl.resolve_transform(transform_name)
        sinks = [store(d, name) for d in dests] + list((extra_sinks or {}).get(route_no, []))
        out.append(
            pl.Route(
                name=name,
                source=source([dests[0].topic]),
                sinks=sinks,
                transform=transform,
                **options,
                rejects=sk.TableSink(ws.rejects, writer=name),
                metrics=sk.TableSink(ws.metrics, writer=name),
                sink_paths=[ws.cells, ws.documents],
            )
        )
    return out


def sink_contents(spark: SparkSession, ws: Workspace, plan: list[rt.Destination]) -> DataFrame:
    """Everything the sinks hold: one row per value written, with its source."""
    parts = []
    log = sk.read_cell_log(spark, ws.cells)
    cells = (
        log.groupBy("table_name", "row_key", "family", "qualifier")
        .agg(F.max(F.struct("record_ts", *ROW_KEYS, "value")).alias("_c"))
        .select(
            F.col("table_name").alias("target"), F.lit("cells").alias("sink_kind"),
            *[F.col(f"_c.{c}").alias(c) for c in ROW_KEYS],
            F.col("qualifier").alias("field"), F.col("_c.value").alias("value"),
        )
    )
    parts.append(cells)
    for d in {d.target: d for d in plan if d.sink_kind == "documents"}.values():
        database, _, collection = d.target.partition(".")
        path = sk.DocumentSink(ws.documents, database, collection).collection_path
        fields = sk.document_fields(sk.read_collection(spark, path))
        parts.append(
            fields.select(F.lit(d.target).alias("target"), F.lit("documents").alias("sink_kind"), *ROW_KEYS,
                          "field", "value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def checked_plan(spark: SparkSession, routes: DataFrame, ws: Workspace, transforms: dict | None = None) -> list[rt.Destination]:
    """The runnable plan of a route list; refused routes are logged and listed in ``ws.refused``."""
    known = [*rt.TRANSFORMS, *(transforms or {})]
    refused = rt.validate(routes, known)
    refused.withColumn("checked_at", F.current_timestamp()).write.mode("append").parquet(ws.refused)
    for r in refused.collect():
        log.warning("route %s (%s) refused: %s", r.route_no, r.topic, r.reason)
    return rt.destinations(spark, routes, known)


def run_route_list(spark: SparkSession, data_dir: str, routes: DataFrame, name: str,
                   transforms: dict | None = None, topics: list[str] | None = None) -> DataFrame:
    """Runs the usable routes of a route list to the end of the log and returns what their sinks hold.

    All routes share one scan of the log; one that fails does not hold up the others.

    ``transforms`` are the user's own, by the name that routes give in
    ``nm_class``. ``topics`` limits the run to the routes of some topics.
    """
    ws = Workspace(spark, name)
    plan = [d for d in checked_plan(spark, routes, ws, transforms) if topics is None or d.topic in topics]
    built = build_routes(spark, data_dir, ws, plan, transforms=transforms)
    topic_of = {f"route{d.route_no}": d.topic for d in plan}
    shared.run_to_end(spark, [(topic_of[r.name], r) for r in built], lambda topics: _source(spark, data_dir, topics), ws.base,
                      rejects=sk.TableSink(ws.rejects, writer=shared.NAME))
    return sink_contents(spark, ws, plan)


def run_routes(spark: SparkSession, routes: DataFrame, base: str, source, store, transforms: dict | None = None,
               **options) -> list[rt.Destination]:
    """Runs the usable routes of a route list on the caller's own source and stores.

    ``source(topics)`` returns a streaming DataFrame, for instance :func:`topic_stream.kafka_stream`;
    ``store(destination, writer)`` returns anything with ``write(rows, batch_id)``, for instance
    :class:`sinks.ConnectorSink`. Rejects, metrics and checkpoints are kept under ``base``: run
    again with the same folder, every route goes on where it stopped. Returns the plan that ran.
    """
    ws = Workspace.at(base)
    plan = checked_plan(spark, routes, ws, transforms)
    built = build_routes(spark, "", ws, plan, transforms, source=source, store=store, **options)
    pl.run_to_end(built, {r.name: ws.checkpoint(r.name) for r in built})
    return plan


def stream_dedupe_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: records read as a stream, how many were dropped as copies, and how far back copies reach."""
    ws = Workspace(spark, "stream_dedupe_state")
    route = pl.Route(name="copies", source=_source(spark, data_dir, None), sinks=[], copies=sk.TableSink(ws.tables, writer="copies"),
                     prepare=lambda batch: (batch.limit(0), batch.limit(0)))
    pl.run_to_end([route], {route.name: ws.checkpoint(route.name)})
    return spark.read.parquet(ws.tables).groupBy("topic").agg(
        F.sum("records_read").alias("records_read"), F.sum("copies_dropped").alias("copies_dropped"),
        F.min("oldest_copied_ts").alias("oldest_copied_ts"), F.max("newest_ts").alias("newest_ts"))


def routed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable route of the route list run to its sinks, all over one scan of the log.

    Routes are validated before any query starts; refused routes do not run.
    """
    return run_route_list(spark, data_dir, tables.read_table(spark, data_dir, "routes"), "routed_ingest")


def caught_up(queries: list) -> bool:
    """Waits until every query has handled all records that are there now."""
    for query in queries:
        query.processAllAvailable()
    return True


def continuous_ingest(spark: SparkSession, data_dir: str, every: str = "10 seconds", stop_requested=caught_up,
                      base: str | None = None) -> DataFrame:
    """All usable routes side by side on a timer until told to stop, then a report per route.

    ``records`` are those read (copies once), ``rejected`` those of them set
    aside, ``rows`` the normalized rows handed to each sink. With ``base``, the
    folder of an earlier run, every route goes on where it stopped.
    """
    ws = Workspace(spark, "continuous_ingest", base=base)
    plan = checked_plan(spark, tables.read_table(spark, data_dir, "routes"), ws)
    routes = build_routes(spark, data_dir, ws, plan)
    for r in routes:
        r.transform = counted(r.transform)
    pl.run_until_stopped(routes, {r.name: ws.checkpoint(r.name) for r in routes}, stop_requested, every)
    return route_report(spark, ws, plan)


def counted(transform: pl.Transform) -> pl.Transform:
    """The transform, with the row count of each batch reported as well."""
    return transform if transform is pl.row_count else lambda rows, ctx: pl.row_count(transform(rows, ctx), ctx)


def route_report(spark: SparkSession, ws: Workspace, plan: list[rt.Destination]) -> DataFrame:
    """Per route of the plan: records read, records set aside and rows handed to each sink."""
    kept = spark.createDataFrame(sorted({(d.route_no, d.topic, f"route{d.route_no}") for d in plan}),
                                 "route_no int, topic string, writer string")
    count = F.count(F.lit(1))
    parts = [SeenRecords(f"{ws.checkpoint(r.writer)}_seen").count(spark).withColumn("writer", F.lit(r.writer))
             for r in kept.collect()]
    report = kept.join(reduce(DataFrame.unionByName, parts), "writer")
    if sk.has_data(spark, ws.rejects):
        report = report.join(spark.read.parquet(ws.rejects).groupBy("writer").agg(count.alias("rejected")), "writer", "left")
    if sk.has_data(spark, ws.metrics):
        rows = pl.read_metrics(spark, ws.metrics).filter("metric = 'rows'").groupBy("writer").agg(F.sum("value").alias("rows"))
        report = report.join(rows, "writer", "left")
    number = lambda c: (F.coalesce(c, F.lit(0)) if c in report.columns else F.lit(0)).cast("long").alias(c)
    return report.select("route_no", "topic", number("records"), number("rejected"), number("rows"))


def _single(spark: SparkSession, data_dir: str, name: str, topic: str, sinks, transform=pl.identity,
            prepare=pl.normalize_batch, ws: Workspace | None = None, **source_kw) -> Workspace:
    ws = ws or Workspace(spark, name)
    route = pl.Route(
        name=name,
        source=_source(spark, data_dir, [topic], **source_kw),
        sinks=sinks(ws) if callable(sinks) else sinks,
        transform=transform,
        prepare=prepare,
        rejects=sk.TableSink(ws.rejects, writer=name),
        metrics=sk.TableSink(ws.metrics, writer=name),
        sink_paths=[ws.cells, ws.documents],
    )
    pl.run_to_end([route], {name: ws.checkpoint(name)})
    return ws


def _current_cells(spark: SparkSession, ws: Workspace) -> DataFrame:
    current = sk.current_cells(sk.read_cell_log(spark, ws.cells))
    return current.select("row_key", "family", "qualifier", "value")


def topic_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages streamed into ``shop:orders`` keyed by order_id, newest value per cell.

    Rows without an order_id are quarantined with the rejects.
    """
    def sinks(ws: Workspace):
        quarantine = sk.TableSink(f"{ws.rejects}_null_key", writer="topic_to_cells")
        return [sk.CellSink(ws.cells, "shop:orders", key="order_id", writer="topic_to_cells",
                            on_reject=quarantine.write)]

    ws = _single(spark, data_dir, "topic_to_cells", "store.orders", sinks)
    return _current_cells(spark, ws)


def topic_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer messages streamed into collection ``shop.customers``, one document per row."""
    ws = _single(spark, data_dir, "topic_to_documents", "store.customers",
                 lambda ws: [sk.DocumentSink(ws.documents, "shop", "customers", writer="topic_to_documents")])
    path = sk.DocumentSink(ws.documents, "shop", "customers").collection_path
    return sk.document_fields(sk.read_collection(spark, path)).select(*ROW_KEYS, "field", "value")


def counted_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks through the counting transform: per-batch counts reported, rows passed on."""
    def sinks(ws: Workspace):
        return [
            sk.CellSink(ws.cells, "shop:clicks", writer="counted_ingest"),
            sk.TableSink(ws.tables, writer="counted_ingest"),
        ]

    ws = _single(spark, data_dir, "counted_ingest", "store.clicks", sinks, transform=pl.row_count)
    rows = spark.read.parquet(ws.tables).select(*ROW_KEYS).distinct()
    counts = rows.groupBy("topic").agg(
        F.count_distinct(*COORDS, "elem").alias("records"), F.count(F.lit(1)).alias("rows")
    )
    batches = (
        pl.read_metrics(spark, ws.metrics)
        .filter(F.col("metric") == "rows")
        .agg(F.sum("value").alias("batches_sum"))
        .withColumn("topic", F.lit("store.clicks"))
    )
    return counts.join(batches, "topic", "left").select(
        "topic", F.col("records").cast("long"), F.col("rows").cast("long"), F.col("batches_sum").cast("long")
    )


# The purchase fields written as cells, and their qualifiers.
PURCHASE_QUALIFIERS = {
    "id_compra": "idCompra",
    "id_compra_entrega": "IdCompraEntrega",
    "id_frete_entrega_tipo": "IdFreteEntregaTipo",
}


def purchase_rows(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch preparation for enveloped purchases: the typed record as flat rows."""
    payloads = batch.withColumn("payload", pu.strip_envelope(F.col("msg_value")))
    found = pu.extract_records(payloads).persist()
    fields = F.array(
        F.struct(F.lit("rowkey").alias("field"), F.col("rowkey").cast("string").alias("value")),
        *[F.struct(F.lit(src).alias("field"), F.col(src).cast("string").alias("value")) for src in PURCHASE_QUALIFIERS],
    )
    rows = found.filter("_found").select(
        *COORDS, "record_ts", F.lit(0).alias("elem"), F.lit(0).alias("row_no"), fields.alias("fields")
    )
    rejects = found.filter(~F.col("_found")).select(
        *COORDS, "record_ts",
        F.when(F.col("msg_value").isNull(), "null_value")
        .when(F.try_parse_json("payload").isNull(), "bad_json")
        .otherwise("no_purchase").alias("reason"),
        "msg_value",
    )
    return rows, rejects, found


def purchase_envelope_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases: envelope stripped, record extracted, ids put as cells keyed by rowkey."""
    def sinks(ws: Workspace):
        return [sk.CellSink(ws.cells, "shop:purchases", key="rowkey", fields=PURCHASE_QUALIFIERS,
                            writer="purchase_envelope_ingest")]

    ws = _single(spark, data_dir, "purchase_envelope_ingest", "store.purchases", sinks, prepare=purchase_rows)
    return _current_cells(spark, ws)


def split_topics_to_tables(spark: SparkSession, data_dir: str, namespace: str = "shop",
                           topics=("store.orders", "store.clicks", "store.customers")) -> DataFrame:
    """One subscription over several topics; each topic's rows go to ``namespace:topic``.

    The cell log is partitioned by table name, so a topic's rows land only in
    its own table partition.
    """
    ws = Workspace(spark, "split_topics_to_tables")
    table = F.concat(F.lit(f"{namespace}:"), F.col("topic"))
    route = pl.Route(
        name="split_topics_to_tables",
        source=_source(spark, data_dir, list(topics)),
        sinks=[sk.CellSink(ws.cells, table, writer="split_topics_to_tables")],
        rejects=sk.TableSink(ws.rejects, writer="split_topics_to_tables"),
        sink_paths=[ws.cells],
    )
    pl.run_to_end([route], {route.name: ws.checkpoint(route.name)})
    log = sk.read_cell_log(spark, ws.cells)
    return log.select("table_name", *ROW_KEYS, "qualifier", "value").dropDuplicates(
        ["table_name", *ROW_KEYS, "qualifier"]
    )


def stream_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Prints the first rows of every micro-batch and keeps what was shown."""
    ws = Workspace(spark, "stream_preview")

    def keep(rows: DataFrame, batch_id: int) -> None:
        shown = rows.orderBy(*ROW_KEYS).limit(n)
        sk.TableSink(ws.tables, writer="stream_preview").write(shown, batch_id)

    _single(spark, data_dir, "stream_preview", "store.orders",
            [sk.ConsoleSink(n), sk.FunctionSink(keep)], ws=ws)
    return spark.read.parquet(ws.tables).select("batch_id", *ROW_KEYS, "fields")


def custom_sink_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first kept route written through a user-supplied sink (CSV of its fields)."""
    plan = rt.destinations(spark, tables.read_table(spark, data_dir, "routes"))
    first = min(d.route_no for d in plan)
    ws = Workspace(spark, "custom_sink_write")
    target = f"{ws.base}/user_csv"

    # Values keep their blanks, quotes, line ends and empty texts.
    exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\x00"}

    def user_sink(rows: DataFrame, batch_id: int) -> None:
        (fr.long_form(rows).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**exact)
         .partitionBy("batch_id").csv(target))

    routes = build_routes(spark, data_dir, ws, [d for d in plan if d.route_no == first],
                          extra_sinks={first: [sk.FunctionSink(user_sink, "user_csv")]})
    pl.run_to_end(routes, {r.name: ws.checkpoint(r.name) for r in routes})
    return spark.read.options(**exact, multiLine=True).schema(
        "topic string, kafka_partition int, kafka_offset long, record_ts timestamp, elem int, row_no int, "
        "field string, value string, batch_id long"
    ).csv(target)


def tidy_status(rows: DataFrame, ctx: pl.BatchContext) -> DataFrame:
    """A user transform: order status trimmed and lower-cased, other fields as they are."""
    return rows.withColumn(
        "fields",
        F.transform(
            "fields",
            lambda f: F.when(f["field"] == "order_status",
                             F.struct(f["field"].alias("field"), F.lower(F.trim(f["value"])).alias("value")))
            .otherwise(f),
        ),
    )


def custom_transform_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order route with a user transform bound to its transform name."""
    plan = rt.destinations(spark, tables.read_table(spark, data_dir, "routes"))
    orders = [d for d in plan if d.topic == "store.orders"]
    ws = Workspace(spark, "custom_transform_route")
    names = {d.transform for d in orders}
    routes = build_routes(spark, data_dir, ws, orders, transforms={n: tidy_status for n in names})
    pl.run_to_end(routes, {r.name: ws.checkpoint(r.name) for r in routes})
    return sink_contents(spark, ws, orders)


def resume_after_stop(spark: SparkSession, data_dir: str, group: str = "ingest-main") -> DataFrame:
    """A stopped group restarted from its latest commits; every remaining record once."""
    ws = Workspace(spark, "resume_after_stop")
    commits = tables.read_table(spark, data_dir, "consumer_offsets")
    starts = ts.saved_start(spark, ws.checkpoint("resume"), lambda: ts.committed_offsets(commits, group))
    source = ts.from_offsets(_source(spark, data_dir, None), starts)
    route = pl.Route(
        name="resume",
        source=source,
        sinks=[sk.TableSink(ws.tables, writer="resume")],
        prepare=lambda b: (b.select(*COORDS, "msg_key", "record_ts"), b.limit(0)),
    )
    pl.run_to_end([route], {"resume": ws.checkpoint("resume")})
    return spark.read.parquet(ws.tables).select(*COORDS, "msg_key", "record_ts")


def document_collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents each collection holds after the routed ingest, counted from the plan's topics."""
    from flatstream.operators import normalize as nz
    from flatstream.plans.common import records

    plan = rt.resolve(tables.read_table(spark, data_dir, "routes")).filter(F.col("sink_kind") == "documents")
    topics = [r["topic"] for r in plan.select("topic").distinct().collect()]
    normal = nz.normalized(records(spark, data_dir, topics=topics), with_values=False)
    per_topic = normal.groupBy("topic").agg(F.sum(F.size("_rows")).cast("long").alias("documents"))
    return plan.join(per_topic, "topic", "left").select(
        "target", F.coalesce("documents", F.lit(0)).cast("long").alias("documents")
    )


# ---- jobs over a topic log folder that grows while they run --------------------

def collection_stream(spark: SparkSession, log_path: str, out: str, topic: str, database: str, collection: str,
                      glob: str | None = None, max_files_per_trigger: int | None = 1,
                      transform=pl.row_count) -> DataFrame:
    """Streams one topic into a document collection, one micro-batch per log file.

    Each batch is normalized on its own: fields that appear, vanish or change
    type reach the collection with no restart or migration. Returns one row
    per document field with the document's source coordinates.
    """
    name = f"{database}.{collection}"
    docs = f"{out}/documents"
    route = pl.Route(
        name=name,
        source=ts.topic_stream(spark, log_path, topics=[topic], glob=glob, max_files_per_trigger=max_files_per_trigger),
        sinks=[sk.DocumentSink(docs, database, collection, writer=name)],
        transform=transform,
        rejects=sk.TableSink(f"{out}/rejects", writer=name),
        metrics=sk.TableSink(f"{out}/metrics", writer=name),
        sink_paths=[docs],
    )
    pl.run_to_end([route], {name: f"{out}/checkpoints/{name}"})
    path = sk.DocumentSink(docs, database, collection).collection_path
    return sk.document_fields(sk.read_collection(spark, path)).select(*ROW_KEYS, "field", "value")


def batch_row_counts(spark: SparkSession, out: str) -> DataFrame:
    """The row count reported by each micro-batch of a counting route."""
    metrics = pl.read_metrics(spark, f"{out}/metrics").filter(F.col("metric") == "rows")
    return metrics.select("query", "batch_id", F.col("value").alias("rows"))


def replayable_route(spark: SparkSession, data_dir: str, log_path: str, out: str, route_no: int,
                     wrap_second=None, glob: str | None = None, max_restarts: int = 10) -> DataFrame:
    """Runs one route of the route list, restarting from its checkpoint after failures.

    ``wrap_second`` may wrap the route's second sink (to observe or disturb
    it). Whatever batches fail and are replayed, the sinks end as one clean
    run leaves them.
    """
    plan = [d for d in rt.destinations(spark, tables.read_table(spark, data_dir, "routes")) if d.route_no == route_no]
    ws = Workspace.at(out)
    routes = build_routes(spark, data_dir, ws, plan)
    for r in routes:
        r.source = ts.topic_stream(spark, log_path, topics=[plan[0].topic], glob=glob, max_files_per_trigger=1)
        if wrap_second is not None and len(r.sinks) > 1:
            r.sinks[1] = wrap_second(r.sinks[1])
    pl.run_to_end(routes, {r.name: ws.checkpoint(r.name) for r in routes}, max_restarts=max_restarts)
    return sink_contents(spark, ws, plan)


def read_from_latest(spark: SparkSession, log_path: str, out: str, glob: str | None = None) -> DataFrame:
    """Starts (or restarts) a stream at the latest records of the log.

    At the first start the offsets of the records then present are saved beside
    the checkpoint, as unbroken runs; those records are never read. A record that
    arrives later is read whatever its offset, also after a restart. Returns
    what has been read so far.
    """
    name = "from_latest"
    checkpoint = f"{out}/checkpoints/{name}"

    def present() -> DataFrame:
        reader = spark.read.schema(ts.TOPIC_LOG_SCHEMA)
        log = (reader.option("pathGlobFilter", glob) if glob else reader).parquet(log_path)
        return joined_runs(runs_of(log.select(*COORDS).distinct()))

    SeenRecords(f"{checkpoint}_seen").begin(ts.saved_start(spark, checkpoint, present))
    source = ts.topic_stream(spark, log_path, glob=glob)
    route = pl.Route(
        name=name,
        source=source,
        sinks=[sk.TableSink(f"{out}/tables", writer=name)],
        prepare=lambda b: (b.drop("headers"), b.limit(0)),
        sink_paths=[f"{out}/tables"],
    )
    pl.run_to_end([route], {name: checkpoint})
    path = f"{out}/tables"
    cols = ["topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "record_ts"]
    if not sk.has_data(spark, path):
        return spark.createDataFrame([], ts.TOPIC_LOG_SCHEMA).select(*cols)
    return spark.read.parquet(path).select(*cols)
