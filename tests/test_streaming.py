"""Structured Streaming routes run on real micro-batches (messages made up for the tests)."""

import datetime as dt
import os
import tempfile

import pytest

from flatstream.operators import rows as fr
from flatstream.plans import stream_jobs
from flatstream.sources import topic_stream as ts
from flatstream.streaming import pipeline as pl
from flatstream.streaming import sinks as sk

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def stage(spark, folder, batches, topic="t"):
    """Appends one Parquet file per batch of message texts; offsets continue across batches."""
    offset = 0
    for values in batches:
        rows = []
        for v in values:
            rows.append((topic, 0, offset, None, v, T0 + dt.timedelta(minutes=offset), None))
            offset += 1
        spark.createDataFrame(rows, ts.TOPIC_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def fields_of(spark, collection_path):
    docs = sk.document_fields(sk.read_collection(spark, collection_path))
    return sorted((r.kafka_offset, r.row_no, r.field, r.value) for r in docs.collect())


def run_docs(spark, log, out, name="docs", restarts=0, wrap=None, max_files=1):
    docs = sk.DocumentSink(f"{out}/documents", "db", "c", writer=name)
    cells = sk.CellSink(f"{out}/cells", "ns:t", writer=name)
    second = wrap(docs) if wrap else docs
    route = pl.Route(
        name=name,
        source=ts.topic_stream(spark, log, max_files_per_trigger=max_files),
        sinks=[cells, second],
        transform=pl.row_count,
        rejects=sk.TableSink(f"{out}/rejects", writer=name),
        metrics=sk.TableSink(f"{out}/metrics", writer=name),
        sink_paths=[f"{out}/documents", f"{out}/cells"],
    )
    pl.run_to_end([route], {name: f"{out}/ck/{name}"}, max_restarts=restarts)
    return docs.collection_path


BATCHES = [
    ['{"k":1,"v":1}', '{"k":2,"a":[1,2]}', "not json"],
    ['{"k":3,"v":"x","w":true}', '{"k":4,"a":[]}'],
    ['{"k":5,"v":2.5}'],
]


def test_several_batches_give_the_rows_of_one(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    stage(spark, f"{base}/log", BATCHES)
    many = fields_of(spark, run_docs(spark, f"{base}/log", f"{base}/many", max_files=1))
    one = fields_of(spark, run_docs(spark, f"{base}/log", f"{base}/one", max_files=10))
    assert many == one
    assert (3, 0, "w", "true") in many and not any(f == "w" and o != 3 for o, _, f, _ in many)
    counts = pl.read_metrics(spark, f"{base}/many/metrics").filter("metric = 'rows'")
    assert sorted(r.value for r in counts.collect()) == [1, 2, 3]
    rejects = spark.read.parquet(f"{base}/many/rejects").select("reason").collect()
    assert [r.reason for r in rejects] == ["bad_json"]


def test_a_small_batch_is_one_partition(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    stage(spark, f"{base}/log", BATCHES[:1])
    found = []
    count = sk.FunctionSink(lambda rows, batch_id: found.append(rows.rdd.getNumPartitions()))
    route = pl.Route(name="partitions", source=ts.topic_stream(spark, f"{base}/log"), sinks=[count])
    pl.run_to_end([route], {"partitions": f"{base}/ck"})
    assert found == [1]


class FailOnce:
    def __init__(self, inner, markers):
        self.inner, self.markers = inner, markers

    def write(self, rows, batch_id):
        marker = os.path.join(self.markers, str(batch_id))
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise RuntimeError("made-up failure after the first sink wrote")
        self.inner.write(rows, batch_id)


def test_replay_after_second_sink_failed_leaves_no_duplicates(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    stage(spark, f"{base}/log", BATCHES)
    clean = run_docs(spark, f"{base}/log", f"{base}/clean")
    markers = tempfile.mkdtemp(prefix="markers-")
    replayed = run_docs(spark, f"{base}/log", f"{base}/replayed", restarts=5, wrap=lambda s: FailOnce(s, markers))
    assert fields_of(spark, replayed) == fields_of(spark, clean)
    for out in ("clean", "replayed"):
        log = sk.read_cell_log(spark, f"{base}/{out}/cells")
        keys = log.groupBy("row_key", "qualifier").count()
        assert keys.filter("count > 1").count() == 0


def test_new_checkpoint_refuses_old_output(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    stage(spark, f"{base}/log", BATCHES[:1])
    run_docs(spark, f"{base}/log", f"{base}/out")
    os.rename(f"{base}/out/ck", f"{base}/old_ck")
    with pytest.raises(RuntimeError, match="another checkpoint"):
        run_docs(spark, f"{base}/log", f"{base}/out")


def test_start_at_latest_reads_only_what_arrives_later(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    stage(spark, f"{base}/log", BATCHES[:1])
    first = stream_jobs.read_from_latest(spark, f"{base}/log", f"{base}/out")
    assert first.count() == 0
    spark.createDataFrame([("t", 0, 10, None, '{"late":1}', T0, None)], ts.TOPIC_LOG_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{base}/log")
    again = stream_jobs.read_from_latest(spark, f"{base}/log", f"{base}/out")
    assert [r.kafka_offset for r in again.collect()] == [10]


def test_copies_across_batches_count_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    stage(spark, f"{base}/log", [['{"k":1}', '{"k":2}']])
    copy = [("t", 0, 1, None, '{"k":2}', T0 + dt.timedelta(minutes=1), None)]
    spark.createDataFrame(copy, ts.TOPIC_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/log")
    out = f"{base}/out"
    run_docs(spark, f"{base}/log", out)
    counts = pl.read_metrics(spark, f"{out}/metrics").filter("metric = 'rows'")
    assert sum(r.value for r in counts.collect()) == 2


def test_kafka_columns_map_to_topic_log_columns(spark):
    raw = spark.createDataFrame(
        [(b"k", b'{"a":1}', "t", 3, 42, T0, [("h", b"v")])],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "headers array<struct<key:string, value:binary>>",
    )
    row = ts.kafka_records(raw).first()
    assert tuple(row) == ("t", 3, 42, "k", '{"a":1}', T0.replace(tzinfo=None), [("h", "v")])


def test_connector_sink_writes_documents_through_a_writer_format(spark):
    out = tempfile.mkdtemp(prefix="connector-")
    rows = spark.createDataFrame(
        [("t", 0, 1, T0, 0, 0, [("a", "1")])],
        "topic string, kafka_partition int, kafka_offset long, record_ts timestamp, elem int, row_no int, "
        "fields array<struct<field:string, value:string>>",
    )
    sk.ConnectorSink("json", {"path": f"{out}/c"}).write(rows, 0)
    got = spark.read.json(f"{out}/c").first()
    assert got["doc"]["a"] == "1"
    want_id = rows.select(fr.surrogate_key().alias("k")).first()["k"]
    assert got["_id"] == want_id


def test_documents_are_stored_compressed(spark):
    out = tempfile.mkdtemp(prefix="documents-")
    rows = spark.createDataFrame(
        [("t", 0, i, T0, 0, 0, [("note", "the same words again " * 50)]) for i in range(100)],
        "topic string, kafka_partition int, kafka_offset long, record_ts timestamp, elem int, row_no int, "
        "fields array<struct<field:string, value:string>>",
    ).coalesce(1)
    sink = sk.DocumentSink(out, "db", "c")
    sink.write(rows, 0)
    size = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(sink.collection_path) for f in files)
    assert size < 100 * 1050 / 5
    assert {v for *_, v in fields_of(spark, sink.collection_path)} == {"the same words again " * 50}
    assert sk.read_collection(spark, sink.collection_path).count() == 100


def test_late_records_are_kept_and_late_copies_are_not(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    days = [(0, 1, 0), (10, 2, 1), (5, 3, 2), (0, 1, 0), (11, 4, 3)]  # day, value and offset; the fourth is a copy
    for day, value, offset in days:
        row = [("t", 0, offset, None, f'{{"k":{value}}}', T0 + dt.timedelta(days=day), None)]
        spark.createDataFrame(row, ts.TOPIC_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/log")
    many = fields_of(spark, run_docs(spark, f"{base}/log", f"{base}/many", max_files=1))
    one = fields_of(spark, run_docs(spark, f"{base}/log", f"{base}/one", max_files=10))
    assert many == one and sorted(v for *_, v in many) == ["1", "2", "3", "4"]


def test_a_log_of_part_files_reads_like_one_file(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(f"{sf001}/topic_records.parquet").repartition(3).write.parquet(f"{folder}/topic_records.parquet")
    rows = [stream_jobs.topic_to_documents(spark, d) for d in (sf001, folder)]
    one, parts = (sorted(map(str, r.collect())) for r in rows)
    assert one == parts and one
