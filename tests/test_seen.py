"""Handled records kept as runs of offsets, against a plain set of coordinates (records made up for the tests)."""

import random
import tempfile

from flatstream.streaming import seen as sn
from helpers import T0
from test_streaming import fields_of, run_docs

from flatstream.sources import topic_stream as ts


def batch_of(spark, coords):
    return spark.createDataFrame([(*c, "x") for c in coords], "topic string, kafka_partition int, kafka_offset long, extra string")


def keys(df):
    return sorted((r.topic, r.kafka_partition, r.kafka_offset) for r in df.collect())


def test_runs_agree_with_a_set_of_coordinates(spark, monkeypatch):
    monkeypatch.setattr(sn, "BLOCK", 10)
    rng = random.Random(5)
    store, handled = sn.SeenRecords(tempfile.mkdtemp(prefix="seen-") + "/s"), set()
    for batch_id in (0, 1, 3, 4, 7):
        low = rng.randrange(40)
        coords = [(rng.choice("ab"), rng.randrange(3), rng.randrange(low, low + 45)) for _ in range(60)]
        batch = batch_of(spark, coords)
        for _ in range(2):  # the second time as after a failure
            assert keys(store.unseen(batch, batch_id)) == sorted(set(coords) - handled)
            store.note(store.unseen(batch, batch_id), batch_id)
        handled |= set(coords)
        assert store.count(spark).first().records == len(handled)
    runs, _ = store.runs(spark)
    assert runs.count() == sum((t, p, o - 1) not in handled for t, p, o in handled)


def test_a_million_records_in_order_leave_one_row_per_partition(spark):
    store = sn.SeenRecords(tempfile.mkdtemp(prefix="seen-") + "/s")
    rows = spark.range(4_000_000).selectExpr("'t' topic", "cast(id % 4 as int) kafka_partition", "id div 4 + 999000 kafka_offset")
    store.note(rows, 0)
    runs, _ = store.runs(spark)
    assert sorted(map(tuple, runs.collect())) == [("t", p, 999_000, 1_998_999) for p in range(4)]


def test_batches_over_several_partitions_with_late_records_and_copies(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    batches = [[(p, o) for p in range(4) for o in (0, 1, 3)], [(p, o) for p in range(4) for o in (4, 1, 5)],
               [(p, o) for p in range(4) for o in (2, 0, 5, 6)]]
    for coords in batches:
        rows = [("t", p, o, None, f'{{"k":"{p}/{o}"}}', T0, None) for p, o in coords]
        spark.createDataFrame(rows, ts.TOPIC_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/log")
    many = fields_of(spark, run_docs(spark, f"{base}/log", f"{base}/many"))
    one = fields_of(spark, run_docs(spark, f"{base}/log", f"{base}/one", max_files=10))
    assert many == one and sorted(v for *_, v in many) == sorted(f"{p}/{o}" for p in range(4) for o in range(7))
