"""Landing files: rejects and routes with the caller's own source and stores, and copies dropped by streams."""

import json

import duckdb
import json_oracle as jo
from compare import norm

from flatstream.plans import  stream_jobs


def file_messages(data_dir):
    """(path, elem, reason, rows) of every file and message."""
    for path, body in duckdb.sql(f"SELECT file_path, body FROM '{data_dir}/landing_files.parquet'").fetchall():
        reason, elems = jo.parse(body)
        if reason == "not_object" and json.loads(body) == []:
            continue
        if reason:
            yield path, None, reason, []
            continue
        for elem, doc in enumerate(elems):
            bad = bool(jo.collisions(doc))
            yield path, elem, "name_collision" if bad else None, [] if bad else [vals for _, vals in jo.normalize(doc)]


def test_dropped_copies(spark, sf001):
    want = duckdb.sql(f"""
        WITH r AS (SELECT topic, count(*) n, min(record_ts) ts, max(record_ts) newest FROM '{sf001}/topic_records.parquet' GROUP BY topic, kafka_partition, kafka_offset)
        SELECT topic, CAST(sum(n) AS BIGINT), CAST(sum(n - 1) AS BIGINT), min(ts) FILTER (n > 1), max(newest) FROM r GROUP BY topic""").fetchall()
    got = stream_jobs.stream_dedupe_state(spark, sf001).collect()
    assert sorted(tuple(map(norm, r)) for r in got) == sorted(tuple(map(norm, r)) for r in want)
