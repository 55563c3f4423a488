"""The runner that keeps routes up until it is told to stop."""

from collections import Counter

import pytest

import json_oracle as jo
from flatstream.plans import stream_jobs as st
from flatstream.plans.common import run_dir
from flatstream.sources import topic_stream as ts
from flatstream.streaming import pipeline as pl
from test_stream_oracles import _recs


def test_report_of_all_routes_also_after_a_stop(spark, sf001):
    base = run_dir(spark, "runner-test")
    st.continuous_ingest(spark, sf001, every="1 second", stop_requested=lambda queries: True, base=base)
    report = st.continuous_ingest(spark, sf001, every="1 second", base=base).collect()
    want = []
    for no, topic in sorted((r.route_no, r.topic) for r in report):
        recs = [r[:4] for r in _recs(sf001, topic)]
        _, positions, rejects = jo.normalize_records(recs)
        want.append((no, topic, len(recs), len(rejects), len(positions)))
    assert sorted(tuple(r) for r in report) == want
    assert len(want) == 7 and Counter(w[2] == 0 for w in want)[True] == 1


def test_failed_route_is_named(spark, sf001):
    def broken(rows, ctx):
        raise ValueError("made up for the test")

    base = run_dir(spark, "runner-failure")
    source = lambda: ts.topic_stream(spark, f"{sf001}/topic_records.parquet*", topics=["store.surveys"])
    routes = [pl.Route("well", source(), []), pl.Route("ill", source(), [], transform=broken)]
    with pytest.raises(pl.RouteFailed, match="^ill: "):
        pl.run_until_stopped(routes, {r.name: f"{base}/{r.name}" for r in routes}, st.caught_up, "1 second")
    assert not [q for q in spark.streams.active if q.name in ("well", "ill")]
