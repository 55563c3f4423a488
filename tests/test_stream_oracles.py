"""Streaming jobs run to the end, checked against brute-force versions of their results."""

from collections import Counter, defaultdict

import duckdb

import json_oracle as jo
from compare import assert_same, norm
from flatstream.plans import stream_jobs as st
from test_more_oracles import _purchase


def _recs(data_dir, topic):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(
        f"SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, "
        f"msg_value, record_ts FROM read_parquet('{data_dir}/topic_records.parquet') WHERE topic = '{topic}'"
    ).fetchall()


def _leaves(data_dir, topic):
    recs = _recs(data_dir, topic)
    leaves, positions, _ = jo.normalize_records([(t, p, o, v) for t, p, o, v, _ in recs])
    return leaves, positions, {(t, p, o): ts for t, p, o, _, ts in recs}


def _got(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_routed_ingest(spark, sf001):
    # Kept routes of the route list and their sinks, in route order.
    plan = [
        ("store.orders", [("cells", "shop:orders"), ("documents", "shop.orders")]),
        ("store.purchases", [("cells", "shop:purchases")]),
        ("store.customers", [("documents", "shop.customers")]),
        ("store.catalog", [("cells", "shop:catalog")]),
        ("store.surveys", [("documents", "feedback.surveys"), ("cells", "shop:surveys")]),
        ("store.returns", [("cells", "shop:returns")]),
        ("store.clicks", [("documents", "shop.clicks")]),
    ]
    want = Counter()
    for topic, sinks in plan:
        leaves, _, _ = _leaves(sf001, topic)
        for kind, target in sinks:
            for t, p, o, e, r, f, v in leaves:
                want[(target, kind, t, p, o, e, r, f, v)] += 1
    assert_same(_got(st.routed_ingest(spark, sf001)), want, "routed_ingest")


def test_topic_to_cells_and_documents(spark, sf001):
    leaves, _, ts = _leaves(sf001, "store.orders")
    rows = defaultdict(dict)
    for t, p, o, e, r, f, v in leaves:
        rows[(t, p, o, e, r)][f] = v
    best = {}
    for (t, p, o, e, r), fields in rows.items():
        k = fields.get("order_id")
        if k is None:
            continue
        for f, v in fields.items():
            order = (ts[(t, p, o)], p, o, e, r)
            if (k, f) not in best or best[(k, f)][0] < order:
                best[(k, f)] = (order, v)
    want = Counter({(k, "dados", f, v): 1 for (k, f), (_, v) in best.items()})
    assert_same(_got(st.topic_to_cells(spark, sf001)), want, "topic_to_cells")
    leaves, _, _ = _leaves(sf001, "store.customers")
    assert_same(_got(st.topic_to_documents(spark, sf001)), Counter(leaves), "topic_to_documents")


def test_split_topics_and_counted_ingest(spark, sf001):
    want = Counter()
    for topic in ("store.orders", "store.clicks", "store.customers"):
        leaves, _, _ = _leaves(sf001, topic)
        for t, p, o, e, r, f, v in leaves:
            want[(f"shop:{t}", t, p, o, e, r, f, v)] += 1
    assert_same(_got(st.split_topics_to_tables(spark, sf001)), want, "split_topics_to_tables")
    _, positions, _ = _leaves(sf001, "store.clicks")
    messages = {(t, p, o, e) for t, p, o, e, *_ in positions}
    got = [tuple(r) for r in st.counted_ingest(spark, sf001).collect()]
    assert got == [("store.clicks", len(messages), len(positions), len(positions))]


def test_purchase_envelope_ingest(spark, sf001):
    best = {}
    for t, p, o, v, ts in _recs(sf001, "store.purchases"):
        if v is None:
            continue
        got = _purchase(v[40:])
        if got is None:
            continue
        rowkey, ids = str(got[0]), got[1:]
        for q, val in zip(("idCompra", "IdCompraEntrega", "IdFreteEntregaTipo"), ids):
            order = (ts, p, o)
            if (rowkey, q) not in best or best[(rowkey, q)][0] < order:
                best[(rowkey, q)] = (order, str(val))
    want = Counter({(k, "dados", q, v): 1 for (k, q), (_, v) in best.items()})
    assert_same(_got(st.purchase_envelope_ingest(spark, sf001)), want, "purchase_envelope_ingest")
