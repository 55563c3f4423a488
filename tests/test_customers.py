"""Jobs by customer, checked against versions that go through the messages one by one."""

from collections import Counter, defaultdict

import duckdb
import pytest

import json_oracle as jo
from compare import assert_same, norm, rows_of
from flatstream.plans import customer_jobs


def _messages(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        "SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, msg_value, record_ts "
        f"FROM read_parquet('{data_dir}/topic_records.parquet')").fetchall()
    for topic, part, off, value, ts in rows:
        reason, elems = jo.parse(value)
        for elem, doc in enumerate(elems if reason is None else []):
            yield topic, (ts, part, off, elem), doc


def _at(doc, *keys):
    for k in keys:
        doc = doc.get(k) if isinstance(doc, dict) else None
    return doc


def _id(v):
    return v if type(v) is int and -(2**63) <= v < 2**63 else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_overview(spark, data_root, folder):
    ids = {"store.customers": ("customer", "id"), "store.orders": ("order", "customer", "id"), "store.clicks": ("event", "user")}
    profiles, seen, items = {}, {}, defaultdict(set)
    for topic, order, doc in _messages(f"{data_root}/{folder}"):
        who = _id(_at(doc, *ids[topic])) if topic in ids else None
        if who is None:
            continue
        seen[who] = max(seen.get(who, order[0]), order[0])
        if topic == "store.customers":
            text = [_at(doc, "customer", *k) for k in (("name",), ("email",), ("nation", "name"))]
            profiles[who] = max(profiles.get(who, (order, text)), (order, text), key=lambda x: x[0])
        elif (item := _at(doc, ids[topic][0], "id")) is not None:
            items[who, topic].add(item)
    want = Counter(tuple(norm(x) for x in (
        who, *profiles.get(who, (None, [None] * 3))[1], len(items[who, "store.orders"]), len(items[who, "store.clicks"]), last))
        for who, last in seen.items())
    assert_same(rows_of(customer_jobs.customer_overview(spark, f"{data_root}/{folder}")), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_attribution(spark, data_root, folder):
    clicks, orders = defaultdict(list), []
    for topic, order, doc in _messages(f"{data_root}/{folder}"):
        if topic == "store.clicks" and isinstance(source := _at(doc, "event", "props", "utm.source"), str):
            clicks[_id(_at(doc, "event", "user"))].append((order, source))
        elif topic == "store.orders" and isinstance(doc.get("order"), dict):
            orders.append((order, _id(doc["order"].get("id")), _id(_at(doc, "order", "customer", "id"))))
    want = Counter()
    for order, order_id, who in orders:
        before = [c for c in clicks[who] if who is not None and c[0][0] <= order[0]]
        at, source = max(before, default=((None,), None))
        want[tuple(norm(x) for x in (*order[1:], order_id, who, source, at[0]))] += 1
    assert_same(rows_of(customer_jobs.order_attribution(spark, f"{data_root}/{folder}")), want)
