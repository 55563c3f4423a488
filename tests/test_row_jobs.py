"""Jobs on normalized rows against message-at-a-time versions of their rules."""

import hashlib
from collections import Counter

import duckdb
import json_oracle as jo
import pytest

from flatstream.plans import normalize_jobs, sink_jobs, stream_jobs, typed_jobs


@pytest.fixture(scope="module")
def messages(sf001):
    """All records but purchases, copies once."""
    return duckdb.sql(f"""SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM '{sf001}/topic_records.parquet'
                          WHERE topic <> 'store.purchases'""").fetchall()


@pytest.fixture(scope="module")
def normalized(messages):
    """(leaves, positions) of all usable messages."""
    leaves, positions, _ = jo.normalize_records(messages)
    return leaves, positions


def of(rows, *topics):
    return [r for r in rows if r[0] in topics]


def got(df):
    return Counter(tuple(r) for r in df.collect())


def key(coords):
    return hashlib.md5(":".join(map(str, coords)).encode()).hexdigest()


def test_position_index(spark, sf001, normalized):
    want = Counter((*r[:5], i) for i, r in enumerate(sorted(normalized[1])))
    assert got(normalize_jobs.position_index(spark, sf001)) == want


def test_topic_union(spark, sf001, normalized):
    assert got(normalize_jobs.topic_union(spark, sf001)) == Counter(of(normalized[0], "store.orders", "store.customers"))


def test_surrogate_keys_and_cells(spark, sf001, normalized):
    leaves, positions = (of(rows, "store.catalog") for rows in normalized)
    assert got(sink_jobs.surrogate_row_keys(spark, sf001)) == Counter((*r[:5], key(r[:5])) for r in positions)
    assert got(sink_jobs.surrogate_key_ingest(spark, sf001)) == Counter((key(r[:5]), "dados", *r[5:]) for r in leaves)


def test_one_array_exploded(spark, sf001, messages):
    want = Counter()
    for t, p, o, v in of(messages, "store.orders"):
        reason, elems = jo.parse(v)
        for e, doc in enumerate(elems or []):
            order = doc.get("order") if isinstance(doc.get("order"), dict) else {}
            for i, tag in enumerate(order.get("tags") or []):
                want[(t, p, o, e, i, order.get("id"), order.get("status"), tag if tag is None else jo.scalar_text(tag))] += 1
    assert got(typed_jobs.explode_one_array(spark, sf001)) == want


def test_stream_preview(spark, sf001, normalized):
    shown = stream_jobs.stream_preview(spark, sf001).collect()
    first = sorted(of(normalized[1], "store.orders"))[:20]
    assert sorted(tuple(r)[1:6] for r in shown) == [r[:5] for r in first]
    fields = Counter((*tuple(r)[1:6], *f) for r in shown for f in r.fields)
    assert fields == Counter(r for r in normalized[0] if r[:5] in {f[:5] for f in first})


def type_of(values):
    """The type that covers all values of a field, null for an object without fields."""
    values = [v for v in values if v is not None]
    if values and all(isinstance(v, dict) for v in values):
        fields = [(k, type_of([v.get(k) for v in values])) for k in sorted({k for v in values for k in v})]
        name = lambda k: k if k.replace("_", "a").isalnum() and k.isascii() else f"`{k}`"
        fields = ",".join(f"{name(k)}:{t}" for k, t in fields if t)
        return f"struct<{fields}>" if fields else None
    if values and all(isinstance(v, list) for v in values):
        return f"array<{type_of([x for v in values for x in v]) or 'string'}>"
    kinds = {type(v) for v in values}
    if kinds == {int}:
        large = [len(str(abs(v))) for v in values if not -2**63 <= v < 2**63]
        return f"decimal({max(large + [20] * (len(large) < len(values)))},0)" if large else "bigint"
    return "double" if kinds and kinds <= {int, float} else "boolean" if kinds == {bool} else "string"
