"""Normalization and flattening jobs against message-at-a-time Python versions."""

import duckdb
import pytest

import json_oracle as jo
from compare import assert_same, norm
from collections import Counter
from flatstream.plans import normalize_jobs as nj

FOLDERS = ["sf0.001", "odd"]


def _records(data_dir, topics=None, exclude=("store.purchases",)):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, msg_value "
        f"FROM read_parquet('{data_dir}/topic_records.parquet')"
    ).fetchall()
    return [r for r in rows if (topics is None or r[0] in topics) and r[0] not in exclude]


def _got(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_messages(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    leaves, _, _ = jo.normalize_records(_records(d))
    assert_same(_got(nj.normalize_messages(spark, d)), Counter(leaves), "normalize_messages")


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_with_positions(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, positions, _ = jo.normalize_records(_records(d))
    assert_same(_got(nj.normalize_with_positions(spark, d)), Counter(positions), "positions")


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_depth_one(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    leaves, _, _ = jo.normalize_records(_records(d), max_levels=1)
    assert_same(_got(nj.normalize_depth_one(spark, d)), Counter(leaves), "depth_one")


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_quarantine(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, _, rejects = jo.normalize_records(_records(d))
    assert_same(_got(nj.reject_quarantine(spark, d)), Counter(rejects), "rejects")


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_family(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    recs = _records(d)
    want_msgs, want_structs = Counter(), Counter()
    for t, p, o, e, doc in jo.usable(recs):
        for name, text, _, _ in jo.flatten_messages(doc):
            want_msgs[(t, p, o, e, name, text)] += 1
        for name, text in jo.flatten_structs_only(doc).items():
            want_structs[(t, p, o, e, name, text)] += 1
    assert_same(_got(nj.flatten_messages(spark, d)), want_msgs, "flatten_messages")
    assert_same(_got(nj.flatten_structs_only(spark, d)), want_structs, "flatten_structs_only")
    got = _got(nj.scalar_columns(spark, d)) + _got(nj.array_columns(spark, d))
    assert_same(got, want_msgs, "scalar and array columns partition flatten_messages")


@pytest.mark.parametrize("folder", FOLDERS)
def test_explode_each_array_and_expand_struct(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    recs = _records(d, topics={"store.orders"})
    arrays, fields = Counter(), Counter()
    for t, p, o, e, doc in jo.usable(recs):
        for name, _, is_array, entries in jo.flatten_messages(doc):
            if is_array:
                for i, x in enumerate(entries):
                    arrays[(name, t, p, o, e, i, jo.element_text(x))] += 1
        for k, v in jo.expand_struct(doc, "order"):
            fields[(t, p, o, e, k, v)] += 1
    assert_same(_got(nj.explode_each_array(spark, d)), arrays, "explode_each_array")
    assert_same(_got(nj.expand_struct(spark, d)), fields, "expand_struct")


@pytest.mark.parametrize("folder", FOLDERS)
def test_name_collision_check(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = Counter()
    for t, p, o, value in _records(d):
        reason, elems = jo.parse(value)
        if reason is None:
            for e, doc in enumerate(elems):
                for a, b, n in jo.collisions(doc):
                    want[(t, p, o, e, a, b, n)] += 1
    assert_same(_got(nj.name_collision_check(spark, d)), want, "collisions")
