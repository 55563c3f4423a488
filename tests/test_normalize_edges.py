"""Edge cases of normalization with literal expected rows (inputs made up for the tests)."""

from collections import defaultdict

import pytest

from flatstream.operators import messages as msg
from flatstream.operators import normalize as nz
from helpers import records


def rows_by_message(df):
    """{offset: [dict of path -> value per row, in row order]}"""
    out = defaultdict(lambda: defaultdict(dict))
    for r in df.collect():
        out[r.kafka_offset][(r.elem, r.row_no)][r.path] = r.value
    return {k: [v[key] for key in sorted(v)] for k, v in out.items()}


def test_structs_flatten_to_path_names(spark):
    got = rows_by_message(nz.normalize_leaves(records(spark, ['{"o":{"id":1,"c":{"n":"x"}}}'])))
    assert got == {0: [{"o_id": "1", "o_c_n": "x"}]}


def test_arrays_zip_by_position_not_cross(spark):
    got = rows_by_message(nz.normalize_leaves(records(spark, ['{"id":1,"a":[1,2],"b":["x","y"]}'])))
    assert got == {0: [{"id": "1", "a": "1", "b": "x"}, {"id": "1", "a": "2", "b": "y"}]}


def test_ragged_arrays_pad_within_their_message(spark):
    df = records(spark, ['{"id":1,"a":[1,2,3],"b":["x"]}', '{"id":2,"a":[4],"b":["y","z"]}'])
    got = rows_by_message(nz.normalize_leaves(df))
    assert got[0] == [{"id": "1", "a": "1", "b": "x"}, {"id": "1", "a": "2"}, {"id": "1", "a": "3"}]
    assert got[1] == [{"id": "2", "a": "4", "b": "y"}, {"id": "2", "b": "z"}]


def test_empty_and_missing_arrays_keep_one_row(spark):
    df = records(spark, ['{"id":3,"a":[],"b":[]}', '{"id":4,"b":["w"]}'])
    got = rows_by_message(nz.normalize_leaves(df))
    assert got == {0: [{"id": "3"}], 1: [{"id": "4", "b": "w"}]}


def test_arrays_inside_elements_explode_to_full_depth(spark):
    df = records(spark, ['{"a":[{"b":[{"c":1},{"c":2}],"k":7}]}', '{"m":[[1,2],[3]]}'])
    got = rows_by_message(nz.normalize_leaves(df))
    assert got[0] == [{"a_b_c": "1", "a_k": "7"}, {"a_b_c": "2", "a_k": "7"}]
    assert got[1] == [{"m": "1"}, {"m": "2"}, {"m": "3"}]


def test_depth_one_keeps_inner_arrays_as_json(spark):
    df = records(spark, ['{"m":[[1,2],[3]]}', '{"a":[{"b":[{"c":1}],"k":7}]}'])
    got = rows_by_message(nz.normalize_leaves(df, max_levels=1))
    assert got[0] == [{"m": "[1,2]"}, {"m": "[3]"}]
    assert got[1] == [{"a_b": '[{"c":1}]', "a_k": "7"}]


def test_names_that_only_look_special_are_plain_columns(spark):
    df = records(spark, ['{"index":5,"unexploded":6,"p.q":7,"t":[1]}'])
    assert rows_by_message(nz.normalize_leaves(df)) == {0: [{"index": "5", "unexploded": "6", "p_q": "7", "t": "1"}]}


@pytest.mark.parametrize("doc", ['{"a":{"b":1},"a_b":2}', '{"Id":1,"id":2}', '{"p":{"utm.source":1,"utm_source":2}}'])
def test_colliding_names_reject_the_message(spark, doc):
    prep = msg.prepared(records(spark, [doc]))
    assert [r._reason for r in prep.select("_reason").collect()] == ["name_collision"]
    assert nz.normalize_leaves(records(spark, [doc])).count() == 0


def test_reasons_for_unusable_records(spark):
    # made up for the test: blank, broken and non-object messages
    values = [None, "  \n", "nope", '{"a":1,}', "{'single': 'quotes'}", "null", "12", "[1,{\"a\":1}]", '[{"a":2},{"a":3}]']
    prep = msg.prepared(records(spark, values)).select("kafka_offset", "_reason").orderBy("kafka_offset")
    assert [r._reason for r in prep.collect()] == [
        "null_value", "blank", "bad_json", "bad_json", "bad_json", "not_object", "not_object", "not_object", None,
    ]


def test_top_level_array_gives_one_message_per_element(spark):
    df = records(spark, ['[{"a":2},{"a":3}]'])
    got = [(r.elem, r.row_no, r.path, r.value) for r in nz.normalize_leaves(df).orderBy("elem").collect()]
    assert got == [(0, 0, "a", "2"), (1, 0, "a", "3")]


def test_numbers_keep_their_json_text(spark):
    df = records(spark, ['{"a":30.0,"b":2.5,"c":100000000000000788095,"d":-7,"e":true,"f":" x "}'])
    assert rows_by_message(nz.normalize_leaves(df)) == {
        0: [{"a": "30.0", "b": "2.5", "c": "100000000000000788095", "d": "-7", "e": "true", "f": " x "}]
    }


def test_positions_follow_levels(spark):
    df = records(spark, ['{"x":1}', '{"a":[],"b":[]}', '{"a":[{"b":[1,2]},{"c":3}]}'])
    got = sorted((r.kafka_offset, r.row_no, tuple(r.pos)) for r in nz.normalize_positions(df).collect())
    assert got == [(0, 0, ()), (1, 0, (0,)), (2, 0, (0, 0)), (2, 1, (0, 1)), (2, 2, (1,))]


@pytest.mark.parametrize("bad", ["01", "1.", "-", "1e", "+1", "{1:2}", "{1 :2}", "[1 2]", "--5", "1a", ".5", "NaN"])
def test_numbers_that_json_refuses(spark, bad):
    got = msg.prepared(records(spark, [f'{{"x":{bad}}}'])).select("_reason").first()
    assert got._reason == "bad_json"


def test_deep_message_with_a_repeated_key_in_a_fresh_session(spark):
    """Nothing that ran before decides whether such a message is read to its end."""
    doc = '{"a":1,"a":2,"k":' + '[{"k":' * 20 + "3" + "}]" * 20 + "}"
    fresh = spark.newSession()
    spark_rows = records(fresh, [doc])
    got = rows_by_message(nz.normalize_leaves(spark_rows))
    assert got == {0: [{"a": "2", "k_" * 20 + "k": "3"}]}


def test_one_large_message_gives_all_its_rows(spark):
    items = ",".join(f'{{"sku":"s{i}","tags":[1,2]}}' for i in range(3000))
    df = nz.normalize_leaves(records(spark, [f'{{"id":9,"items":[{items}]}}']))
    assert df.filter("path = 'id'").count() == 6000 and df.filter("path = 'items_sku'").select("value").distinct().count() == 3000
