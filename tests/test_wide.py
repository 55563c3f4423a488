"""Schema-driven operators on wide tables (inputs made up for the tests)."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatstream.operators import wide


def test_flatten_names_leaves_by_path_and_makes_parallel_arrays(spark):
    df = spark.read.json(spark.sparkContext.parallelize(
        ['{"o":{"id":1,"c":{"n":"x"},"items":[{"sku":"a","q":1},{"sku":"b"}],"tags":["t"]}}']))
    flat = wide.flatten(df)
    assert sorted(flat.columns) == ["o_c_n", "o_id", "o_items_q", "o_items_sku", "o_tags"]
    row = flat.first().asDict()
    assert row["o_items_sku"] == ["a", "b"] and row["o_items_q"] == [1, None] and row["o_c_n"] == "x"
    kept = wide.flatten(df, keep_arrays=True)
    assert "o_items" in kept.columns


def test_flatten_refuses_names_that_collide(spark):
    schema = T.StructType([T.StructField("a", T.StructType([T.StructField("b", T.LongType())])),
                           T.StructField("a_b", T.LongType())])
    with pytest.raises(ValueError, match="a.b"):
        wide.flatten(spark.createDataFrame([((1,), 2)], schema))


def test_zip_explode_longest_and_shortest(spark):
    df = spark.createDataFrame([(1, [1, 2, 3], ["x"]), (2, [], None), (3, [4], ["y", "z"])],
                               "id int, a array<int>, b array<string>")
    longest = sorted((tuple(r) for r in wide.zip_explode(df, ["a", "b"]).collect()), key=repr)
    assert longest == [(1, 1, "x", 0), (1, 2, None, 1), (1, 3, None, 2), (2, None, None, 0),
                       (3, 4, "y", 0), (3, None, "z", 1)]
    shortest = sorted((tuple(r) for r in wide.zip_explode(df, ["a", "b"], align="shortest").collect()), key=repr)
    assert shortest == [(1, 1, "x", 0), (3, 4, "y", 0)]
    dropped = wide.zip_explode(df, ["a", "b"], keep_empty=False)
    assert dropped.filter("id = 2").count() == 0


def test_explode_each_then_full_align_equals_zip_without_empty(spark):
    df = spark.createDataFrame([(1, [1, 2, 3], ["x"]), (2, [], []), (3, [4], ["y", "z"])],
                               "id int, a array<int>, b array<string>")
    parts = wide.explode_each(df, ["id"])
    lined = wide.align_by_position(parts["a"], parts["b"], ["id"], how="full")
    got = sorted((tuple(r) for r in lined.select("id", "a", "b", "position").collect()), key=repr)
    want = sorted((tuple(r) for r in wide.zip_explode(df, ["a", "b"], pos="position", keep_empty=False)
                  .select("id", "a", "b", "position").collect()), key=repr)
    assert got == want


def test_row_index_is_dense_per_key(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "k int, v string")
    got = sorted((tuple(r) for r in wide.row_index(df, ["k"], ["v"]).collect()), key=repr)
    assert got == [(1, "a", 0), (1, "b", 1), (2, "c", 0)]


def test_relax_nullability_keeps_values_and_element_nullability(spark):
    schema = T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("s", T.StructType([T.StructField("x", T.IntegerType(), False)]), False),
        T.StructField("arr", T.ArrayType(T.StructType([T.StructField("y", T.IntegerType(), False)]), False), False),
    ])
    df = spark.createDataFrame([(1, (2,), [(3,)])], schema)
    out = wide.relax_nullability(df)
    assert out.collect() == df.collect()
    f = out.schema
    assert all(x.nullable for x in f.fields)
    assert f["s"].dataType["x"].nullable
    assert f["arr"].dataType.elementType["y"].nullable and not f["arr"].dataType.containsNull


def test_coerce_types_applies_each_rule_once(spark):
    df = spark.createDataFrame([(7, 3, "2026-05-01 23:30:00")], "i int, sh short, ts string").withColumn(
        "ts", F.to_timestamp("ts"))
    out = wide.coerce_types(df, rename={"ts": "d"})
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "int", "date"]
    assert tuple(out.first()) == ("7", 3, __import__("datetime").date(2026, 5, 1))
