"""Schema inference over messages (made up for the tests)."""

from flatstream.operators import schema
from helpers import records


def test_one_schema_covers_all_messages(spark):
    docs = [
        '{"b":1,"a":{"x":1.5,"y":"s"},"arr":[1,2],"e":[],"big":100000000000000788095}',
        '{"b":2.5,"a":{"x":2,"z":true},"arr":[3],"e":[],"n":null,"o":{},"mix":1,"my key":"k"}',
        '{"mix":"t","big":5,"arr":[{"k":1}]}',
    ]
    got = schema.infer(records(spark, docs))
    assert got == {"t": (
        "struct<a:struct<x:double,y:string,z:boolean>,arr:array<string>,b:double,big:decimal(21,0),"
        "e:array<string>,mix:string,`my key`:string,n:string>")}


def test_agrees_with_sparks_json_reader_where_the_rules_coincide(spark):
    docs = [
        '{"id":1,"name":"a","tags":["x","y"],"o":{"k":true,"v":1.5}}',
        '{"id":2,"o":{"v":2},"items":[{"sku":"s","q":1},{"sku":"t","price":9.5}]}',
        '{"name":null,"tags":[],"extra":{"deep":{"x":"y"}}}',
    ]
    ours = schema.infer(records(spark, docs))["t"]
    theirs = spark.read.json(spark.sparkContext.parallelize(docs)).schema.simpleString()
    assert ours == theirs
