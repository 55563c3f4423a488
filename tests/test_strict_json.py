"""Which texts are one JSON value, and how deep or repeated ones are handled (made-up messages)."""

import json

from flatstream.operators import messages as msg
from flatstream.operators import normalize
from helpers import records
from pyspark.sql import functions as F


def test_only_whole_values_parse(spark):
    bad = ['{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1}][', '{"a":1}}', '{"a":1},{"b":2}', "", "[" * 10_000]
    good = ['{"a":1}', ' {"a":[1,2]} ', '{"a":1,"a":2}', "[1,2]", "3", '"x]"', '{"a":"-0.0"}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(bad + good)], "i int, t string")
    got = {r.i for r in df.filter(msg.json_document(F.col("t")).isNotNull()).collect()}
    assert got == set(range(len(bad), len(bad) + len(good)))


def test_deep_and_broken_messages(spark):
    deep = {"leaf": -0.0}
    for _ in range(40):
        deep = {"k": deep}
    values = [json.dumps(deep), "[" * 10_000, '{"a":1,"a":2}', '{"s":"x -0.0 y","n":-0.00}']
    got = {(r.kafka_offset, r.path): r.value for r in normalize.normalize_leaves(records(spark, values)).collect()}
    assert got == {(0, "k_" * 40 + "leaf"): "-0.0", (2, "a"): "2", (3, "s"): "x -0.0 y", (3, "n"): "-0.00"}
