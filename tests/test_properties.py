"""Properties of normalization on generated documents, checked against the brute-force version."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import json_oracle as jo
from flatstream.operators import normalize as nz
from helpers import records

KEYS = st.sampled_from(["a", "b", "c", "d.e", "n"])
SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-10**20, 10**20),
                    st.floats(min_value=-1e15, max_value=1e15, allow_nan=False, allow_infinity=False),
                    st.text(max_size=4))
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(KEYS, inner, max_size=3)),
    max_leaves=12,
)
DOCS = st.dictionaries(KEYS, VALUES, min_size=1, max_size=4)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DOCS, min_size=1, max_size=25))
def test_matches_message_at_a_time_rules(spark, docs):
    values = [json.dumps(d) for d in docs]
    df = records(spark, values)
    leaves, positions, _ = jo.normalize_records([("t", 0, i, v) for i, v in enumerate(values)])
    got = nz.normalize_leaves(df)
    assert sorted(tuple(r) for r in got.collect()) == sorted(leaves)
    again = nz.normalize_leaves(df.repartition(7))
    assert sorted(tuple(r) for r in again.collect()) == sorted(leaves)
    pos = nz.normalize_positions(df)
    assert sorted((*r[:5], tuple(r[5])) for r in pos.collect()) == sorted(positions)


def test_float_text_matches_python_repr(spark):
    from pyspark.sql import functions as F

    from flatstream.functions import json_walk as jw

    values = [30.0, 2.5, 0.1, 1e-05, 0.0001, 0.001, 1e7, 12345678.9, 1.5e16, 1e16, 1e21, -2.5e-07,
              1.7425022794018736e-32, 123456789012345.6, 9007199254740993.0, 0.30000000000000004, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r.t for r in df.select(F.expr(jw.float_text("CAST(d AS STRING)")).alias("t")).collect()]
    assert got == [repr(v) for v in values]
