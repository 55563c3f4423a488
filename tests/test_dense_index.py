from flatstream.plans.common import dense_index
from pyspark.sql import functions as F
from pyspark.sql import types as T


def test_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf(T.LongType())
    def counted(x):
        computed.add(1)
        return -x

    found = dense_index(spark.range(100).select(counted("id").alias("x")), ["x"]).collect()
    assert sorted((r.idx, r.x) for r in found) == [(i, i - 99) for i in range(100)]
    assert computed.value == 100
