"""Small inputs built inside tests."""

import datetime as dt

from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("record_ts", T.TimestampType()),
    ]
)

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def records(spark, values, topic="t", partition=0):
    rows = [(topic, partition, i, v, T0 + dt.timedelta(minutes=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)
