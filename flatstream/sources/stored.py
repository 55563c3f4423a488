"""Small bookkeeping tables kept beside checkpoints and sinks.

They are read and written with Spark itself, so the same code works on a
local folder, HDFS or an object store: a table exists when Spark can read
it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_if_present(spark: SparkSession, path: str, fmt: str = "parquet",
                    schema: str | StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing readable is there.

    Loading fails for a missing folder, and resolving the schema fails for a
    folder holding no data files.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        _ = df.schema
        return df
    except AnalysisException:
        return None


def saved_once(spark: SparkSession, path: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``; computed and written there the first time only."""
    found = read_if_present(spark, path)
    if found is None:
        compute().write.mode("overwrite").parquet(path)
        found = spark.read.parquet(path)
    return found


def has_rows(spark: SparkSession, path: str, fmt: str = "parquet",
             schema: str | StructType | None = None) -> bool:
    df = read_if_present(spark, path, fmt, schema)
    return df is not None and not df.isEmpty()
