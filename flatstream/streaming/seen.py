"""Records that earlier batches of a stream have handled, as runs of offsets.

A log can deliver a record twice, the second time days later, so what was
handled is remembered for good. It is kept as unbroken runs: one row holds the
first and last offset of a run, however many records lie between. The table
grows with the gaps of the log, not with its records.

Each batch writes the whole set of runs after it to one of two slots, never to
the slot that holds the set it started from. A batch that is run again after a
failure therefore starts from the same set as its first attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstream.operators.messages import COORDS
from flatstream.sources import stored

#: Offsets per block: records and runs are matched block by block.
BLOCK = 1_000_000
PARTITION = ["topic", "kafka_partition"]
SCHEMA = "topic string, kafka_partition int, first bigint, last bigint, batch_id bigint"


def block(offset: Column) -> Column:
    return F.floor(offset / F.lit(BLOCK))


def runs_of(records: DataFrame) -> DataFrame:
    """The unbroken runs of offsets among ``records`` (each once), cut at block borders."""
    by_offset = Window.partitionBy(*PARTITION, block(F.col("kafka_offset"))).orderBy("kafka_offset")
    run = F.col("kafka_offset") - F.row_number().over(by_offset)
    return (records.select(*PARTITION, "kafka_offset", block(F.col("kafka_offset")).alias("block"), run.alias("run"))
            .groupBy(*PARTITION, "block", "run")
            .agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last")).drop("block", "run"))


def joined_runs(runs: DataFrame) -> DataFrame:
    """Runs that touch or overlap, joined to one."""
    by_first = Window.partitionBy(*PARTITION).orderBy("first", "last")
    reached = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select(*PARTITION, "first", "last", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int").alias("new"))
    return (starts.withColumn("run", F.sum("new").over(by_first)).groupBy(*PARTITION, "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


class SeenRecords:
    """The handled records of one query."""

    def __init__(self, path: str) -> None:
        self.path = path

    def slots(self, spark: SparkSession) -> dict[int, int]:
        """The slots that hold a set of runs, by the batch that wrote it."""
        found = {}
        for slot in (0, 1):
            runs = stored.read_if_present(spark, f"{self.path}/slot{slot}", schema=SCHEMA)
            row = runs.select("batch_id").first() if runs is not None else None
            if row:
                found[row.batch_id] = slot
        return found

    def runs(self, spark: SparkSession, before: int | None = None) -> tuple[DataFrame, int | None]:
        """The newest set of runs, or the newest written before a batch, and its slot."""
        slots = {b: s for b, s in self.slots(spark).items() if before is None or b < before}
        if not slots:
            return spark.createDataFrame([], SCHEMA).drop("batch_id"), None
        slot = slots[max(slots)]
        return spark.read.schema(SCHEMA).parquet(f"{self.path}/slot{slot}").drop("batch_id"), slot

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch without copies of its own records and of those of earlier batches."""
        once = batch.dropDuplicates(COORDS)
        runs, slot = self.runs(batch.sparkSession, before=batch_id)
        if slot is None:
            return once
        # One row per partition: only the blocks that the batch can touch are matched.
        spans = batch.groupBy(*PARTITION).agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high"))
        near = runs.join(spans, PARTITION).filter("first <= high and last >= low")
        near = near.select(*PARTITION, "first", "last", F.explode(F.sequence(
            block(F.greatest("first", "low")), block(F.least("last", "high")))).alias("block"))
        seen = [once[c] == near[c] for c in PARTITION]
        seen += [block(once["kafka_offset"]) == near["block"], once["kafka_offset"].between(near["first"], near["last"])]
        return once.join(near, seen, "left_anti")

    def note(self, batch: DataFrame, batch_id: int) -> None:
        """Adds the records of a batch to the set that it started from."""
        runs, slot = self.runs(batch.sparkSession, before=batch_id)
        after = joined_runs(runs.unionByName(runs_of(batch)))
        (after.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{self.path}/slot{1 if slot == 0 else 0}"))

    def begin(self, runs: DataFrame) -> None:
        """Counts these runs as handled before the first batch; later calls change nothing."""
        if not self.slots(runs.sparkSession):
            runs.withColumn("batch_id", F.lit(-1).cast("bigint")).write.mode("overwrite").parquet(f"{self.path}/slot0")

    def count(self, spark: SparkSession) -> DataFrame:
        """One row with the number of records handled so far, copies once."""
        runs, _ = self.runs(spark)
        return runs.agg(F.coalesce(F.sum(F.col("last") - F.col("first") + 1), F.lit(0)).alias("records"))
