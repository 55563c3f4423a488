"""Documents to training tokens: filter, deduplicate, mix, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return documents with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatstream.llm import exact_dedup, jobs, mixing, near_dedup, piece_bpe, quality_rules
from flatstream.llm.store import stored


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; labels set the cutoffs."""
    return quality_rules.drop_poor(docs, jobs.table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn to the target shares of sources, languages and topics."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the decoded text."""
    return piece_bpe.encode_documents(docs, jobs.piece_model())


STAGES = [
    ("quality rules", drop_poor),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` to token ids."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
