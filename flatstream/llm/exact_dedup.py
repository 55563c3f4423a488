"""Exact deduplication that no group of copies can slow down.

Texts are combined in three stages, each of which compares whole texts:

1. every task combines the copies among the rows it holds, so that a text
   leaves the task once, together with the ids of its copies;
2. these local winners meet by digest. The few digests that hold more than
   their share of all rows are salted, so that their winners meet in many tasks;
3. the winners of the salts of such a digest are combined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstream.llm.store import stored, without

#: A digest with more than one in so many rows is salted; there are fewer such digests than this.
SHARE = 1000
SALTS = 64


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one blank; null as empty."""
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), runs, " ")


def hot_digests(rows: DataFrame) -> list[int]:
    """Digests that hold more than one in ``SHARE`` rows."""
    counts = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    total = rows.count()
    return [r.digest for r in counts.filter(F.col("n") * SHARE > total).collect()]


def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different text of each batch, with the ids of its copies."""
    for batch in batches:
        texts = batch.column(2).dictionary_encode()
        codes = texts.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        starts = np.searchsorted(codes[order], np.arange(len(texts.dictionary) + 1))
        ids = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), batch.column(0).take(pa.array(order)))
        digests = batch.column(1).take(pa.array(order[starts[:-1]]))
        yield pa.RecordBatch.from_arrays([digests, texts.dictionary, ids], names=["digest", "text", "ids"])


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the row that stays of all rows with an equal text.

    Texts are equal if they are identical once runs of ASCII white space are
    single blanks; null counts as empty. Of equal texts the smallest id stays.
    Returns the id, ``keep_id``, ``group_size`` (rows with that text), ``kept``
    and ``text_sha256`` (of the normalised text in UTF-8), one row per input
    row. Rows that repeat an id and a text share their answer. Null ids come
    last: they stay only where no row of the group has an id, and then all do.
    An empty table gives no rows; other columns are not read.
    """
    rows = docs.select(docs[id_col].alias("id"), normalised(docs[text_col]).alias("text"))
    rows = rows.select("id", F.xxhash64("text").alias("digest"), "text")
    schema = f"digest bigint, text string, ids array<{rows.schema['id'].dataType.simpleString()}>"
    hot = hot_digests(rows.select("digest"))
    is_hot = F.col("digest").isin(hot) if hot else F.lit(False)
    least, number = F.min(F.array_min("ids")), F.sum(F.size("ids").cast("bigint"))

    same_text = Window.partitionBy("digest", "text")
    merged = (rows.filter(~is_hot).mapInArrow(combine_batches, schema)
              .select("text", "ids", least.over(same_text).alias("keep_id"), number.over(same_text).alias("group_size")))
    if hot:
        local = stored(rows.filter(is_hot).mapInArrow(combine_batches, schema), "hot-texts")
        salted = (local.groupBy("digest", F.pmod(F.xxhash64("ids"), F.lit(SALTS)).alias("salt"), "text")
                  .agg(least.alias("keep_id"), number.alias("group_size")))
        winners = salted.groupBy("digest", "text").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        merged = merged.unionByName(local.join(winners, ["digest", "text"]).select("text", "ids", "keep_id", "group_size"))
    each = merged.select(F.explode("ids").alias(id_col), "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256"))
    return each.select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts; all columns stay as they are."""
    return without(docs, copies(docs, id_col, text_col).filter("not kept").select(id_col), id_col)
