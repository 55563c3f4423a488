"""Near-duplicate documents by compressed MinHash registers.

1. Each text becomes its set of word shingles; equal sets form a class that
   one document stands for. A sketch holds one register per bucket of the set's
   hashes: the leading zeros of the smallest hash and the bits after them.
2. Bands of registers deal the sketches to bins. Documents in a bin are
   candidates; with the default bands, two sets of similarity 0.8 miss all
   common bins about once in 200,000 pairs.
3. Bins are searched in rounds (see ``links.binned_groups``), not pair by pair,
   and no candidate is left out.
4. A comparison first estimates the similarity from the sketches, corrected for
   registers that agree by chance, and then counts the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatstream.llm.links import apart, binned_groups, shared_bins
from flatstream.llm.shingles import mixed, shingle_set
from flatstream.llm.store import small_side, stored, without

BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
#: Bits kept after the leading zeros.
MANTISSA = 10
#: A pair is dropped by its estimate only if it is this many standard errors below the threshold.
ERRORS = 4.5
VALUE_BITS = 52


def registers(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set. A bucket that stays empty is dealt new hashes until it has one."""
    best = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    at, step = 0, max(1, 2 * REGISTERS // max(1, len(shingles)))
    while at < 1 << (64 - VALUE_BITS) and len(shingles) and (best == np.iinfo(np.uint64).max).any():
        deals = np.arange(at, min(at + step, 1 << (64 - VALUE_BITS)), dtype=np.uint64)
        hashes = mixed(shingles[None, :] + (deals * np.uint64(0x9E3779B97F4A7C15))[:, None])
        bucket = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
        ranked = (deals << np.uint64(VALUE_BITS))[:, None] | (mixed(hashes) >> np.uint64(64 - VALUE_BITS))
        np.minimum.at(best, bucket.ravel().astype(np.int64), ranked.ravel())
        at += step
    value = best & np.uint64((1 << VALUE_BITS) - 1)
    _, exponent = np.frexp(value.astype(np.float64))
    after = (value << np.uint64(MANTISSA + 1)) >> np.maximum(exponent, 1).astype(np.uint64)
    return ((VALUE_BITS - exponent) << MANTISSA | (after.astype(np.int64) & ((1 << MANTISSA) - 1))).astype(np.uint16)


def sketch_batches(n: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mixed(np.arange(1, ROWS + 1, dtype=np.uint64))
        numbers = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            sizes, keys, kept = [], [], np.zeros((batch.num_rows, REGISTERS), np.uint16)
            for i, text in enumerate(batch.column(1)):
                found = shingle_set(text.as_py(), n)
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                kept[i] = registers(found)
            bins = mixed((kept.reshape(-1, BANDS, ROWS) * weights).sum(axis=2, dtype=np.uint64) + numbers)
            offsets = pa.array(np.arange(0, bins.size + 1, BANDS), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array([row.tobytes() for row in kept], pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(bins.ravel().view(np.int64)))],
                names=["id", "n_shingles", "set_key", "registers", "bins"])
    return work


def set_batches(n: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [pa.array(shingle_set(text.as_py(), n).view(np.int64)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])
    return work


def estimate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the similarity that two sketches show, less the agreement expected by chance."""
    for batch in batches:
        column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        sketch = lambda name: np.frombuffer(b"".join(column[name].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        agree = (sketch("registers_a") == sketch("registers_b")).mean(axis=1) if batch.num_rows else np.zeros(0)
        a, b = (column[f"n_{x}"].to_numpy().astype(float) for x in "ab")
        chance = 0.72 * 2.0**-MANTISSA * a * b / (a + b) ** 2
        yield pa.RecordBatch.from_arrays([column["a"], column["b"], pa.array((agree - chance) / (1 - chance))], names=["a", "b", "estimate"])


class Comparison:
    """Estimates and confirms candidate pairs of one corpus."""

    def __init__(self, sketches: DataFrame, sets: DataFrame, percent: int) -> None:
        self.sketches, self.sets, self.percent = sketches, sets, percent
        share = percent / 100
        self.least = share - ERRORS * (share * (1 - share) / REGISTERS) ** 0.5

    def estimated(self, pairs: DataFrame) -> DataFrame:
        """``a``, ``b`` and ``estimate`` of the pairs that may be similar enough."""
        side = lambda x: self.sketches.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("registers").alias(f"registers_{x}"))
        joined = pairs.join(side("a"), "a").join(side("b"), "b")
        sizes = 100 * F.least("n_a", "n_b") >= self.percent * F.greatest("n_a", "n_b")
        id_type = self.sketches.schema["id"].dataType.simpleString()
        found = joined.filter(sizes).mapInArrow(estimate_batches, f"a {id_type}, b {id_type}, estimate double")
        return found.filter(F.col("estimate") >= self.least)

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar enough."""
        side = lambda x: self.sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}"))
        common = F.size(F.array_intersect("set_a", "set_b")).cast("bigint")
        union = F.size("set_a") + F.size("set_b") - common
        return pairs.join(side("a"), "a").join(side("b"), "b").filter(100 * common >= self.percent * union).select("a", "b")

    def remaining(self, bins: DataFrame) -> DataFrame:
        """Pairs of different groups that can still be similar enough.

        Shingles are put in one order for all, the rarest first. Where two sets
        meet first, the rest of either must be long enough for the overlap that
        the threshold asks for. Edited copies start with shingles of their own, so
        those that differ too much from a large group meet it too late.
        """
        groups = stored(bins.select("id", "group").distinct(), "ungrouped")
        rows = self.sets.join(groups, "id").select("id", "group", F.size("shingles").alias("n"), F.explode("shingles").alias("bin"))
        counts = rows.groupBy("bin").agg(F.count(F.lit(1)).alias("number"))
        before = F.row_number().over(Window.partitionBy("id").orderBy("number", "bin")) - 1
        starts = rows.join(counts, "bin").withColumn("before", before).filter(100 * (F.col("n") - F.col("before")) >= self.percent * F.col("n"))
        left = lambda x: x["n"] - x["before"]
        enough = lambda a, b: (100 + self.percent) * F.least(left(a), left(b)) >= self.percent * (a["n"] + b["n"])
        return apart(stored(starts.filter("number > 1").drop("number"), "first-shingles"), enough)


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every document.

    Two documents are linked if their sets of shingles share at least
    ``percent`` of their union; a text with fewer words than a shingle is one
    shingle. Returns the id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (the document with that id), one row per
    input row. Null or empty texts are linked with nothing. Rows that repeat an
    id share its group; rows with a null id only belong to the group of texts
    with an equal set. An empty table gives no rows; other columns are not read.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    sketches = stored(rows.mapInArrow(sketch_batches(shingle_words), f"id {id_type}, n_shingles bigint, set_key binary, registers binary, bins array<bigint>"), "sketches")

    # Equal sets: one document stands for all.
    classes = sketches.filter("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    classes = small_side(stored(classes.filter("n > 1").drop("n"), "equal-sets"))
    members = stored(sketches.select("id", "n_shingles", "set_key").join(classes, "set_key", "left")
                     .select("id", "n_shingles", F.coalesce("first_id", "id").alias("first_id")), "set-members")
    single = without(sketches.filter("n_shingles > 0 and id is not null"), members.filter("id <> first_id").select("id"), "id")

    shared = shared_bins(single.select("id", F.explode("bins").alias("bin")))
    wanted = small_side(stored(shared.select(F.col("id").alias("wanted")).distinct(), "candidates"))
    sets = stored(rows.join(wanted, F.col("id") == F.col("wanted"), "left_semi").mapInArrow(set_batches(shingle_words), f"id {id_type}, shingles array<bigint>"), "shingle-sets")
    compare = Comparison(single.join(wanted, F.col("id") == F.col("wanted"), "left_semi"), sets, percent)

    grouped = small_side(stored(binned_groups(shared, compare.estimated, compare.confirmed, compare.remaining), "near-groups"))
    return members.join(grouped.toDF("first_id", "group"), "first_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("group", "first_id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("group", "first_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; all columns stay as they are."""
    return without(docs, near_groups(docs, id_col, text_col, **options).filter("not kept").select(id_col), id_col)
