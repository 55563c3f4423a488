"""Near-identical lines across documents, kept once.

Lines are normalised (case, punctuation, white space), and equal ones are one
line from then on. The words of a line are dealt to five parts by their hash, and
each part has a SimHash of its own: a block of the line's fingerprint. A changed
word alters the block it leaves and the one it enters, never more, so lines with
one changed word still agree on three blocks. They meet in the bin of these three,
however many lines there are. Pairs are confirmed by edit distance. Of a connected
group, the first occurrence stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatstream.llm.links import apart, binned_groups
from flatstream.llm.shingles import hashed
from flatstream.llm.store import small_side, stored

#: Blocks of a fingerprint, and how many must agree.
BLOCKS, AGREED = 5, 3
BINS = list(combinations(range(BLOCKS), AGREED))
#: Agreeing blocks must stand for so many words; fewer are shared by chance.
LEAST_WORDS = 3
#: SimHashes of whole lines that differ in more bits are not compared letter by letter.
DISTANCE = 24
#: Linked lines differ in at most this share of the longer one's characters.
EDITS = 0.1
#: Bytes of lines that a task works on at once.
AT_ONCE = 1 << 20
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\v\f\r", b"abcdefghijklmnopqrstuvwxyz    ")


def normal_lines(text: str | None) -> list[tuple[int, bytes]]:
    """Number and normalised form of every line that has a word."""
    folded = (text or "").encode().translate(FOLDED, punctuation.encode())
    normal = ((at, b" ".join(line.split())) for at, line in enumerate(folded.split(b"\n")))
    return [(at, line) for at, line in normal if line]


def line_runs(texts: pa.Array) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Row, number and normalised form of the lines of whole texts, about a megabyte at a time."""
    rows, places, lines, size = [], [], [], 0
    for row, text in enumerate(texts):
        for at, line in normal_lines(text.as_py()):
            rows.append(row)
            places.append(at)
            lines.append(line)
            size += len(line)
        if size >= AT_ONCE:
            yield rows, places, lines
            rows, places, lines, size = [], [], [], 0
    if lines:
        yield rows, places, lines


def digests(lines: list[bytes]) -> pa.Array:
    return pa.array([hashlib.blake2b(line, digest_size=16).digest() for line in lines], pa.binary())


def bit_counts(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many hashes of each run have each bit. Four 16-bit counters are added at a time, in runs of fewer than 65,536."""
    lanes, step = np.uint64(0x0001000100010001), 65_535
    sizes = np.diff(np.append(first, len(hashes)))
    pieces = -(-sizes // step)
    of = np.repeat(np.arange(len(first)), pieces)
    cuts = first[of] + (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * step
    counts = np.stack([np.add.reduceat((hashes >> np.uint64(i)) & lanes, cuts).view(np.uint16).reshape(-1, 4) for i in range(16)], axis=2)
    return np.add.reduceat(counts.reshape(-1, 64), np.cumsum(pieces) - pieces, axis=0, dtype=np.int32)


def fingerprints(lines: list[bytes]) -> np.ndarray:
    """One row per normalised line: its SimHash, that of each block, and a number whose bits tell which of ``BINS`` hold enough words."""
    sizes = np.array([line.count(b" ") + 1 for line in lines])
    hashes = hashed(np.frombuffer(b" ".join(lines), np.uint8))
    part = np.repeat(np.arange(len(lines)) * BLOCKS, sizes) + (hashes >> np.uint64(32)).astype(np.int64) % BLOCKS
    words = np.bincount(part, minlength=len(lines) * BLOCKS)
    order = np.argsort(part.astype(np.min_scalar_type(len(words))), kind="stable")
    found = np.flatnonzero(words)
    ones = np.zeros((len(words), 64), np.int32)
    ones[found] = bit_counts(hashes[order], (np.cumsum(words) - words)[found])
    majority = lambda n, size: np.packbits(2 * n > size[:, None], axis=1).view(np.int64).ravel()
    blocks = majority(ones, words).reshape(-1, BLOCKS)
    words = words.reshape(-1, BLOCKS)
    usable = sum((words[:, list(kept)].sum(axis=1) >= LEAST_WORDS).astype(np.int64) << i for i, kept in enumerate(BINS))
    return np.column_stack([majority(ones.reshape(-1, BLOCKS, 64).sum(axis=1), sizes), blocks, usable])


PRINTS = ["print", *(f"block_{i}" for i in range(BLOCKS)), "usable"]


def line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, digest and fingerprint of every line."""
    for batch in batches:
        for rows, places, lines in line_runs(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()), digests(lines),
                 *map(pa.array, fingerprints(lines).T.copy())], names=["id", "at", "digest", *PRINTS])


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and normalised text of every line."""
    for batch in batches:
        for _, _, lines in line_runs(batch.column(0)):
            yield pa.RecordBatch.from_arrays([digests(lines), pa.array([x.decode() for x in lines], pa.string())], names=["digest", "line"])


def letters(line: str) -> np.ndarray:
    """How often a line has each letter; letters with equal low bits count as one."""
    return np.bincount(np.frombuffer(line.encode("utf-32-le"), np.uint32) & 1023, minlength=1024)


@F.arrow_udf(T.IntegerType())
def least_edits(a: pa.Array, b: pa.Array) -> pa.Array:
    """Edits that two lines need at least: one for each letter that either has more often than the other."""
    more = (letters(x) - letters(y) for x, y in zip(a.to_pylist(), b.to_pylist()))
    return pa.array([int(max(m.clip(0).sum(), -m.clip(max=0).sum())) for m in more], pa.int32())


def shared_bins(lines: DataFrame) -> DataFrame:
    """``id`` and ``bin`` of the lines that share a bin with another one."""
    bins = [F.when(F.col("usable").bitwiseAND(1 << i) != 0, F.xxhash64(F.lit(i), *(f"block_{k}" for k in kept))) for i, kept in enumerate(BINS)]
    dealt = lines.select(F.col("line_id").alias("id"), F.explode(F.array_compact(F.array(*bins))).alias("bin"))
    full = stored(dealt.groupBy("bin").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bin"), "full-bins")
    return stored(dealt.join(small_side(full), "bin").select("id", "bin"), "shared-bins")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines that repeat an earlier one: the id, and the sorted numbers of its lines (from 0) to drop."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    places = stored(rows.filter("id is not null").mapInArrow(line_batches, f"id {id_type}, at int, digest binary, " + ", ".join(f"{p} bigint" for p in PRINTS)), "lines")
    lines = places.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), *(F.first(p).alias(p) for p in PRINTS))
    lines = stored(lines.withColumn("line_id", F.xxhash64("digest")), "distinct-lines")

    shared = shared_bins(lines)
    wanted = small_side(stored(lines.join(small_side(stored(shared.select(F.col("id").alias("line_id")).distinct(), "near-lines")), "line_id", "left_semi")
                               .select("digest", "line_id", "print"), "wanted-lines"))
    texts = rows.select("text").mapInArrow(text_batches, "digest binary, line string").join(wanted, "digest").groupBy("line_id").agg(F.first("line").alias("line"))
    texts = stored(texts, "line-texts")

    def estimated(pairs: DataFrame) -> DataFrame:
        side = lambda x: wanted.select(F.col("line_id").alias(x), F.col("print").alias(f"print_{x}"))
        apart = F.bit_count(F.col("print_a").bitwiseXOR(F.col("print_b")))
        return pairs.join(side("a"), "a").join(side("b"), "b").filter(apart <= DISTANCE).select("a", "b", (-apart).alias("estimate"))

    def remaining(bins: DataFrame) -> DataFrame:
        printed = bins.join(wanted.select(F.col("line_id").alias("id"), "print"), "id")
        return apart(printed, lambda a, b: F.bit_count(a["print"].bitwiseXOR(b["print"])) <= DISTANCE)

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda x: texts.select(F.col("line_id").alias(x), F.col("line").alias(f"line_{x}"))
        most = F.floor(EDITS * F.greatest(F.length("line_a"), F.length("line_b"))).cast("int")
        both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("most", most)
        # Most copies have few edits, and a low limit makes the comparison of long lines much cheaper.
        near = F.expr("levenshtein(line_a, line_b, least(most, 8)) >= 0 or (most > 8 and levenshtein(line_a, line_b, most) >= 0)")
        # One condition, since Spark would move a separate comparison before the cheap count of letters.
        return both.filter(F.when(least_edits("line_a", "line_b") <= F.col("most"), near).otherwise(False)).select("a", "b")

    grouped = small_side(stored(binned_groups(shared, estimated, confirmed, remaining).toDF("line_id", "group"), "line-groups"))
    repeated = lines.join(grouped, "line_id", "left").filter("n > 1 or group is not null").select("digest", F.coalesce("group", "line_id").alias("group"))
    found = places.join(small_side(stored(repeated, "repeated-lines")), "digest").select("group", "id", "at")
    kept = small_side(stored(found.groupBy("group").agg(F.min(F.struct("id", "at")).alias("kept")), "kept-lines"))
    return found.join(kept, "group").filter(F.struct("id", "at") != F.col("kept")).groupBy("id").agg(
        F.array_sort(F.collect_set("at")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's text without the lines that repeat an earlier one.

    Lines without any word stay. Lines of fewer than three words are dropped as equal
    copies only, and of those with up to seven, some similar ones are missed. Of similar lines, the one in the
    document with the smallest id stays, there the first. Returns the id, the
    remaining ``text``, ``n_lines`` and ``dropped`` (numbers of the dropped lines,
    from 0), one row per input row. Null texts stay null and have no lines. Rows
    that repeat an id count as one document. Rows with a null id are left as they
    are. An empty table gives no rows; other columns are not read.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    dropped = small_side(stored(repeated_lines(docs, id_col, text_col).withColumnRenamed("id", "of_id"), "dropped-lines"))
    found = rows.join(dropped, rows["id"] == dropped["of_id"], "left").withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    lines = F.split("text", "\n")
    left = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("dropped", i)), "\n")
    return found.select(F.col("id").alias(id_col), F.when(F.size("dropped") > 0, left).otherwise(F.col("text")).alias("text"),
                        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), "dropped")
