"""Fixed phrases of each language, found by dynamic itemset counting.

Every frequent word gets a number. A longer phrase is a pair of numbers: the phrase without
its last word, and without its first. Once it is frequent it gets a number too, so two numbers
name a phrase of any length exactly.

Texts, as numbers, are dealt to a few shards, which are scanned in turn, over and over. As soon
as both parts of a longer phrase have been found often enough, the phrase is active: it is
counted from the next shard on, until every shard has been seen once. Phrases of all
lengths are thus counted in the same scans, and few phrases that are rare are ever counted.

Counts travel as sorted arrays, a range of keys each, and ranges are added up side by side.
Tasks hold the numbers of the frequent phrases of two and three words, 20 bytes for each.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatstream.llm.store import stored
from flatstream.plans.common import dense_index, run_dir

#: Occurrences that make a phrase a candidate.
FREQUENT = 30
LONGEST = 4
#: Phrases reported per language.
TOP = 2000
SHARDS = 2
#: Marks that tell most rare phrases without a search. Phrases that share one only cost a search.
CELLS = 1 << 24
#: Words that a task counts at once.
AT_ONCE = 1_000_000

GAP = b"\xff"  # stands for a sentence mark; no UTF-8 text holds this byte
LETTERS = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + GAP * 10))
# Keys are pairs times an odd number, which spreads them evenly and can be undone.
SPREAD = 0x9E3779B97F4A7C15
UNDO = np.uint64(pow(SPREAD, -1, 1 << 64))
HALF = np.uint64(32)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words, with a gap at every sentence mark and at the end."""
    words = text.translate(LETTERS).replace(GAP, b" \xff ").split()
    words.append(GAP)
    return words


def word_batches(at_once: int):
    """Counts of the words of each language; the empty word stands for all of them."""
    def found(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            words.pop(GAP)
            words[b""] = words.total()
            yield pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(words), np.int8))), pa.array(words.keys(), pa.binary()),
                                              pa.array(words.values(), pa.int64())], names=["lang", "word", "n"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[lang].update(words_of(text.as_py()))
            if sum(map(len, counts.values())) >= at_once // 4:
                yield from found(counts)
                counts.clear()
        yield from found(counts)
    return work


def number_batches(numbers, at_once: int):
    """Texts as the numbers of their words, many texts to a row; gaps and rare words are 0."""
    def coded(held: dict[str, list[bytes]]) -> bytes:
        codes = [np.zeros(1, np.int32)]
        for lang, words in held.items():
            first, known = numbers.value[lang]
            at = pc.index_in(pa.array(words, pa.binary()), value_set=known)
            codes.append(pc.fill_null(pc.add(at, pa.scalar(first, pa.int32())), 0).to_numpy(zero_copy_only=False))
        codes = np.concatenate(codes)
        return codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))].tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, shard = defaultdict(list), 0, TaskContext.get().partitionId()
        row = lambda: pa.RecordBatch.from_arrays([pa.array([shard % SHARDS], pa.int32()), pa.array([coded(held)], pa.binary())], names=["shard", "codes"])
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if lang in numbers.value:
                    words = words_of(text.as_py())
                    held[lang] += words
                    size += len(words)
                if size >= at_once:
                    yield row()
                    held.clear()
                    size, shard = 0, shard + 1
        yield row()
    return work


class Known:
    """The phrases with a number: ``since`` and ``size`` by number, and the numbers of longer ones by key.

    A phrase counts as a part of longer ones from step ``since`` on.
    """

    def __init__(self, words: int, cells: int) -> None:
        self.since, self.size = np.zeros(words + 1, np.uint8), np.ones(words + 1, np.uint8)
        self.keys, self.numbers = np.array([], np.uint64), np.array([], np.int32)
        self.marks, self.shift = np.zeros(cells, bool), np.uint64(65 - cells.bit_length())

    def add(self, keys: np.ndarray, step: int) -> None:
        left, _ = parts_of(keys)
        numbers = np.arange(len(self.since), len(self.since) + len(keys), dtype=np.int32)
        self.size = np.append(self.size, self.size[left] + np.uint8(1))
        self.since = np.append(self.since, np.full(len(keys), step, np.uint8))
        self.marks[keys >> self.shift] = True
        keys = np.append(self.keys, keys)
        order = np.argsort(keys)
        self.keys, self.numbers = keys[order], np.append(self.numbers, numbers)[order]

    def numbers_of(self, keys: np.ndarray) -> np.ndarray:
        """The number of each phrase, 0 if it has none."""
        out = np.zeros(len(keys), np.int32)
        at = np.flatnonzero(self.marks[keys >> self.shift])
        spot = np.searchsorted(self.keys, keys[at])
        spot[spot == len(self.keys)] = 0
        same = self.keys[spot] == keys[at] if len(self.keys) else np.zeros(0, bool)
        out[at[same]] = self.numbers[spot[same]]
        return out

    def newest(self, keys: np.ndarray) -> np.ndarray:
        """The step from which both parts of each phrase have been known."""
        left, right = parts_of(keys)
        return np.maximum(self.since[left], self.since[right])


def parts_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = keys * UNDO
    return pairs >> HALF, pairs & np.uint64(0xFFFFFFFF)


def packed(keys: np.ndarray, n: np.ndarray, bits: int) -> pa.RecordBatch:
    """Sorted keys and their counts, one row for each range of keys with the same first bits."""
    edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    rows = [(i, k.tobytes(), m.tobytes()) for i, (k, m) in enumerate(zip(np.split(keys, edges), np.split(n, edges))) if len(k)]
    part, keys, n = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(keys, pa.binary()), pa.array(n, pa.binary())], names=["part", "keys", "n"])


def scan_batches(known, step: int, bits: int):
    """Counts of the active phrases."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes in batch.column(0):
                numbers, active = np.frombuffer(codes.as_py(), np.int32), []
                for size in range(2, LONGEST + 1):
                    at = np.flatnonzero((numbers[:-1] != 0) & (numbers[1:] != 0))
                    keys = (numbers[at].astype(np.uint64) << HALF | numbers[at + 1].astype(np.uint64)) * np.uint64(SPREAD)
                    newest = np.maximum(known.value.since[numbers[at]], known.value.since[numbers[at + 1]])
                    active.append(keys[newest + SHARDS > step])
                    if size < LONGEST:
                        numbers = np.zeros(len(numbers), np.int32)
                        numbers[at] = known.value.numbers_of(keys)
                keys, n = np.unique(np.concatenate(active), return_counts=True)
                yield packed(keys, n.astype(np.int64), bits)
    return work


def added(known, step: int):
    """The counts of one range of keys added up; ``new`` has the phrases that have become frequent and can be part of longer ones.

    Phrases that stayed rare are forgotten once all shards have been seen.
    """
    def work(table: pa.Table) -> pa.Table:
        keys, n = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("keys", np.uint64), ("n", np.int64)))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, n = keys[first], np.add.reduceat(n[order], first)
        frequent = n >= FREQUENT
        kept = frequent | (known.value.newest(keys) + SHARDS > step + 1)
        new = keys[frequent]
        new = new[(known.value.size[parts_of(new)[0]] < LONGEST - 1) & (known.value.numbers_of(new) == 0)]
        return pa.table({"part": pa.array([table["part"][0].as_py()], pa.int32()), "keys": pa.array([keys[kept].tobytes()], pa.binary()),
                         "n": pa.array([n[kept].tobytes()], pa.binary()), "new": pa.array([new.tobytes()], pa.binary())})
    return work


def phrase_batches(known):
    """Frequent phrases, one a row: their number (0 for the longest), their parts, count and size."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n in zip(batch.column(0), batch.column(1)):
                keys, n = np.frombuffer(keys.as_py(), np.uint64), np.frombuffer(n.as_py(), np.int64)
                keys, n = keys[n >= FREQUENT], n[n >= FREQUENT]
                left, right = parts_of(keys)
                columns = [known.value.numbers_of(keys), left, right, n, known.value.size[left] + 1]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["id", "left", "right", "n", "size"])
    return work


def longer_phrases(texts: DataFrame, words: DataFrame, total: int, cells: int, at_once: int) -> DataFrame:
    """Frequent phrases of two words or more, by cyclic scans of the shards. ``words`` are the frequent ones with their numbers."""
    spark = texts.sparkSession
    share = spark.sparkContext.broadcast
    table = words.select("lang", "word", "id").toArrow().sort_by("id")
    spans = table.group_by("lang").aggregate([("id", "min"), ("id", "count")]).to_pylist()
    numbers = {s["lang"]: (s["id_min"], table["word"].slice(s["id_min"] - 1, s["id_count"]).combine_chunks()) for s in spans}
    folder = f"{run_dir(spark, 'phrase-words')}/shards"
    texts.mapInArrow(number_batches(share(numbers), at_once), "shard int, codes binary").write.partitionBy("shard").parquet(folder)
    coded = spark.read.schema("codes binary, shard int").parquet(folder)

    bits = (total // 1_000_000).bit_length()
    known, counts, step, last = Known(len(table), cells), None, 0, 0
    while step < last + SHARDS:
        shared = share(known)
        rows = coded.filter(F.col("shard") == step % SHARDS).select("codes").mapInArrow(scan_batches(shared, step, bits), "part int, keys binary, n binary")
        if counts is not None:
            rows = rows.unionByName(counts.drop("new"))
        counts = stored(rows.groupBy("part").applyInArrow(added(shared, step), "part int, keys binary, n binary, new binary"), "phrase-counts")
        new = np.frombuffer(b"".join(counts.select("new").toArrow()["new"].to_pylist()), np.uint64)
        step += 1
        if len(new):
            known.add(new, step)
            last = step
    return counts.select("keys", "n").mapInArrow(phrase_batches(share(known)), "id bigint, left bigint, right bigint, n bigint, size bigint")


def phrase_counts(texts: DataFrame, cells: int = CELLS, at_once: int = AT_ONCE) -> DataFrame:
    """Exact counts of all phrases of one to ``LONGEST`` words found ``FREQUENT`` times, and of all words as phrase ''."""
    words = texts.mapInArrow(word_batches(at_once), "lang string, word binary, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = stored(words.filter((F.col("n") >= FREQUENT) | (F.col("word") == F.lit(b""))), "words")
    totals = words.filter(F.col("word") == F.lit(b""))
    numbered = dense_index(words.filter(F.col("word") != F.lit(b"")), ["lang", "word"], "id").withColumn("id", F.col("id") + 1)
    longer = stored(longer_phrases(texts, numbered, totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0], cells, at_once), "longer-phrases")

    word = F.col("word").cast("string")
    level = numbered.select("id", "lang", word.alias("phrase"), word.alias("end"), "n", F.lit(1).alias("size"))
    counts = totals.select("lang", word.alias("phrase"), "n", F.lit(0).alias("size")).unionByName(level.drop("id", "end"))
    for size in range(2, LONGEST + 1):
        first = level.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"))
        rest = level.select(F.col("id").alias("right"), "end")
        level = longer.filter(F.col("size") == size).join(first, "left").join(rest, "right")
        level = stored(level.select("id", "lang", F.concat_ws(" ", "start", "end").alias("phrase"), "end", "n", F.lit(size).alias("size")), "phrases")
        counts = counts.unionByName(level.drop("id", "end"))
    return counts


def weakest_cuts(counts: DataFrame) -> DataFrame:
    """Candidates with the counts and score of the cut that holds them together least."""
    sizes = F.sequence(F.lit(1), F.col("size") - 1)
    cuts = counts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(sizes).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    part = lambda name, n: counts.filter("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(27,0)) * 2000000BD) div (cast(l as decimal(27,0)) + r)")
    least = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(least).select("lang", "phrase", "size", "a", "least.l", "least.r", "least.score")


def inside_longer(counts: DataFrame) -> DataFrame:
    """The largest count of a longer candidate around each phrase of two words or more."""
    inner = F.expr("""flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i ->
                      array_join(slice(split(phrase, ' '), i, k), ' '))))""")
    return (counts.filter("size > 2").select("lang", "n", F.explode(inner).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", top: int = TOP,
                 cells: int = CELLS, at_once: int = AT_ONCE) -> DataFrame:
    """The phrases of two to four words that hold together best, per language.

    A-Z count as a-z. Phrases do not cross sentence marks or line ends. A phrase found ``FREQUENT``
    times is a candidate. Cut in two, its score is 2,000,000 times its count by the sum of
    the counts of its parts, rounded down; the lowest-scoring cut counts (of equal ones, the first).
    Candidates that stand inside a longer one in four of five places are left out.

    Returns the first ``top`` per language: ``lang``, ``rank``, ``phrase``, its count ``a``,
    ``l`` and ``r`` of its parts, ``n`` of all words of the language, and ``score``. Equal scores
    are ordered by count, then by phrase. A null language is ``und``; a null text is empty;
    repeated rows all count; an empty table gives no rows; other columns are not read.
    """
    texts = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(docs[text_col].cast("string").cast("binary"), F.lit(b"")).alias("text"))
    counts = phrase_counts(texts, cells, at_once)
    best = weakest_cuts(counts).join(inside_longer(counts), ["lang", "phrase"], "left")
    best = best.filter(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * 80))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    # One row per language.
    words = counts.filter("size = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
