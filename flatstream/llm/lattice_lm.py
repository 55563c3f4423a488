"""A language model that sums over all ways to cut a text into subwords.

The pieces of a tokenizer's vocabulary are the subwords; their probabilities
are their shares in the training documents. A word's probability is the sum
over all its segmentations, by forward recursion in log space. Pieces never
cross words, so a text's probability is the product over its words and one end.

Every distinct word is scored once. The most frequent words are then looked up
in every task; the others are joined by shuffle, so that tasks need the same
memory whatever the size of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from math import exp, log, log1p

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flatstream.llm.store import stored

#: Words that every task looks up itself, the most frequent ones.
COMMON_WORDS = 300_000
#: Different words that a task counts before it passes its counts on.
COUNTED_AT_ONCE = 300_000
BLANK = "▁"
#: The end of a text, as a word: no word is empty.
END = b""
LN10 = log(10)


def split(text: str | None) -> list[bytes]:
    """Words with A-Z as a-z: runs of characters other than ASCII white space."""
    return (text or "").encode().lower().split()


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their number in training documents; words of other documents with 0."""
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for held_out, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = split(text.as_py())
            words.append(END)
            if held_out:
                for word in words:
                    counts.setdefault(word, 0)
            else:
                counts.update(words)
            if len(counts) >= COUNTED_AT_ONCE:
                yield rows()
    yield rows()


@lru_cache(maxsize=1)
def tokenizer(model_file: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def piece_batches(model_file: str):
    """Pieces of the words' usual segmentation with their number in the training documents."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = tokenizer(model_file)
        totals = np.zeros(sp.get_piece_size(), np.int64)
        for batch in batches:
            words = [w.decode() for w in batch.column(0).to_pylist()]
            for ids, n in zip(sp.encode(words, num_threads=1), batch.column(1).to_pylist()):
                for i in ids:
                    totals[i] += n
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(totals[used])], names=["piece", "n"])
    return work


class Lattice:
    """Log probabilities of words, summed over their segmentations."""

    def __init__(self, model_file: str, log_probs: np.ndarray) -> None:
        sp = tokenizer(model_file)
        self.automaton = ahocorasick.Automaton()
        self.letters = set()
        for i in range(sp.get_piece_size()):
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)):
                piece = sp.id_to_piece(i)
                self.automaton.add_word(piece, (len(piece), float(log_probs[i])))
                if len(piece) == 1:
                    self.letters.add(piece)
        self.automaton.make_automaton()
        self.byte = [float(log_probs[sp.piece_to_id(f"<0x{b:02X}>")]) for b in range(256)]

    def word(self, word: str) -> float:
        """Natural log of the word's probability. A character that is no piece by itself can be its bytes."""
        text = BLANK + word
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for at, arc in self.automaton.iter(text):
            ending[at].append(arc)
        forward = [0.0]
        for end, (arcs, letter) in enumerate(zip(ending, text), 1):
            if not arcs or letter not in self.letters:
                arcs.append((1, sum(self.byte[b] for b in letter.encode())))
            size, p = arcs[0]
            total = forward[end - size] + p
            for size, p in arcs[1:]:
                other = forward[end - size] + p
                total = total + log1p(exp(other - total)) if total > other else other + log1p(exp(total - other))
            forward.append(total)
        return forward[-1]


def score_batches(model_file: str, log_probs: np.ndarray, end: float):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model_file, log_probs)
        for batch in batches:
            scores = [(lattice.word(w.decode()) if w else end) / LN10 for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64())], names=["word", "n", "lattice"])
    return work


class CommonWords:
    """Scores of the most frequent words; the index is built once per worker."""

    def __init__(self, words: pa.Table) -> None:
        self.words = words
        self.index: dict[bytes, int] | None = None

    def ready(self) -> CommonWords:
        if self.index is None:
            self.index = {w: i for i, w in enumerate(self.words["word"].to_pylist())}
            self.known = self.words["n"].to_numpy() > 0
            self.base, self.lattice = self.words["base"].to_numpy(), self.words["lattice"].to_numpy()
            self.words = None
        return self


def document_batches(common):
    """Sums over each text's common words, and its other words."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, row = common.value.ready(), TaskContext.get().partitionId() << 40
        for batch in batches:
            sums, others = [], []
            for text in batch.column(2):
                tokens = split(text.as_py())
                tokens.append(END)
                at = np.fromiter(map(words.index.get, tokens, repeat(-1)), np.int64, len(tokens))
                found = at[at >= 0]
                sums.append((row, len(tokens), int(words.known[found].sum()), float(words.base[found].sum()), float(words.lattice[found].sum())))
                others.append([tokens[i] for i in np.flatnonzero(at < 0)])
                row += 1
            columns = list(zip(*sums)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()))),
                 pa.array(others, pa.list_(pa.binary()))],
                names=["id", "held_out", "row", "n_tokens", "n_known", "base", "lattice", "others"])
    return work


def score_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text, learned from nine tenths of the documents.

    A document is held out if the CRC-32 of its id as text is divisible by 10.
    Tokens are the lower-cased words (A-Z only) and one end per text. Returns the
    id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words, 0.1 added to each count) and
    ``score`` (the subword lattice), one row per input row, repeated ones too.
    A null text is empty: its only token is the end. A null id counts as the
    empty text. An empty table gives no rows; other columns are not read.
    """
    spark = docs.sparkSession
    crc = F.crc32(F.coalesce(docs[id_col].cast("string"), F.lit("")).cast("binary"))
    rows = docs.select(docs[id_col].alias("id"), (crc % 10 == 0).alias("held_out"), docs[text_col].cast("string").alias("text"))
    counts = rows.select("held_out", "text").mapInArrow(count_batches, "word binary, n bigint")
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, kinds, ends = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0),
                                    F.coalesce(F.sum(F.when(F.col("word") == F.lit(bytearray(END)), F.col("n"))), F.lit(0))).first()

    # Piece probabilities: at most one row per piece of the vocabulary comes to the driver.
    pieces = counts.filter((F.col("n") > 0) & (F.length("word") > 0)).mapInArrow(piece_batches(model_file), "piece int, n bigint")
    used = pieces.groupBy("piece").agg(F.sum("n").alias("n")).collect()
    seen = np.full(tokenizer(model_file).get_piece_size(), 0.1)
    for r in used:
        seen[r.piece] += r.n
    all_seen = seen.sum() + ends + 0.1
    words = stored(counts.mapInArrow(score_batches(model_file, np.log(seen / all_seen), log((ends + 0.1) / all_seen)), "word binary, n bigint, lattice double"), "word-scores")
    words = words.withColumn("base", F.log10((F.col("n") + 0.1) / F.lit(total + 0.1 * (kinds + 1))))

    common = spark.sparkContext.broadcast(CommonWords(words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()))
    id_type = rows.schema["id"].dataType.simpleString()
    sums = stored(rows.mapInArrow(document_batches(common), f"id {id_type}, held_out boolean, row bigint, n_tokens bigint, n_known bigint, base double, lattice double, others array<binary>"), "document-sums")
    rare = sums.select("row", F.explode("others").alias("word")).join(words, "word").groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("rare_known"), F.sum("base").alias("rare_base"), F.sum("lattice").alias("rare_lattice"))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return sums.drop("others").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", plus("n_known", "rare_known").alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        plus("base", "rare_base").alias("base_score"), plus("lattice", "rare_lattice").alias("score"))
