"""Encoding and decoding with a SentencePiece BPE vocabulary, by prefix table.

Byte-pair encoding of a prefix always ends in one certain token. The table
holds that token for every prefix of a segment: an automaton lists the pieces
that end at a position, and the right one is the piece that stays separate
from the last token of the prefix before it. The ids are then read off
backwards. Each prefix is looked at once, so time is linear in the text.

Two pieces stay separate if no merge across their border would have come before
the merges that built them. Runs of blanks are merged directly, since their
pieces share one score and position decides between them.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
#: A segment never shares a piece with its neighbours: blanks come first in a piece, line ends in none.
SEGMENT = re.compile(rf"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n")
#: Segments and token pairs that a worker remembers before it starts afresh.
CACHE_ENTRIES = 400_000
LONGEST_CACHED = 40
NEVER = float("inf")


class PieceBpe:
    """The vocabulary of one model file with its encoder and decoder."""

    def __init__(self, model_file: str) -> None:
        sp = SentencePieceProcessor(model_file=model_file)
        size = sp.get_piece_size()
        special = {i for i in range(size) if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)}
        self.begin, self.end = sp.bos_id(), sp.eos_id()
        self.ids = {sp.id_to_piece(i): i for i in range(size) if i not in special}
        self.ranks = {p: -sp.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(BLANK in p.lstrip(BLANK) or "\n" in p for p in self.ids):
            raise ValueError("the vocabulary has pieces across words or lines")
        self.bytes_of = [b"" if i in special else sp.id_to_piece(i).replace(BLANK, " ").encode() for i in range(size)]
        for value, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([value])
        self.bytes_of[sp.unk_id()] = " ⁇ ".encode()
        self.sizes = [len(sp.id_to_piece(i)) for i in range(size)]
        self.letters = {p for p in self.ids if len(p) == 1}
        self.right_edge: dict[int, list[tuple[str, float]]] = {}
        self.left_edge: dict[int, list[tuple[str, float]]] = {}
        self.automaton = ahocorasick.Automaton()
        for p in sorted(self.ids, key=lambda p: (len(p) > 1, self.ranks[p])):
            if not p.startswith(BLANK * 2):
                self.learn(p)
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.segments: dict[str, bytes] = {}

    def learn(self, piece: str) -> None:
        """Adds a piece that merging can build to the automaton, with its edges.

        An edge lists the parts that the last (or first) character belonged to
        while the piece was built, each with the rank of the merge that ended it.
        """
        i, last = self.ids[piece], []
        if self.merge(piece, last) != [piece]:
            return
        self.right_edge[i] = self.left_edge[i] = [(piece, NEVER)]
        if last:
            left, right = last[-1]
            rank = self.ranks[piece]
            if rank < max(self.ranks[left] * (len(left) > 1), self.ranks[right] * (len(right) > 1)):
                raise ValueError(f"{piece!r} has a better score than its parts")
            self.right_edge[i] = [*self.right_edge[self.ids[right]][:-1], (right, rank), (piece, NEVER)]
            self.left_edge[i] = [*self.left_edge[self.ids[left]][:-1], (left, rank), (piece, NEVER)]
        self.automaton.add_word(piece, (i, len(piece)))

    def merge(self, text: str, merged: list[tuple[str, str]] | None = None) -> list[str]:
        """Pieces by plain merging: the best-ranked neighbours first, of equals the leftmost.

        ``merged`` receives the two parts of every merge, in order.
        """
        parts: list[str | None] = list(text)
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < n and (rank := self.ranks.get(joined := parts[i] + parts[j])) is not None:
                heapq.heappush(heap, (rank, i, joined))

        for i in range(n - 1):
            offer(i, i + 1)
        while heap:
            _, i, joined = heapq.heappop(heap)
            if parts[i] is None or (j := after[i]) >= n or parts[i] + parts[j] != joined:
                continue
            if merged is not None:
                merged.append((parts[i], parts[j]))
            parts[i], parts[j], after[i] = joined, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None]

    def separate(self, left: int, right: int) -> bool:
        """Whether two pieces stay apart when they meet: no merge across their border comes first."""
        a, b, i, j = self.right_edge[left], self.left_edge[right], 0, 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.ranks.get(x + y, NEVER)
            if across < x_ends and across <= y_ends:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def pieces(self, segment: str) -> list[int]:
        """Ids of a segment whose characters all are in the vocabulary, by prefix table."""
        last, sizes, pairs = [-1] * (len(segment) + 1), self.sizes, self.pairs
        for at, (piece, length) in self.automaton.iter(segment):
            if last[at + 1] < 0:
                start = at + 1 - length
                if start:
                    pair = last[start] << 32 | piece
                    if (apart := pairs.get(pair)) is None:
                        if len(pairs) >= CACHE_ENTRIES:
                            pairs.clear()
                        apart = pairs[pair] = self.separate(last[start], piece)
                    if not apart:
                        continue
                last[at + 1] = piece
        found, end = [], len(segment)
        while end:
            found.append(last[end])
            end -= sizes[last[end]]
        return found[::-1]

    def segment_ids(self, segment: str) -> bytes:
        """Ids of a segment as 32-bit integers; characters that the vocabulary lacks as their bytes."""
        if segment.startswith(BLANK * 2) or not self.letters.issuperset(segment):
            out: list[int] = []
            for p in self.merge(segment):
                out.extend([self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode()])
        else:
            out = self.pieces(segment)
        packed = array("I", out).tobytes()
        if len(segment) <= LONGEST_CACHED:
            if len(self.segments) >= CACHE_ENTRIES:
                self.segments.clear()
            self.segments[segment] = packed
        return packed

    def encode_packed(self, text: str) -> bytes:
        """All ids of ``text`` between the begin and end ids, packed."""
        ends = array("I", [self.begin]).tobytes(), array("I", [self.end]).tobytes()
        known, slow = self.segments.get, self.segment_ids
        marked = BLANK + text.replace(" ", BLANK) if text else ""  # every text starts with a blank of its own
        parts = [known(s) or slow(s) for s in SEGMENT.findall(marked)]
        return b"".join((ends[0], *parts, ends[1]))

    def encode(self, text: str) -> list[int]:
        return array("I", self.encode_packed(text)).tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids`` without its first blank; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def load(model_file: str) -> PieceBpe:
    """The encoder of a model file, made once per worker process."""
    return PieceBpe(model_file)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Token ids of every whole text, with the digests of the ids and of the text decoded from them.

    Returns one row per input row, repeated ones too: the id, ``n_tokens``
    (begin and end included), ``ids_sha256`` (of the ids as little-endian
    32-bit integers), ``decoded_sha256`` and, with ``with_ids``, ``ids``. A
    null text counts as empty and has the begin and end ids only; a null id
    stays null; an empty table gives no rows. Other columns are not read.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(model_file)
        for batch in batches:
            n, ids_sha, text_sha, all_ids = [], [], [], []
            for text in batch.column(1):
                packed = bpe.encode_packed(text.as_py() or "")
                ids = array("I", packed)
                n.append(len(ids))
                ids_sha.append(hashlib.sha256(packed).hexdigest())
                text_sha.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                if with_ids:
                    all_ids.append(pa.array(ids, pa.int32()))
            cols = [batch.column(0), pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
            names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                cols.append(pa.array(all_ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return rows.mapInArrow(work, schema + (", ids array<int>" if with_ids else ""))
