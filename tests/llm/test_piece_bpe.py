"""The encoder against the sentencepiece library, text by text."""

import hashlib
import os
import random
from array import array

import pytest
from flatstream.llm import piece_bpe
from sentencepiece import SentencePieceProcessor

PARTS = ["the", "a", " ", "  ", "     ", "\n", "\t", "é", "日本", "▁", "<s>", "</s>", "<0x0A>", "😀", "ing", "'s", ".", "1234",
         "\x00", "\r\n", "\xa0", "x", "Th", "er", "====", "ab" * 60]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    rng = random.Random(5)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(1500)]
    return [*made, "", *(" " * n for n in range(40)), *("a" + " " * n + "b" for n in range(40)), "word " * 20_000]


def test_ids_and_text_equal_the_library(model):
    own, library = piece_bpe.PieceBpe(model), SentencePieceProcessor(model_file=model)
    for text in texts():
        ids = [library.bos_id(), *library.encode(text), library.eos_id()]
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids)


def test_documents_with_nulls_repeats_and_clashing_columns(spark, model):
    rows = [(1, "The end. ", "x"), (1, "The end. ", "x"), (2, None, None), (None, "", "y"), (3, "long " * 30_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = piece_bpe.encode_documents(docs, model).collect()
    library = SentencePieceProcessor(model_file=model)
    want = []
    for doc_id, text, _ in rows:
        ids = [1, *library.encode(text or ""), 2]
        want.append((doc_id, len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest(),
                     hashlib.sha256(library.decode(ids).encode()).hexdigest(), ids))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert piece_bpe.encode_documents(docs.limit(0), model).count() == 0
