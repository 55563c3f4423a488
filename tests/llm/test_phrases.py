"""Phrases against a brute-force count over small texts that the tests make up."""

import random
import re
from collections import Counter, defaultdict

import pytest
from flatstream.llm import phrases


def pieces(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall("[^\x20\x09]+", p) for p in re.split("[.,;:!?\x0a-\x0d]", low)]


def brute_force(rows, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for words in pieces(text):
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                f[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, c in f.items():
        found, best = {p: a for p, a in c.items() if len(p) > 1 and a >= 30}, []
        for p, a in found.items():
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(inside(q) and 100 * b >= 80 * a for q, b in found.items()):
                continue
            score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells,at_once,top", [(1 << 24, 2_000_000, 2000), (1 << 4, 500, 7)])
def test_same_phrases_as_brute_force(spark, cells, at_once, top):
    rng = random.Random(4)
    vocab = ["the", "The", "of", "new", "York", "city", "é", "日本", "\x00", "a-b", " ", "São", "Paulo", *[f"w{i}" for i in range(60)]]
    fixed = [["new", "york", "city"], ["são", "paulo"], ["as", "well", "as", "the"], ["x"] * 6]
    rows = []
    for i in range(900):
        words = []
        for _ in range(rng.randrange(30)):
            words += rng.choice(fixed) if rng.random() < 0.2 else [rng.choice(vocab)]
        seps = rng.choices([" ", "\t", "  ", ". ", ",", "\n", "\r\n", ":"], [20, 1, 1, 1, 1, 1, 1, 1], k=len(words))
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(w + s for w, s in zip(words, seps))))
    rows += [("en", None), ("fr", ""), (None, "..."), ("xx", "only once"), ("en", "very long " * 100_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs, top=top, cells=cells, at_once=at_once).collect())) == brute_force(rows, top)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_words_with_equal_checksums_are_counted_apart(spark):
    # Made-up texts; "plumless" and "buckeroo" have the same CRC-32.
    rows = [("en", "plumless tree. " * 31 + "buckeroo tree. " * 40), ("e", "nplumless tree. " * 35)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == brute_force(rows, 10)
