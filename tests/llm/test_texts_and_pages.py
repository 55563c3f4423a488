"""Line, licence, language-model, url and archive jobs on small rows that the tests make up."""

import hashlib
import os
import re
import random
import zlib
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F
from flatstream.llm import jobs, lattice_lm, licences, line_dedup, url_filter, warc
from flatstream.plans.common import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPAM = "Buy the best invented watches of the whole town in our new shop today, only while the stock of this week lasts, said nobody"


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_least_edits_never_pass_the_edit_distance(spark):
    # Made-up lines: letters swapped, lost, added and beyond the Basic Multilingual Plane.
    lines = ["the quick brown fox", "the quick brwon fox", "quick the brown fx", "größe 😀 fox", "große 😁 fox", "zzzz", ""]
    pairs = spark.createDataFrame([(a, b) for a in lines for b in lines], "a string, b string")
    found = {(r.a, r.b): r for r in pairs.select("a", "b", line_dedup.least_edits("a", "b").alias("least"), F.levenshtein("a", "b").alias("edits")).collect()}
    assert all(r.least <= r.edits for r in found.values())
    assert found["zzzz", "the quick brown fox"].least == 19 and found["größe 😀 fox", "große 😁 fox"].least == 2


def test_repeated_lines(spark):
    rng = random.Random(1)
    own = lambda: " ".join(f"w{rng.randrange(10**6)}x" for _ in range(30))
    texts = [f"{own()}\n{SPAM}\n{own()}" for _ in range(30)] + [f"{SPAM.upper()}!\nshort line\n\n{own()}", f"short line\n{SPAM}", None, "", f"{own()}\n{SPAM}\n{SPAM}"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, SPAM, "x")], "doc_id long, text string, digest string")
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(got) == len(texts) + 1 and got[0].dropped == [] and got[None].text == SPAM
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        spam = [k for k, x in enumerate(lines) if x.upper().startswith("BUY") or i == 31 and x == "short line"]
        assert got[i].dropped == ([] if i == 0 else spam)
        assert got[i].text == (text if i == 0 or text is None else "\n".join(x for k, x in enumerate(lines) if k not in spam))
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_similar_lines_match_edit_distances(spark):
    """Lines of 8 to 110 invented words, each with a copy that has one letter changed, against all edit distances."""
    rng = random.Random(2)
    lines = []
    for n in range(8, 111, 2):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n)]
        at = rng.randrange(n)
        lines += [" ".join(words), " ".join(words[:at] + ["z" + words[at][1:]] + words[at + 1 :]), " ".join(rng.sample(words, n))]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    pairs = docs.alias("a").join(docs.alias("b"), F.expr("a.doc_id < b.doc_id and abs(length(a.text) - length(b.text)) < 100"))
    similar = pairs.filter("levenshtein(a.text, b.text) <= 0.1 * greatest(length(a.text), length(b.text))")
    want = {r[0] for r in similar.select("b.doc_id").collect()}
    got = {r.doc_id for r in line_dedup.drop_repeated_lines(docs).collect() if r.dropped}
    assert len(want) >= 52 and got <= want and len(got) >= 0.9 * len(want)


def test_licences(spark):
    texts = ["Released under the MIT License. Apache License!", "Licensed under CC BY-NC 4.0.", "cc, by  CC BY", None, "", "é MIT", "nothing here at all",
             "Redistribution and use in source and binary forms, with or without modification, are permitted provided that", "word " * 20_000 + "GNU General Public License", "\u212a license mit license"]
    texts += ["Invented filler text number %d with some words." % i for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licences.scan(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(k, label) for p, label in licences.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        at = [k for k, _ in found]
        assert tuple(got[i])[1:6] == (len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found})))
    assert got[1].labels == "cc-by,cc-by-nc-4.0" and got[7].labels == "bsd" and got[7].score > 0.7 and got[6].labels == ""
    assert licences.scan(docs.limit(0)).count() == 0


def test_lattice_scores(spark, model, monkeypatch):
    monkeypatch.setattr(lattice_lm, "COMMON_WORDS", 5)
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["The", "the", "cat", "sat", "日本", "mat", "hatter", "xé"], k=rng.randint(0, 30))) for _ in range(80)] + [None, "", "unseenword"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [""] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(w for h, ts in zip(held, tokens) if not h for w in ts)
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in lattice_lm.score_documents(docs, model).collect()}
    for i, ts in enumerate(tokens):
        assert tuple(got[i])[1:5] == (held[i], len(ts), sum(counts[w] > 0 for w in ts), n)
        assert got[i].base_score == pytest.approx(sum(log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ts))
        assert got[i].score < 0
    assert lattice_lm.score_documents(docs.limit(0), model).count() == 0


def test_lattice_sums_all_segmentations(model):
    sp = lattice_lm.tokenizer(model)
    import numpy as np

    rng = np.random.default_rng(1)
    logs = np.log(rng.random(sp.get_piece_size()) / sp.get_piece_size())
    lattice = lattice_lm.Lattice(model, logs)
    prob = {sp.id_to_piece(i): np.exp(logs[i]) for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
    total = lambda s: 1.0 if not s else sum(prob[s[:k]] * total(s[k:]) for k in range(1, len(s) + 1) if s[:k] in prob)
    for word in ["the", "a", "hatter", "cats"]:
        assert lattice.word(word) == pytest.approx(np.log(total("▁" + word)))


def test_urls(spark):
    rows = [(1, "https://WWW.Example.com/en/1?x#y"), (2, "http://a.example.com/en/2"), (3, "http://b.net/es/3"), (4, None), (5, "no scheme"),
            (6, "x://example.com"), (7, "ftp://xnet/fr/1"), (8, "a://b://c.com/d"), (8, "a://b://c.com/d")]
    rows += [(100 + i, f"http://shop.org/{'bad' if i % 2 else 'good'}/{i}.html") for i in range(80)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(100 + i, i % 2 == 1) for i in range(60)], "page_id long, bad boolean")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, labels).collect()}
    found = lambda i: tuple(got[i])[1:5]
    assert found(1) == ("www.example.com", "/en/1", "www.example.com/en/", "allow") and found(2) == ("a.example.com", "/en/2", "example.com/en/", "block")
    assert found(3) == ("b.net", "/es/3", "net/es/", "block") and found(4)[:3] == found(5)[:3] == ("", "", None)
    assert found(6)[:3] == ("example.com", "", None) and found(7)[:3] == ("xnet", "/fr/1", None) and found(8)[:2] == ("b:", "//c.com/d")
    assert all(got[100 + i].verdict == ("block" if i % 2 else "allow") for i in range(80))
    assert url_filter.judge_urls(pages.limit(0), labels).count() == 0


def test_page_labels_come_from_first_lines(spark):
    """Invented texts: one with a short first line, one with a long one."""
    docs = spark.createDataFrame([(1, "Short & first\nand more text below it"), (2, "long " * 30)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, 0), (2, 1, 0)], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([(7, "<title>Short &amp; first</title>"), (8, f"<title>{'long ' * 12}</title>"), (9, "<title>Other</title>")], "page_id long, html string")
    assert {tuple(r) for r in jobs.page_labels(pages, docs, labels).collect()} == {(7, True), (8, False)}


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 200
    html = [None, "", "short", "short", long, long, "x\r\n\r\nWARC/1.1\r\n" * 100, *(f"page {i} " * 300 for i in range(40)), long]
    rows = [(i, None if i % 5 == 0 else f"http://h/{i}\n ü", t) for i, t in enumerate(html)] + [(3, "http://h/3", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = run_dir(spark, "archive-test")
    manifest = warc.write_pages(pages, folder, shard_bytes=20_000, file_bytes=1_000)
    want = Counter()
    for page_id, _, text in rows:
        data = (text or "").encode()
        last = max(i for i, _, t in rows if (t or "") == (text or "")) if len(data) >= 1000 else page_id
        want[page_id, len(data), hashlib.sha1(data).hexdigest(), "response" if last == page_id else "revisit", None if last == page_id else last] += 1
    assert Counter(map(tuple, warc.read_pages(spark, manifest, folder).collect())) == want
    first = {r.name: (r.records, r.bytes) for r in manifest.collect()}
    again = warc.write_pages(pages.repartition(7), run_dir(spark, "archive-test"), shard_bytes=20_000, file_bytes=1_000)
    assert len(first) > 5 and first == {r.name: (r.records, r.bytes) for r in again.collect()}
    assert warc.read_pages(spark, manifest, folder).rdd.getNumPartitions() == len(first)
    none = warc.write_pages(pages.limit(0), folder)
    assert warc.read_pages(spark, none, folder).count() == 0


def test_pages_that_share_an_id_keep_their_payloads(spark):
    """Invented pages: one of two with the same id repeats the payload of a later page."""
    a, b = "a" * 1500, "b" * 1500
    pages = spark.createDataFrame([(5, "http://h/5", a), (5, "http://h/5", b), (9, "http://h/9", a)], "page_id long, url string, html string")
    folder = run_dir(spark, "archive-test")
    got = {(r.page_id, r.payload_digest): (r.record_type, r.refers_to) for r in warc.read_pages(spark, warc.write_pages(pages, folder), folder).collect()}
    sha = lambda text: hashlib.sha1(text.encode()).hexdigest()
    assert got == {(5, sha(a)): ("revisit", 9), (5, sha(b)): ("response", None), (9, sha(a)): ("response", None)}


def test_hosts_start_after_the_first_mark_in_any_line(spark):
    urls = spark.createDataFrame([("x\ny://A.com/p\nq?r",), ("://b/",), ("none",), (None,)], "url string")
    assert [tuple(r) for r in urls.select(url_filter.host(F.col("url")), url_filter.path(F.col("url"))).collect()] == [("a.com", "/p\nq"), ("b", "/"), ("", ""), ("", "")]
