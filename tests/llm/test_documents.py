"""Document jobs against brute-force versions on small rows that the tests make up."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from math import comb

import pytest
from flatstream.llm import exact_dedup, links, mixing, near_dedup, quality_rules
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, id string, digest string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def near_texts(rng, bases=12, copies=12):
    """Invented texts: copies of a few bases with some words changed, some exact."""
    vocab = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(bases):
        base = rng.choices(vocab, k=rng.choice([3, 8, 40, 200, 600]))
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5, len(base) // 20])):
                words[rng.randrange(len(words))] = rng.choice(vocab)
            out.append((" " if rng.random() < 0.7 else "\n ").join(words))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = [None, "", " ", "\n\t", "one", "ONE", "a b", "a  b", "a b", "x " * 30_000, "#$ % & é 日本 😀", "The end.\nThe end.\n\nthe end."]
    return [*near_texts(rng), *odd, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 4}" if i % 7 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_exact_copies(docs, texts):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    groups = defaultdict(list)
    for i, t in enumerate(norm):
        groups[t].append(i)
    want = {(i, groups[t][0], len(groups[t]), i == groups[t][0], hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(norm)}
    got = exact_dedup.copies(docs).collect()
    assert len(got) == len(texts) and {tuple(r) for r in got} == want
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {g[0] for g in groups.values()}


def test_salted_and_plain_digests_agree(docs, monkeypatch):
    salted = {tuple(r) for r in exact_dedup.copies(docs).collect()}
    monkeypatch.setattr(exact_dedup, "hot_digests", lambda rows: [])
    assert {tuple(r) for r in exact_dedup.copies(docs).collect()} == salted


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n", [4, 5])
def test_near_groups(docs, texts, n):
    sets = [shingles(t, n) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    want = {(i, len(sets[i]), group[i], i == group[i]) for i in range(len(texts))}
    assert {tuple(r) for r in near_dedup.near_groups(docs, shingle_words=n).collect()} == want


def test_groups_of_links(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 50)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(80)]
    got = dict(map(tuple, links.groups(spark.createDataFrame(edges, "a long, b long")).collect()))
    parent = {}
    find = lambda x: x if parent.setdefault(x, x) == x else find(parent[x])
    for a, b in edges:
        if a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    assert got == {x: find(x) for x in list(parent)}


def test_quality_counts(spark, docs, texts):
    labels = spark.createDataFrame([(0, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality_rules.judge(docs, labels).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        seen = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        again = {k + j for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
                len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert tuple(got[i])[:7] == want
        assert got[i].kept == (not want[-1])


def test_binomial_bound(spark):
    row = spark.range(1).select(*(quality_rules.at_most(F.lit(k).cast("bigint"), F.lit(400).cast("bigint"), 0.02).alias(f"p{k}") for k in range(8))).first()
    for k in range(8):
        assert row[k] == pytest.approx(sum(comb(400, i) * 0.02**i * 0.98 ** (400 - i) for i in range(k + 1)))


def test_cutoffs_reject_spam_and_keep_good_texts(spark):
    """Invented texts: 3,000 plain ones that count as good, and 300 full of symbols."""
    rng = random.Random(4)
    plain = [" ".join(f"w{rng.randrange(9999)}" for _ in range(60)) for _ in range(3000)]
    spam = [" ".join(f"w{rng.randrange(9999)}$$$" for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(plain + spam)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 3000)) for i in range(3300)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge(docs, labels).filter("kept").collect()}
    assert len([i for i in kept if i < 3000]) > 2900 and not [i for i in kept if i >= 3000]


def test_small_strata_get_cutoffs(spark):
    """Invented texts: in each of four languages, 520 plain ones that count as good, and 20 full of symbols."""
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{rng.randrange(9999)}{'' if i < 2080 else '$$$'}" for _ in range(60)), ["en", "de", "fr", "es"][i % 4]) for i in range(2160)]
    labels = spark.createDataFrame([(i, int(i < 2080)) for i in range(2160)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).filter("kept").collect()}
    assert kept == set(range(2080))


def test_raking_meets_all_shares(spark, docs, texts):
    rng = random.Random(6)
    cells = spark.createDataFrame([(s, t, rng.randrange(1, 1000)) for s in ["a", "b", "c", None] for t in "xyz"], "s string, t string, tokens long")
    found = mixing.rake(cells, {"s": {"a": 0.5, "b": 0.2}, "t": 0.5}).collect()
    tokens, by_s, by_t = Counter(), Counter(), Counter()
    for r in found:
        by_s[r.s] += r.weight
        by_t[r.t] += r.weight
        tokens[r.t] += r.tokens
    roots = {t: n**0.5 for t, n in tokens.items()}
    assert by_s["a"] == pytest.approx(0.5, abs=2e-3) and by_s["b"] == pytest.approx(0.2, abs=2e-3)
    for t in "xyz":
        assert by_t[t] == pytest.approx(roots[t] / sum(roots.values()), abs=2e-3)


def test_draws(docs, texts):
    got = mixing.draws(docs).collect()
    assert len(got) == len(texts) and all(0 <= r.probability <= 1 for r in got) and max(r.probability for r in got) == 1
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(WORD.findall(t or "")) + 1 for i, t in enumerate(texts)}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} == {r.doc_id for r in got if r.kept}


@pytest.mark.parametrize("rare", [("a", None), ("a", "it"), ("tiny", "en")])
def test_one_rare_value_does_not_empty_the_mixture(spark, rare):
    """Invented texts: 2,000 of two sources and four languages, and one of a source or language of its own."""
    rows = [(i, "word " * 50, "ab"[i % 5 == 0], ["en", "en", "de", "fr", "en", "es", "en"][i % 7]) for i in range(2000)] + [(2000, "word " * 50, *rare)]
    got = mixing.draws(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")).collect()
    drawn = sum(r.probability * r.n_tokens for r in got)
    assert drawn >= 0.499 * sum(r.n_tokens for r in got)
    assert sum(r.probability * r.n_tokens for r in got if r.lang == "en") == pytest.approx(0.55 / 0.95 * drawn, rel=0.01)


def test_empty_tables(docs, spark):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    for found in (exact_dedup.copies(none), near_dedup.near_groups(none), quality_rules.judge(none, labels), mixing.draws(none)):
        assert found.count() == 0
