"""Licence notices in texts, by a positional index of rare words.

Each notice is indexed by its rarest words in the corpus, with their places. In
a text, a notice can only start where one of them stands minus its place in the
notice; each such start is then scored by the share of indexed words that stand
where the notice has them. A notice counts if enough of them do and its key
phrase is there too.

Everything is a Spark expression within a document's own row: texts are read
twice, once to count the words of the notices, and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rarest words of each notice that are indexed, and those that a search starts from.
INDEXED, STARTS = 8, 3
ENOUGH = 0.75

#: Phrases that name a licence by themselves, with its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@dataclass(frozen=True)
class Notice:
    """Opening words of a licence or its notice, and a phrase that must be there."""

    label: str
    text: str
    key: str


#: Public licence texts and notices, lower-cased, without punctuation.
NOTICES = [
    Notice("apache-2.0", "licensed under the apache license version 2 0", "version 2 0"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "version 3"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "free software"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that", "source and binary forms"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "by nc 4 0"),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", "by sa 4 0"),
    Notice("cc-by-4.0", "licensed under cc by 4 0", "by 4 0"),
]


def text_words(text: Column) -> Column:
    """Words with A-Z as a-z: runs of letters, digits and all characters beyond ASCII."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    trimmed = F.regexp_replace(lower, rf"^{NOT_WORD}|{NOT_WORD}\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, NOT_WORD))


def rarity(texts: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every word of the notices; the notices bound its size."""
    vocabulary = sorted({w for n in NOTICES for w in n.text.split()})
    found = texts.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    counts = {r.word: r["count"] for r in found.groupBy("word").count().collect()}
    total = texts.count()
    return {w: log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


def starts(phrase: list[str]) -> Column:
    """Places where the words of ``phrase`` stand one after the other."""
    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i) == phrase[0])
    here = lambda i: F.array(*(F.get("words", i + k) for k in range(len(phrase)))) == F.array(*map(F.lit, phrase))
    return F.when(F.array_contains("words", phrase[0]), F.filter(at, here)).otherwise(F.array().cast("array<int>"))


def alignment(notice: Notice, rare: dict[str, float]) -> Column:
    """The best share of the notice's indexed words that stand at their places, over all possible starts."""
    words = notice.text.split()
    indexed = sorted(range(len(words)), key=lambda k: (-rare[words[k]], k))[:INDEXED]
    rarest = [F.array_contains("words", words[k]) for k in indexed[:STARTS]]
    possible = F.array_distinct(F.concat(*(
        F.when(there, shifted(words[k], k)).otherwise(F.array().cast("array<int>")) for there, k in zip(rarest, indexed))))
    in_place = lambda start: sum((F.coalesce(F.get("words", start + k) == words[k], F.lit(False)).cast("int") for k in indexed), F.lit(0)) / len(indexed)
    key = F.size(starts(notice.key.split())) > 0
    best = F.coalesce(F.array_max(F.transform(possible, in_place)), F.lit(0.0))
    return F.when(reduce(or_, rarest), F.when(key, best).otherwise(F.lit(0.0))).otherwise(F.lit(0.0))


def shifted(word: str, by: int) -> Column:
    """Places of ``word``, less ``by``."""
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i) == word)
    return F.transform(places, lambda i: i - by)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of every whole text.

    Returns the id, ``n_words``, ``n_base`` (places of the phrases), ``first_word``
    and ``last_word`` (their smallest and largest start, else null),
    ``base_labels`` and ``labels`` (those of notices too; distinct, sorted,
    joined by commas, empty if none) and ``score`` (1 for a phrase, else the share
    of a notice's indexed words in place). One row per input row, repeated ones
    too; null texts have no words; null ids stay; an empty table gives no rows;
    other columns are not read.
    """
    texts = docs.select(docs[id_col].alias("id"), text_words(docs[text_col]).alias("words"))
    rare = rarity(texts)
    found = texts.select("id", F.size("words").cast("bigint").alias("n_words"),
                         *(starts(p.split()).alias(f"phrase_{i}") for i, p in enumerate(PHRASES)),
                         *(F.coalesce(alignment(n, rare), F.lit(0.0)).alias(f"notice_{i}") for i, n in enumerate(NOTICES)))
    places = F.concat(*(f"phrase_{i}" for i in range(len(PHRASES))))
    base = [F.when(F.size(f"phrase_{i}") > 0, F.lit(label)) for i, label in enumerate(PHRASES.values())]
    own = [F.when(F.col(f"notice_{i}") >= ENOUGH, F.lit(n.label)) for i, n in enumerate(NOTICES)]
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")
    best = F.greatest(*(F.when(F.col(f"notice_{i}") >= ENOUGH, F.col(f"notice_{i}")).otherwise(F.lit(0.0)) for i in range(len(NOTICES))))
    return found.withColumn("places", places).select(
        F.col("id").alias(id_col), "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").cast("bigint").alias("first_word"), F.array_max("places").cast("bigint").alias("last_word"),
        joined(base).alias("base_labels"), joined(base + own).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(best).alias("score"))
