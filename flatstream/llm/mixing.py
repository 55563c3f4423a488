"""Mixing documents to target shares by iterative proportional fitting.

Documents are summed to cells (source, language, topic). Raking scales the
token weights of the cells to the target shares of one column after the
other until all hold at once. A cell's weight over its tokens is then the rate
at which its documents are drawn, with the highest rate as probability 1, so
that no document is repeated and the shares stay exact.

If that draws too little of the corpus, because some value is rare for its
share, the draw is held to a least part of all tokens instead: values and cells
with too few tokens keep all their documents, and the others are raked to
share the rest.

Only the cell table is fitted, by Spark; the documents are read twice and
never shuffled if the cells are few enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstream.llm.quality_rules import words
from flatstream.llm.store import small_side, stored

#: The share of each value of a column: listed shares, or tokens to this power (1: as they are, 0: equal).
Target = float | Mapping[str, float]


def topic(text: Column, phrases: Mapping[str, list[str]], other: str) -> Column:
    """The first topic one of whose phrases the text contains."""
    found = F.lit(other)
    for name, marks in reversed(phrases.items()):
        has = F.lit(False)
        for mark in marks:
            has = has | text.contains(mark)
        found = F.when(has, F.lit(name)).otherwise(found)
    return found


def with_shares(cells: DataFrame, key: str, target: Target, total: float, part: float) -> DataFrame:
    """Adds the target share of each cell's value of ``key``.

    Values that a listing lacks split what it leaves by their tokens, but get no
    more than they have of all tokens. If ``part`` of the ``total`` tokens is to
    be drawn, values with too few tokens for their share get what they have.
    """
    totals = cells.groupBy(F.col(key).alias("value")).agg(F.sum("tokens").cast("double").alias("total"))
    if isinstance(target, Mapping):
        listed = F.lit(None).cast("double")
        for value, share in target.items():
            listed = F.when(F.col("value") == value, F.lit(float(share))).otherwise(listed)
        named, rest = (x or 0.0 for x in totals.agg(F.sum(listed), F.sum(F.when(listed.isNull(), F.col("total")))).first())
        left = max(0.0, 1 - sum(target.values()))
        others = min(rest / total, left / (named + left)) if named else 1.0
        share = F.coalesce(listed * ((1 - others) / (named or 1.0)), F.col("total") * (others / (rest or 1.0)))
    else:
        weight = F.pow("total", F.lit(float(target)))
        share = weight / (totals.agg(F.sum(weight)).first()[0] or 1.0)
    shares = stored(totals.select("value", share.alias("share"), F.try_divide("total", F.lit(total * part)).alias("most")), "mixing-shares")
    scale, wider = 0.0, 1.0
    while part and wider > scale * (1 + 1e-12):
        scale = wider
        full = F.col("share") * scale >= F.col("most")
        taken, free = (x or 0.0 for x in shares.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("share")))).first())
        wider = (1 - taken) / free if free else scale
    shares = shares.select("value", F.least(F.col("share") * (scale or 1.0), "most").alias(f"{key}_share"))
    return cells.join(shares, cells[key].eqNullSafe(shares["value"])).drop("value")


def rake(cells: DataFrame, targets: Mapping[str, Target], part: float = 0.0, tolerance: float = 1e-3, most_rounds: int = 50) -> DataFrame:
    """Adds ``weight`` to the cells so that its sums meet every target share.

    ``cells`` has one row per combination of the target columns with its
    ``tokens``. If ``part`` of all tokens is to be drawn, no cell weighs more than
    its tokens allow. Raking stops once every sum is within ``tolerance`` of its
    share. If the cells cannot meet all shares, it stops after ``most_rounds``, or, with
    a ``part``, once a round changes the farthest sum by no more than ``tolerance``.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 1)
    placed = cells.withColumn("pull", F.col("tokens") / F.lit(total))
    for key, target in targets.items():
        placed = with_shares(placed, key, target, total, part)
    allowed = lambda tokens: F.try_divide(tokens, F.lit(total * part))
    weight = F.least("pull", allowed(F.col("tokens")))
    off = F.greatest(F.lit(0.0), *(F.abs(F.sum(weight).over(Window.partitionBy(key)) - F.col(f"{key}_share")) for key in targets))
    before = float("inf")
    for _ in range(most_rounds):
        for key in targets:
            # Cells fill up in the order of pull over tokens. Whichever of them are full, the scale that meets the share is the largest found.
            same = Window.partitionBy(key)
            slower = same.orderBy((F.col("pull") / F.col("tokens")).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
            full = F.sum("tokens").over(same) - F.sum("tokens").over(slower)
            taken = F.when(full == 0, F.lit(0.0)).otherwise(allowed(full))
            placed = placed.withColumn("scale", F.try_divide(F.col(f"{key}_share") - taken, F.sum("pull").over(slower)))
            placed = placed.withColumn("pull", F.col("pull") * F.coalesce(F.max("scale").over(same), F.lit(0.0))).drop("scale")
        placed = stored(placed, "mixing-cells")
        farthest = placed.select(off.alias("off")).agg(F.max("off")).first()[0] or 0.0
        if farthest <= tolerance or part and abs(before - farthest) <= tolerance:
            break
        before = farthest
    return placed.withColumn("weight", weight).drop("pull")


def probabilities(cells: DataFrame, targets: Mapping[str, Target], least: float) -> DataFrame:
    """Adds the drawing ``probability`` of each cell: at exact shares if these draw ``least`` of all tokens, else held to that part."""
    total = float(cells.agg(F.sum("tokens")).first()[0] or 1)
    rate = F.col("weight") * F.lit(total) / F.col("tokens")
    rates = rake(cells, targets)
    highest = rates.agg(F.max(rate)).first()[0] or 1.0
    if highest * least > 1:
        rates, highest = rake(cells, targets, least), 1 / least
    return rates.withColumn("probability", F.least(F.lit(1.0), F.round(rate / highest, 12)))


def rated(docs: DataFrame, targets: Mapping[str, Target], phrases: Mapping[str, list[str]], columns: list[str],
          id_col: str, text_col: str, source_col: str, lang_col: str, seed: int, least: float) -> DataFrame:
    """The chosen columns of ``docs`` as a struct ``doc``, with cell, tokens, probability and draw of each row."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(
        F.struct(*(docs[c] for c in columns)).alias("doc"), docs[id_col].alias("id"),
        docs[source_col].cast("string").alias("source"), docs[lang_col].cast("string").alias("lang"),
        topic(text, phrases, "prose").alias("topic"), (F.size(words(text)) + 1).cast("bigint").alias("n_tokens"))
    cells = stored(rows.groupBy("source", "lang", "topic").agg(F.sum("n_tokens").alias("tokens")), "mixing-cells")
    rates = probabilities(cells, targets, least).select(*(F.col(c).alias(f"cell_{c}") for c in ("source", "lang", "topic")), "probability")
    same = rows["source"].eqNullSafe(rates["cell_source"]) & rows["lang"].eqNullSafe(rates["cell_lang"]) & rows["topic"].eqNullSafe(rates["cell_topic"])
    point = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return rows.join(small_side(rates), same).withColumn("drawn", point < F.col("probability"))


#: Marks of the topics, looked for in this order; other texts are prose.
TOPICS = {"tables": [" | "], "licences": ["icense", "CC BY"], "web": ["http://", "https://", "www."]}
#: Large sources and topics count for less than their size; languages have fixed shares.
TARGETS = {"source": 0.7, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.1}, "topic": 0.8}
#: At least this part of all tokens is drawn, even if rare values then miss their shares.
LEAST = 0.5


def draws(docs: DataFrame, targets: Mapping[str, Target] = TARGETS, phrases: Mapping[str, list[str]] = TOPICS,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang", seed: int = 1,
          least: float = LEAST) -> DataFrame:
    """Cell, tokens, drawing probability and draw (``kept``) of every document.

    Tokens are the words and one end per text. The expected tokens of the
    drawn documents have the target shares, as far as ``least`` of all tokens can be
    drawn so; else values too rare for their share are kept whole. A draw depends on the id and
    ``seed`` only, so a repeated run or row draws alike. Null sources and
    languages are values of their own, null texts are empty, null ids share
    one draw. One row per input row; an empty table gives none.
    """
    found = rated(docs, targets, phrases, [id_col], id_col, text_col, source_col, lang_col, seed, least)
    return found.select(F.col("id").alias(id_col), F.col("source").alias(source_col), F.col("lang").alias(lang_col), "topic",
                        "n_tokens", "probability", F.col("drawn").alias("kept"))


def mix(docs: DataFrame, targets: Mapping[str, Target] = TARGETS, phrases: Mapping[str, list[str]] = TOPICS,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang", seed: int = 1,
        least: float = LEAST) -> DataFrame:
    """The drawn documents, with all columns as they are."""
    return rated(docs, targets, phrases, docs.columns, id_col, text_col, source_col, lang_col, seed, least).filter("drawn").select("doc.*")
