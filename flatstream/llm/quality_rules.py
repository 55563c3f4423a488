"""Quality rules whose thresholds come with a guarantee.

Each document gets a few measures that grow as a text gets worse. Per stratum
(the language), labelled documents set the cutoffs in two halves. The first
half gives the shape: the value that one good document in a hundred exceeds,
for each measure. The second half tests multiples of that shape: a multiple
is safe if its share of rejected good documents is below the permitted risk,
by an exact binomial test. The multiples are tested from the loosest to the
strictest, up to the first failure, so that each test may use the whole error
budget of its stratum; the strata share one budget (Bonferroni). The strictest
safe multiple applies; without one, the stratum has too few labels and these
rules reject nothing there.

Everything is a Spark expression; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstream.llm.store import small_side, stored, without

BREAK = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
#: Measures and the least cutoff of each, so that a measure most texts lack doesn't reject at its first trace.
MEASURES = {"symbols": 0.02, "repeated_lines": 0.1, "repeated_words": 0.1, "capitals": 0.1, "exclamations": 0.02}
MULTIPLES = [1.0, 1.25, 1.5, 2.0, 3.0, 5.0]


def words(text: Column) -> Column:
    """The words of a text: its runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BREAK))


def measured(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """Counts and measures of every whole text."""
    rows = docs.select(docs[id_col].alias("id"), docs[stratum_col].cast("string").alias("stratum"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("words", words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    rows = rows.select("id", "stratum", "text", "words", F.size("words").cast("bigint").alias("n_words"), lines.alias("lines"))
    windows = F.when(F.col("n_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    without_chars = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    rows = rows.select(
        "id", "stratum", "n_words", windows.alias("windows"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        without_chars("[#*$%&|<>]").cast("bigint").alias("n_symbols"),
        without_chars("[A-Z]").alias("n_capitals"), without_chars("!").alias("n_exclamations"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"))
    # The places of windows that occur again: equal hashes are neighbours once sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    places = F.when(repeats, F.sort_array(F.arrays_zip("windows", F.sequence(F.lit(0), F.size("windows") - 1).alias("at"))))
    rows = rows.withColumn("places", places).drop("windows")
    again = F.filter("places", lambda x, i: F.coalesce(x["windows"] == F.get("places", i - 1)["windows"], F.lit(False))
                     | F.coalesce(x["windows"] == F.get("places", i + 1)["windows"], F.lit(False)))
    rows = rows.withColumn("again", F.sort_array(F.transform(again, lambda x: x["at"]))).drop("places")
    covered = F.transform("again", lambda at, i: F.least(F.lit(3), at - F.coalesce(F.get("again", i - 1), F.lit(-3))))
    rows = rows.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("bigint"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return rows.select(
        "id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbols"), share("n_dup_lines", "n_lines").alias("repeated_lines"),
        share("n_repeat_words", "n_words").alias("repeated_words"), share("n_capitals", "word_chars").alias("capitals"),
        share("n_exclamations", "word_chars").alias("exclamations"))


def at_most(k: Column, n: Column, p: float) -> Column:
    """Exact probability of at most ``k`` hits in ``n`` draws of chance ``p``; 1 where ``k`` is no fewer than expected."""
    odds = F.lit(p / (1 - p))

    def step(done: Column, i: Column) -> Column:
        log_term = done["log_term"] + F.log((n - i + 1) / i * odds)
        high = F.greatest(done["log_sum"], log_term)
        total = high + F.log(F.exp(done["log_sum"] - high) + F.exp(log_term - high))
        return F.struct(log_term.alias("log_term"), total.alias("log_sum"))

    none = n * F.log(F.lit(1 - p))
    hits = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    summed = F.aggregate(hits, F.struct(none.alias("log_term"), none.alias("log_sum")), step, lambda done: F.exp(done["log_sum"]))
    return F.when(k < n * p, summed).otherwise(F.lit(1.0))


def safe_cutoffs(measures: DataFrame, labels: DataFrame, id_col: str, risk: float, error: float) -> DataFrame:
    """One row per stratum that has a safe multiple: ``stratum`` and a cutoff per measure.

    With probability 1 - ``error``, the cutoffs of every stratum reject at most
    a share ``risk`` of its good documents.
    """
    good = labels.filter(F.col("quality") == 1).select(labels[id_col].alias("id")).distinct()
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    labelled = stored(measures.join(good, "id").filter("stratum is not null")
                      .select("stratum", half.alias("half"), *MEASURES), "good-documents")
    shape = labelled.filter("half = 0").groupBy("stratum").agg(*(
        F.greatest(F.percentile_approx(m, 0.99, 10_000), F.lit(least)).alias(f"{m}_limit") for m, least in MEASURES.items()))
    worst = F.greatest(*(F.col(m) / F.col(f"{m}_limit") for m in MEASURES))
    tests = labelled.filter("half = 1").join(shape, "stratum").groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(worst > x).alias(f"rejected_{i}") for i, x in enumerate(MULTIPLES)),
        *(F.first(f"{m}_limit").alias(f"{m}_limit") for m in MEASURES))
    # A stricter multiple rejects no fewer documents, so all looser ones than a safe one are safe: the first found is where the tests stop.
    per_test = F.lit(error / max(1, shape.count()))
    tests = tests.withColumn("multiple", F.coalesce(*(
        F.when(at_most(F.col(f"rejected_{i}"), F.col("n"), risk) <= per_test, F.lit(x)) for i, x in enumerate(MULTIPLES))))
    return tests.filter("multiple is not null").select("stratum", *(
        (F.col(f"{m}_limit") * F.col("multiple")).alias(f"{m}_limit") for m in MEASURES))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
          risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Counts, the base verdict and the final verdict of every document.

    ``base_failed``: fewer than 50 words, or more than half of the words lie in
    three-word windows that the text has twice or more. ``kept`` is false for
    these, and for documents beyond a safe cutoff of their stratum. ``labels``
    has the ids and a column ``quality`` (1: good); repeated or null labels are
    harmless, and without labels only the base verdict counts. A null text has
    no words; a null stratum has no cutoffs. One row per input row; an empty
    table gives none; other columns are not read.
    """
    measures = stored(measured(docs, id_col, text_col, stratum_col), "measures")
    cutoffs = small_side(stored(safe_cutoffs(measures, labels, id_col, risk, error), "cutoffs"))
    beyond = F.lit(False)
    for m in MEASURES:
        beyond = beyond | F.coalesce(F.col(m) > F.col(f"{m}_limit"), F.lit(False))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measures.join(cutoffs, "stratum", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~beyond).alias("kept"))


def drop_poor(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that the rules reject; all columns stay as they are."""
    return without(docs, judge(docs, labels, id_col, **options).filter("not kept").select(id_col), id_col)
