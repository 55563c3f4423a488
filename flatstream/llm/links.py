"""Connected groups of similar things: from links, and from bins of candidates.

Bins are searched in rounds. In the first rounds, everything in a bin is
compared with one member of the bin at most. The last round compares all
candidates that are still in different groups. Members of one group need no
comparison, so a large group of copies costs about one comparison per member,
and no candidate is left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstream.llm.store import small_side, stored


def groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (the smallest id reachable) of every id in the links ``a``, ``b``.

    Each round points the neighbours of every id at the smallest of them, first
    the larger ones, then the smaller ones. The number of links never grows and
    the rounds grow with the logarithm of a group's longest path. Minima are
    combined in every task before the shuffle, so an id with very many links is
    no burden.
    """
    links = stored(pairs(links, "a", "b"), "links")
    seen = None
    while True:
        both = links.union(links.select("b", "a")).toDF("at", "other")
        least = both.groupBy("at").agg(F.least(F.min("other"), F.col("at")).alias("least"))
        larger = both.join(least, "at").filter(F.col("other") > F.col("at"))
        links = pairs(larger, "other", "least")
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a")
        links = stored(pairs(smaller.select("b", "least").union(least), "b", "least"), "links")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("group")).union(links.select("b", "b").distinct())
        seen = state


def pairs(df: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct pairs of different ids, the larger one first."""
    return df.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).filter("a <> b").distinct()


def shared_bins(dealt: DataFrame) -> DataFrame:
    """The rows of ``id``, ``bin`` whose bin holds two or more."""
    full = dealt.groupBy("bin").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bin")
    return stored(dealt.join(full, "bin"), "shared-bins")


def binned_groups(shared: DataFrame, estimated: Callable[[DataFrame], DataFrame], confirmed: Callable[[DataFrame], DataFrame],
                  remaining: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``id`` and ``group`` of everything linked, of the bins ``id``, ``bin``.

    ``estimated`` takes pairs ``a``, ``b`` and returns those that may be linked,
    with an ``estimate``; ``confirmed`` returns those that are. ``remaining``
    takes ``bin``, ``id`` and ``group`` of the bins that still hold several groups
    and returns the pairs of the last round; by default all that ``apart`` finds.
    """
    links = grouped = None
    for order in (F.col("id"), F.xxhash64("id", "bin"), None):
        bins = grouped_bins(shared, grouped)
        candidates = estimated((remaining or apart)(bins)) if order is None else one_each(estimated(agreed(bins, order)))
        found = stored(confirmed(candidates), "links")
        links = found if links is None else links.union(found)
        grouped = groups(links)
    return grouped


def grouped_bins(shared: DataFrame, grouped: DataFrame | None) -> DataFrame:
    """``bin``, ``id`` and ``group`` of the bins whose documents are not all in one group."""
    if grouped is None:
        return shared.select("bin", "id", F.col("id").alias("group"))
    grouped = small_side(stored(grouped, "near-groups"))
    now = stored(shared.join(grouped, "id", "left").select("bin", "id", F.coalesce("group", "id").alias("group")), "grouped-bins")
    mixed_bins = now.groupBy("bin").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low <> high").select("bin")
    return stored(now.join(mixed_bins, "bin"), "mixed-bins")


def agreed(bins: DataFrame, order: Column) -> DataFrame:
    """Each document with the first one, by ``order``, of each of its bins."""
    first = bins.groupBy("bin").agg(F.min_by(F.struct("id", "group"), order).alias("first"))
    return bins.join(first, "bin").filter(F.col("group") != F.col("first.group")).select(F.col("id").alias("a"), F.col("first.id").alias("b")).distinct()


def one_each(pairs: DataFrame) -> DataFrame:
    """Of the estimated pairs of a document ``a``, the likeliest."""
    return pairs.groupBy("a").agg(F.max_by("b", F.struct(F.col("estimate"), F.col("b"))).alias("b"))


def apart(bins: DataFrame, possible: Callable[[Column, Column], Column] = lambda a, b: F.lit(True)) -> DataFrame:
    """All pairs of members that share a bin but no group, and are ``possible`` by their rows of ``bins``.

    Members outside the largest group of their bin are joined with the whole
    bin; the largest group is not joined with itself.
    """
    sizes = bins.groupBy("bin", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("bin").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    rows = bins.join(largest, "bin").select("bin", F.struct(*bins.columns).alias("a"), (F.col("group") == F.col("largest")).alias("in_largest"))
    other = rows.withColumnRenamed("a", "b")
    a, b = F.col("a"), F.col("b")
    differ = (a["group"] != b["group"]) & (F.col("in_largest") | (a["id"] < b["id"])) & possible(a, b)
    return rows.filter(~F.col("in_largest")).drop("in_largest").join(other, "bin").filter(differ).select(a["id"].alias("a"), b["id"].alias("b")).distinct()
