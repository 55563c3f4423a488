"""Url verdicts from a tree of path templates per host.

The paths of a host form a tree of segments. Segments that vary (numbers,
hashes, dates, and all children of a node that has very many) become wildcards.
Branches whose labelled pages do not differ statistically from their siblings
are merged, so that they are judged on all their labels together. A template is
rejected if most of its labelled pages are bad, after smoothing towards its host
and all hosts. Listed rules come first: the longest that fits decides.

Only counts per host and path shape are shuffled and fitted.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstream.llm.store import small_side, stored

#: Rule (host, path prefix) and verdict.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Segments that are values, not names: numbers, dates, long hexadecimal strings and UUIDs, with their endings.
VALUE = r"(?i)^(\d[\d._-]*|[0-9a-f]{16,}|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})(?=$|\.\w{1,5}$)"
#: Deeper segments are judged together.
DEPTH = 4
#: A node with more children than this has a variable segment below it.
CHILDREN = 50
#: Pages that the smoothing counts as if seen, at the rate of the level above.
PRIOR = 5.0
#: Branches within so many standard errors of their siblings are merged.
DIFFERENT = 1.96


def host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def ruled(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules.items(), key=lambda r: len(r[0])):
        name, _, start = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith("/" + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def shape() -> Column:
    """The first segments of ``path`` with values as ``*``; what lies deeper as ``**``."""
    parts = F.filter(F.split("path", "/"), lambda x: x != "")
    named = F.transform(F.slice(parts, 1, DEPTH), lambda x: F.regexp_replace(x, VALUE, "*"))
    return F.when(F.size(parts) > DEPTH, F.concat(named, F.array(F.lit("**")))).otherwise(named)


def generalised(branches: DataFrame) -> DataFrame:
    """``branches`` with a ``template``: segments below a node with very many children are wildcards."""
    branches = branches.withColumn("template", F.col("shape"))
    for depth in range(1, DEPTH + 1):
        above, here = F.slice("template", 1, depth - 1), F.get("template", F.lit(depth - 1))
        nodes = branches.filter(here.isNotNull()).select(F.col("host").alias("h"), above.alias("above"), here.alias("segment")).distinct()
        wide = nodes.groupBy("h", "above").count().filter(F.col("count") > CHILDREN).drop("count")
        wide = small_side(stored(wide, "variable-segments"))
        varies = F.col("h").isNotNull() & here.isNotNull()
        template = F.when(varies, F.concat(above, F.array(F.lit("*")), F.slice("template", depth + 1, DEPTH + 1))).otherwise(F.col("template"))
        branches = branches.join(wide, (F.col("host") == F.col("h")) & (above == F.col("above")), "left").withColumn("template", template).drop("h", "above")
    return branches


def judged(branches: DataFrame, threshold: float) -> DataFrame:
    """``host``, ``shape``, ``template``, ``bad_share`` and ``verdict`` of every branch."""
    branches = stored(generalised(branches), "url-branches")
    sums = [F.sum(c).alias(c) for c in ("labelled", "bad")]
    above = F.slice("template", 1, F.greatest(F.size("template") - 1, F.lit(0)))
    templates = branches.groupBy("host", "template").agg(*sums).withColumn("above", above)
    siblings = templates.groupBy("host", "above").agg(F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
    hosts = templates.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("bad").alias("host_bad"))
    seen, bad = templates.agg(F.sum("labelled"), F.sum("bad")).first()
    overall = ((bad or 0) + 1) / ((seen or 0) + 2)

    rest, rest_bad = F.col("all_labelled") - F.col("labelled"), F.col("all_bad") - F.col("bad")
    pooled = F.try_divide(F.col("all_bad"), F.col("all_labelled"))
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), F.col("labelled")) + F.try_divide(F.lit(1.0), rest)))
    gap = F.abs(F.try_divide(F.col("bad"), F.col("labelled")) - F.try_divide(rest_bad, rest))
    own = F.coalesce(gap > DIFFERENT * error, F.lit(False))
    merged = templates.join(siblings, ["host", "above"]).withColumn("group", F.when(own, F.col("template")).otherwise(F.concat("above", F.array(F.lit("(merged)")))))
    groups = merged.groupBy("host", "group").agg(F.sum("labelled").alias("group_labelled"), F.sum("bad").alias("group_bad"))
    host_share = (F.col("host_bad") + PRIOR * overall) / (F.col("host_labelled") + PRIOR)
    share = (F.col("group_bad") + PRIOR * host_share) / (F.col("group_labelled") + PRIOR)
    verdicts = merged.select("host", "template", "group").join(groups, ["host", "group"]).join(hosts, "host").select("host", "template", share.alias("bad_share"))
    return branches.select("host", "shape", "template").join(verdicts, ["host", "template"]).withColumn(
        "verdict", F.when(F.col("bad_share") > threshold, F.lit("block")).otherwise(F.lit("allow")))


def judge_urls(pages: DataFrame, labels: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: dict[str, str] = RULES,
               threshold: float = 0.5) -> DataFrame:
    """Host, path, rule and verdict of every url, with its template and the share of bad pages expected there.

    ``labels`` has one row per labelled page: its id and ``bad`` (boolean). Without
    any label below a host, the overall rate counts. A null url, or one
    without ``://``, has an empty host and path. One row per input row; rows that
    repeat an id are judged alike; an empty table gives no rows.
    """
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].cast("string").alias("url"))
    rows = rows.select("id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")).withColumn("shape", shape())
    known = labels.select(labels[id_col].alias("of_id"), F.col("bad").cast("boolean").alias("is_bad")).filter("is_bad is not null")
    known = known.groupBy("of_id").agg(F.max("is_bad").alias("is_bad"))
    branches = rows.join(known, rows["id"] == known["of_id"], "left").groupBy("host", "shape").agg(
        F.count("is_bad").alias("labelled"), F.count_if("is_bad").alias("bad"))
    verdicts = small_side(stored(judged(branches, threshold).withColumnsRenamed({"host": "h", "shape": "s", "verdict": "learned"}), "url-verdicts"))
    rule, verdict = ruled(rules)
    return rows.join(verdicts, (F.col("host") == F.col("h")) & (F.col("shape") == F.col("s")), "left").select(
        F.col("id").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(verdict, "learned").alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "bad_share")
