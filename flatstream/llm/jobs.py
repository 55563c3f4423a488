"""Named jobs over the corpus tables: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``pages`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstream.llm import (
    exact_dedup,
    lattice_lm,
    licences,
    line_dedup,
    mixing,
    near_dedup,
    phrases,
    piece_bpe,
    quality_model,
    quality_rules,
    turn_tree,
    url_filter,
    warc,
)
from flatstream.plans.common import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return piece_bpe.encode_documents(table(spark, data_dir, "documents"), piece_model(), with_ids=False)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with an equal text."""
    return exact_dedup.copies(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    return near_dedup.near_groups(table(spark, data_dir, "documents"), shingle_words=4)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    return quality_rules.judge(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drawing probability and draw of every document, for the target shares of sources, languages and topics."""
    return mixing.draws(table(spark, data_dir, "documents"))


def line_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one of any document."""
    return line_dedup.drop_repeated_lines(table(spark, data_dir, "documents"))


def page_labels(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels of pages: those of the documents that open with the page's title.

    A title is the first line of a text, or the first 60 characters of a longer one.
    A page is bad if most labelled documents with that opening are poor or toxic.
    """
    opening = F.substring(F.substring_index(F.coalesce("text", F.lit("")), "\n", 1), 1, 60)
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    known = docs.select("doc_id", opening.alias("title")).join(labels, "doc_id").groupBy("title").agg(F.avg(bad.cast("int")).alias("share"))
    title = F.regexp_extract("html", "(?s)<title>(.*?)</title>", 1)
    for code, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        title = F.replace(title, F.lit(code), F.lit(sign))
    return pages.select("page_id", title.alias("title")).join(known, "title").select("page_id", (F.col("share") > 0.5).alias("bad"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    pages, docs, labels = (table(spark, data_dir, name) for name in ("pages", "documents", "labels"))
    return url_filter.judge_urls(pages, page_labels(pages, docs, labels))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document, by single words and by the subword lattice."""
    return lattice_lm.score_documents(table(spark, data_dir, "documents"), piece_model())


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licences.scan(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as the archives written from the table have it."""
    folder = run_dir(spark, "archives")
    return warc.read_pages(spark, warc.write_pages(table(spark, data_dir, "pages"), folder), folder)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, as the labels of other documents mark it."""
    return quality_model.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def fixed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def conversation_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of openings that conversations share."""
    return turn_tree.opening_tree(table(spark, data_dir, "conversations"))
