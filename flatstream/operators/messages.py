"""Messages of a topic log: copies, validity, elements and their node lists.

Every function here is a DataFrame -> DataFrame step that keeps one row per
record (or per message element) and adds columns; none of them shuffles except
:func:`drop_copies`, which hashes on the record coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstream.functions import json_items as ji
from flatstream.functions import json_walk as jw
from flatstream.functions import row_walk as rw

COORDS = ["topic", "kafka_partition", "kafka_offset"]

# Characters Python's str.strip() treats as white space, as a Java regex class.
_SPACE = r"[\s\x1c-\x1f\x85\p{Z}]"

def trimmed(col: Column) -> Column:
    """The text with leading and trailing white space removed."""
    return F.regexp_replace(col, rf"^{_SPACE}+|{_SPACE}+$", "")


def json_document(text: Column, as_written: bool = False) -> Column:
    """The text as VARIANT if it is one JSON value and nothing else, else null.

    A repeated key keeps its last value. With ``as_written``, numbers have been marked
    (see :func:`json_walk.with_marked_numbers`).
    """
    return only_value(value_and_end(text, as_written))


def value_and_end(text: Column, as_written: bool = False) -> Column:
    """The text parsed as the first of two elements.

    The parser stops at the end of the first value. With anything after the text's own value,
    the second element is missing or broken.
    """
    SparkSession.getActiveSession().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    signed = text if as_written else F.when(text.rlike(r"-0\.0+(?![0-9eE])"), with_negative_zeros(text)).otherwise(text)
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), signed, F.lit(f',"{jw.MARK}"]'))), "$", "array<variant>")


def only_value(elements: Column) -> Column:
    """The first of two elements, null if the second one is not the expected end."""
    alone = (F.size(elements) == 2) & (F.try_variant_get(F.get(elements, F.lit(1)), "$", "string") == jw.MARK)
    return F.when(alone, F.get(elements, F.lit(0)))


def with_negative_zeros(text: Column) -> Column:
    """The text with ``-0.0`` outside strings in exponent form, which keeps its sign when parsed."""
    parts = F.regexp_extract_all(text, F.lit(r'"(?:[^"\\]|\\.)*+"?|[^"]+'), F.lit(0))
    return F.array_join(F.transform(parts, lambda x: F.when(x.startswith('"'), x).otherwise(
        F.regexp_replace(x, r"-0\.0+(?![0-9eE])", "-0.0e0"))), "")


def drop_copies(records: DataFrame) -> DataFrame:
    """One row per (topic, kafka_partition, kafka_offset).

    A record read twice is an exact copy, so which one survives does not
    matter. Hash-partitions on the coordinates, which never skew.
    """
    return records.dropDuplicates(COORDS)


def parse(records: DataFrame, value_col: str = "msg_value", as_written: bool = False, empty_arrays: bool = False) -> DataFrame:
    """Parse each record's text and say why it cannot be used, if it cannot.

    Adds ``_text`` (trimmed text), ``_elems`` (array of the message objects:
    one for an object, one per element for an array of objects) and
    ``_reason`` (null for a usable record, else ``null_value``, ``blank``,
    ``bad_json`` or ``not_object``). With ``as_written``, numbers are marked
    strings in all of them, so that they keep their text. With ``empty_arrays``, an
    empty array is usable and holds no messages.
    """
    text = trimmed(F.col(value_col))
    if as_written:
        text = jw.with_marked_numbers(text)
    as_array = F.expr("try_variant_get(_doc, '$', 'array<variant>')")
    is_object = F.col("_doc").isNotNull() & F.col("_text").startswith("{")
    all_objects = F.forall(
        F.col("_arr"),
        lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNotNull(),
    )
    out = (
        records.withColumn("_text", text)
        .withColumn("_parsed", value_and_end(F.col("_text"), as_written))
        .withColumn("_doc", only_value(F.col("_parsed")))
        .withColumn("_arr", F.when(~is_object, as_array))
        .withColumn(
            "_reason",
            F.when(F.col(value_col).isNull(), "null_value")
            .when(F.col("_text") == "", "blank")
            .when(F.col("_doc").isNull(), "bad_json")
            .when(is_object, None)
            .when(F.col("_arr").isNotNull() & ((F.size("_arr") > 0) | F.lit(empty_arrays)) & all_objects, None)
            .otherwise("not_object"),
        )
        .withColumn(
            "_elems",
            F.when(F.col("_reason").isNull(), F.when(is_object, F.array("_doc")).otherwise(F.col("_arr"))),
        )
    )
    return out.drop("_parsed", "_doc", "_arr")


def element_texts(text_col: str = "_text") -> Column:
    """JSON text of each message element, aligned with ``_elems``."""
    return F.when(
        F.expr(f"startswith({text_col}, '[')"), F.from_json(F.col(text_col), "array<string>")
    ).otherwise(F.array(F.col(text_col)))


def walk(parsed: DataFrame, with_text: bool = False, with_types: bool = False,
         with_values: bool = True) -> DataFrame:
    """Unfold every usable record, parsed as written, into ``_nodes`` (see :mod:`json_walk`)."""
    texts = "_etexts" if with_text else None
    out = parsed
    if with_text:
        out = out.withColumn("_etexts", element_texts())
    # Only the pending frontier is expanded at each step; finished nodes are set
    # aside. The steps are a loop inside one expression, which each record leaves
    # when it has nothing pending.
    nodes = f"array<{jw.NODE_TYPE}>"
    start = f"named_struct('todo', CAST({jw.root_nodes('_elems', texts, with_types)} AS {nodes}), 'done', CAST(array() AS {nodes}))"
    step = jw.step_expression("acc.todo", with_text, with_types, with_values)
    split = (
        f"transform(array({step}), x -> named_struct('todo', CAST(filter(x, n -> n.c = {jw.PENDING}) AS {nodes}), "
        f"'done', CAST(concat(acc.done, filter(x, n -> n.c <> {jw.PENDING})) AS {nodes})))[0]"
    )
    out = out.withColumn("_steps", F.when(F.col("_elems").isNotNull(), jw.nesting(F.col("_text"))))
    loop = f"aggregate(sequence(0, _steps), {start}, (acc, k) -> IF(size(acc.todo) = 0, acc, {split}), acc -> acc.done)"
    out = out.withColumn("_nodes", F.expr(f"IF(_elems IS NULL, NULL, {loop})"))
    if with_text:
        out = out.drop("_etexts")
    return out.drop("_steps")


def with_collisions(walked: DataFrame) -> DataFrame:
    """Adds ``_collides``: true when some element has two leaves whose names clash."""
    leaf_names = F.expr(
        f"array_distinct(transform(filter(_nodes, x -> x.c IN ({jw.SCALAR}, {jw.NULL}, {jw.JSON_LEAF})), "
        "x -> named_struct('e', x.q[0], 'path', array_join(x.p, '/'), 'low', lower(x.n))))"
    )
    return (
        walked.withColumn("_leafnames", leaf_names)
        .withColumn(
            "_collides",
            F.size("_leafnames")
            > F.size(F.array_distinct(F.transform("_leafnames", lambda x: F.struct(x["e"], x["low"])))),
        )
        .drop("_leafnames")
    )


def prepared(records: DataFrame, value_col: str = "msg_value", with_text: bool = False,
             with_types: bool = False, with_values: bool = True) -> DataFrame:
    """Parse, check and unfold records; unusable ones keep ``_reason`` set.

    ``_reason`` becomes ``name_collision`` for records whose element has two
    leaves whose flat names are equal ignoring case.
    """
    parsed = parse(records, value_col, as_written=True)
    walked = with_collisions(walk(parsed, with_text, with_types, with_values))
    return walked.withColumn(
        "_reason",
        F.when(F.col("_reason").isNull() & F.col("_collides"), F.lit("name_collision")).otherwise(
            F.col("_reason")
        ),
    )


def checked(records: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Records parsed as written, with the ``_reason`` that :func:`prepared` gives but no nodes."""
    parsed = parse(records, value_col, as_written=True).drop("_elems")
    collides = ji.collides(F.when(F.col("_reason").isNull(), F.col("_text")))
    return parsed.withColumn("_reason", F.when(collides, F.lit("name_collision")).otherwise(F.col("_reason")))


def rows(records: DataFrame, value_col: str = "msg_value", max_levels: int | None = None, with_values: bool = True,
         by_element: bool = False) -> DataFrame:
    """Records with their normalized rows, still one Spark row per record.

    Adds ``_reason`` (as :func:`prepared` does) and ``_rows``: ``array<struct<elem, row_no,
    pos, leaves>>``, where ``pos`` holds one position per exploded level and ``leaves`` the
    fields of the row (see :mod:`row_walk`). Unusable records get an empty list.

    With ``max_levels`` only that many array levels are exploded: an array
    found deeper becomes one leaf holding its compact JSON text.

    Names that collide refuse the whole record. With ``by_element`` they refuse the
    element that has them only; its number is listed in ``_refused``.

    Conditions on the rows are folded into expressions rather than applied as filters,
    since a filter would be pushed below the projection that computes them and make it run twice.
    """
    out = parse(records, value_col, as_written=True, empty_arrays=by_element).withColumn("_steps", F.when(F.col("_elems").isNotNull(), jw.nesting(F.col("_text"))))
    text = "CAST(NULL AS STRING)"
    if max_levels is not None:
        out, text = out.withColumn("_etexts", element_texts()), "_etexts[e]"
    walked = rw.rows_of("x", text, "_steps", with_values, max_levels)
    out = out.withColumn("_lists", F.expr(f"IF(_elems IS NULL, NULL, transform(_elems, (x, e) -> {walked}))"))
    # Names collide if an element has more key paths than flat names, ignoring case.
    out = out.withColumn("_refused", F.expr(
        "filter(transform(_lists, (found, e) -> IF(transform(array(flatten(transform(found, r -> r.leaves))), leaves -> "
        "size(array_distinct(transform(leaves, l -> concat(l.p, '|', l.n)))) > "
        "size(array_distinct(transform(leaves, l -> lower(l.n)))))[0], e, NULL)), e -> e IS NOT NULL)"
    ))
    if not by_element:
        collides = F.col("_reason").isNull() & (F.size("_refused") > 0)
        out = out.withColumn("_reason", F.when(collides, "name_collision").otherwise(F.col("_reason"))).drop("_refused")
    kept = "IF(array_contains(_refused, e), array(), found)" if by_element else "found"
    numbered = (
        f"flatten(transform(_lists, (found, e) -> transform({kept}, (r, k) -> "
        "named_struct('elem', e, 'row_no', k, 'pos', r.pos, 'leaves', r.leaves))))"
    )
    out = out.withColumn("_rows", F.expr(f"IF(_reason IS NULL AND _lists IS NOT NULL, {numbered}, array())"))
    return out.drop("_steps", "_lists", "_etexts")
