"""One schema that covers every JSON message of a topic.

Spark does the heavy part: every message is walked and each node is
reduced to ``(topic, type path, kind)`` facts, aggregated with partial
aggregation. Only the distinct facts, whose number is the size of the
schema and not of the data, reach the driver, where they are assembled into
a type string by these rules:

* an object's fields are the union over messages, sorted by name; objects
  that never hold a field are left out;
* integers that fit 64 bits are ``bigint``, larger ones ``decimal(n,0)``
  with ``n`` the largest digit count (at least 20 next to ones that fit); integers of
  over 38 digits count as fractions; fractions are ``double``, and integers mixed
  with fractions too; booleans are ``boolean``, strings ``string``;
* any other mix, and a field that is only ever null, is ``string``;
* arrays are ``array<merged element type>``; an always-empty array is
  ``array<string>``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstream.functions import json_items as ji
from flatstream.operators import messages as msg

_PLAIN = re.compile(r"^[A-Za-z0-9_]+$")


def message_facts(elem: int, message: dict) -> set[tuple]:
    """Type path, kind, digits of a big integer and whether a container holds anything, for each value of a message."""
    found = set()
    for path, value in ji.nodes(message):
        kind, digits = ji.kind_of(value), 0
        if kind == "integer":
            digits = len(ji.text_of(value).removeprefix("-"))
            kind = "fraction" if digits > 38 else kind
            if digits > 38 or -(1 << 63) <= int(ji.text_of(value)) < 1 << 63:
                digits = 0
        found.add((path, kind, digits, isinstance(value, (dict, list)) and len(value) > 0))
    return found


def type_facts(parsed: DataFrame, group: str = "topic") -> DataFrame:
    """Per (group, type path): kinds seen and the widest big integer (in digits)."""
    per = ji.item_rows(parsed, [group], message_facts, "t array<string>, kind string, digits int, nonempty boolean")
    return per.groupBy(group, "t", "kind").agg(
        F.when((F.min("digits") == 0) & (F.max("digits") > 0), F.greatest(F.max("digits"), F.lit(20)))
        .otherwise(F.max("digits")).alias("digits"), F.max(F.col("nonempty").cast("int")).alias("nonempty")
    )


def _name(key: str) -> str:
    return key if _PLAIN.match(key) else "`" + key.replace("`", "``") + "`"


def assemble(facts: list[tuple[tuple[str, ...], str, int, int]]) -> str:
    """Builds the type string of the root object from (type path, kind, digits, nonempty)."""
    by_path: dict[tuple[str, ...], dict[str, tuple[int, int]]] = {}
    for t, kind, digits, nonempty in facts:
        by_path.setdefault(tuple(t), {})[kind] = (digits or 0, nonempty or 0)

    def children(path: tuple[str, ...]) -> list[str]:
        n = len(path)
        return sorted({p[n] for p in by_path if len(p) > n and p[:n] == path and p[n] != "[]"})

    def type_of(path: tuple[str, ...]) -> str | None:
        kinds = {k for k in by_path.get(path, {}) if k != "null"}
        if not kinds:
            return "string"
        if kinds == {"object"}:
            fields = [(c, type_of(path + (c,))) for c in children(path)]
            fields = [(c, t) for c, t in fields if t is not None]
            if not fields:
                return None
            return "struct<" + ",".join(f"{_name(c)}:{t}" for c, t in fields) + ">"
        if kinds == {"array"}:
            elem = path + ("[]",)
            if elem not in by_path or not ({k for k in by_path[elem]} - {"null"}):
                return "array<string>"
            inner = type_of(elem)
            return f"array<{inner if inner is not None else 'string'}>"
        if kinds <= {"integer", "fraction"}:
            if "fraction" in kinds:
                return "double"
            digits = by_path[path]["integer"][0]
            return f"decimal({digits},0)" if digits else "bigint"
        if len(kinds) == 1 and kinds <= {"string", "boolean"}:
            return "boolean" if kinds == {"boolean"} else "string"
        return "string"

    root = type_of(())
    return root if root is not None else "struct<>"


def infer(records: DataFrame, group: str = "topic", value_col: str = "msg_value",
          keep_collisions: bool = True) -> dict[str, str]:
    """Schema type string per group (topic) of the usable messages.

    With ``keep_collisions=False`` messages whose flat names collide are
    left out, so the schema flattens without clashes.
    """
    parsed = msg.parse(records, value_col, as_written=True) if keep_collisions else msg.checked(records, value_col)
    rows = type_facts(parsed, group).collect()
    out: dict[str, list] = {}
    for r in rows:
        out.setdefault(r[group], []).append((tuple(r["t"]), r["kind"], r["digits"], r["nonempty"]))
    return {g: assemble(f) for g, f in out.items()}
