"""Walk JSON documents inside Spark expressions.

A message is parsed once into a VARIANT. Its tree is then unfolded with
built-in higher-order functions (``transform``, ``filter``, ``flatten``), one
container level per step, into a flat array of *nodes* that stays inside the
message's own row. Nothing leaves the JVM, nothing is shuffled, and every
message is handled on its own, so the result never depends on how the data is
partitioned or batched.

A node is a struct with these fields:

``n``  flat name: keys joined with ``_``, dots inside keys turned into ``_``
``p``  key path: the keys from the message root down to the node
``q``  index vector: one array position per array crossed on the way down;
       the first entry is the message's element number (``elem``)
``c``  class, see the constants below
``v``  the VARIANT value, kept only while the node is still to be expanded
``s``  text of a scalar: strings as written, numbers and booleans as JSON text
``y``  kind of a scalar: ``string``, ``integer``, ``fraction`` or ``boolean``
``l``  number of elements or fields of a container
``j``  compact JSON text in message key order (only when text is requested)
``t``  type path: keys, with ``[]`` for each array level crossed (only when
       requested), the address of the node in the inferred schema
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PENDING = 0
SCALAR = 1
NULL = 2
ARRAY = 3
OBJECT = 4
JSON_LEAF = 5

NODE_TYPE = (
    "struct<n:string,p:array<string>,q:array<int>,c:int,v:variant,"
    "s:string,y:string,l:int,j:string,t:array<string>>"
)

# Integers beyond 64 bits become DECIMAL(p,0) with p > 18 in a VARIANT; a
# DECIMAL(p,0) with p <= 18 can only come from a number written with a
# fraction part, such as 30.0.
_BIG_INTEGER = r"^DECIMAL\\((19|[23][0-9]),0\\)$"

# Numbers are parsed as strings that begin with this mark, so that they keep
# their text. It is U+FFFF, which is no character and occurs in no text.
MARK = "\uffff"
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?=\s*+(?:[,\]}]|$))"


def with_marked_numbers(text: Column) -> Column:
    """JSON text with every number outside strings as a marked string.

    A number that JSON doesn't allow stays as it is, and so does all that follows it:
    the parser refuses such texts.
    """
    before = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    return F.regexp_replace(text, f"{before}({_NUMBER})", f'$1"{MARK}$2"')


def written_text(x: str) -> str:
    """SQL for the text of a scalar read from a message with marked numbers."""
    return f"transform(array({x}), tx -> IF(startswith(tx, '{MARK}'), substr(tx, 2), tx))[0]"


def float_text(x: str) -> str:
    """SQL turning a double's Java text into JSON text as Python writes it.

    Positional form is used for decimal exponents from -4 to 15, scientific
    form otherwise (``1e-05``, ``1.5e+16``, ``5e-324``). Digits are the
    shortest that read back as the same double: a text of 16 or more digits
    is replaced by the shortest rounding to 15, 16 or 17 digits that reads
    back equal.
    """
    sig = "length(regexp_replace(regexp_replace(substring_index(fx, 'E', 1), '[-.]', ''), '^0+', ''))"
    # Subnormal numbers are written with too few or too many digits, so every
    # length is tried for them.
    subnormal = "abs(CAST(fx AS DOUBLE)) < 2.2250738585072014E-308 AND CAST(fx AS DOUBLE) <> 0"
    lengths = f"IF({subnormal}, sequence(0, 16), array(14, 15, 16))"
    candidates = f"transform({lengths}, k -> format_string(concat('%.', k, 'e'), CAST(fx AS DOUBLE)))"
    src = (
        f"IF({sig} >= 16 OR ({subnormal}), coalesce(upper(try_element_at(filter({candidates}, c -> "
        "CAST(c AS DOUBLE) = CAST(fx AS DOUBLE)), 1)), fx), fx)"
    )
    digits = (
        "IF(regexp_replace(replace(r.m, '.', ''), '^0+|0+$', '') = '', '0', "
        "regexp_replace(replace(r.m, '.', ''), '^0+|0+$', ''))"
    )
    # Decimal exponent of the first significant digit of a mantissa written d.ddd or 0.000ddd.
    exponent = (
        "r.e + IF(instr(r.m, '.') = 0, length(r.m), instr(r.m, '.') - 1) - 1 "
        "- IF(r.m RLIKE '^0\\.', length(regexp_extract(r.m, '^0\\.(0*)', 1)) + 1, 0)"
    )
    positional = (
        "CASE WHEN z.e >= 0 THEN IF(length(z.d) <= z.e + 1, concat(rpad(z.d, z.e + 1, '0'), '.0'), "
        "concat(substr(z.d, 1, z.e + 1), '.', substr(z.d, z.e + 2))) "
        "ELSE concat('0.', repeat('0', -z.e - 1), z.d) END"
    )
    scientific = (
        "concat(substr(z.d, 1, 1), IF(length(z.d) > 1, concat('.', substr(z.d, 2)), ''), 'e', "
        "IF(z.e < 0, '-', '+'), IF(abs(z.e) < 10, '0', ''), CAST(abs(z.e) AS STRING))"
    )
    body = (
        f"transform(array(named_struct('neg', startswith(s, '-'), "
        "'m', regexp_replace(substring_index(s, 'E', 1), '^-', ''), "
        "'e', IF(instr(s, 'E') = 0, 0, CAST(substring_index(s, 'E', -1) AS INT)))), r -> "
        f"transform(array(named_struct('neg', r.neg, 'd', {digits}, 'e', {exponent})), z -> "
        "concat(IF(z.neg, '-', ''), CASE WHEN z.d = '0' THEN '0.0' "
        f"WHEN z.e >= -4 AND z.e < 16 THEN {positional} ELSE {scientific} END))[0])[0]"
    )
    return f"transform(array({x}), fx -> transform(array({src}), s -> {body})[0])[0]"


def scalar_text(v: str) -> str:
    """SQL for the text of a scalar VARIANT ``v``: strings as written, numbers
    and booleans as JSON text (null for JSON null and containers)."""
    inner = (
        "CASE WHEN sch = 'VOID' OR sch RLIKE '^(OBJECT|ARRAY)' THEN NULL "
        "WHEN (sch RLIKE '^DECIMAL' AND NOT sch RLIKE '" + _BIG_INTEGER + "') OR sch = 'DOUBLE' "
        f"THEN {float_text('CAST(try_variant_get(sv, ' + chr(39) + '$' + chr(39) + ', ' + chr(39) + 'double' + chr(39) + ') AS STRING)')} "
        "ELSE try_variant_get(sv, '$', 'string') END"
    )
    return f"transform(array({v}), sv -> transform(array(schema_of_variant(sv)), sch -> {inner})[0])[0]"


def _node(n, p, q, c, v="NULL", s="NULL", y="NULL", l="NULL", j="NULL", t="z.x.t"):
    return (
        f"named_struct('n', {n}, 'p', {p}, 'q', {q}, 'c', {c}, "
        f"'v', CAST({v} AS VARIANT), 's', CAST({s} AS STRING), "
        f"'y', CAST({y} AS STRING), 'l', CAST({l} AS INT), 'j', CAST({j} AS STRING), "
        f"'t', CAST({t} AS array<string>))"
    )


def root_nodes(elems: str, texts: str | None = None, with_types: bool = False) -> str:
    """Initial node array: one pending node per message element.

    ``elems`` is an ``array<variant>`` expression (the objects of a record),
    ``texts`` an optional ``array<string>`` expression with their JSON texts.
    """
    j = "try_element_at(" + texts + ", i + 1)" if texts else "NULL"
    root = _node(
        n="''",
        p="CAST(array() AS array<string>)",
        q="array(i)",
        c=PENDING,
        v="e",
        j=j,
        t="array()" if with_types else "NULL",
    )
    return f"transform({elems}, (e, i) -> {root})"


def _expand_step(nodes: str, with_text: bool, with_types: bool = False, with_values: bool = True) -> str:
    """One unfolding step: every node (all pending) is replaced by what it holds."""
    if with_text:
        annotate = (
            f"transform({nodes}, x -> named_struct('x', x, "
            "'m', try_variant_get(x.v, '$', 'map<string,variant>'), "
            "'a', try_variant_get(x.v, '$', 'array<variant>')))"
        )
        typed = (
            f"transform({annotate}, z -> named_struct('x', z.x, 'm', z.m, 'a', z.a, "
            "'mt', IF(z.m IS NOT NULL, from_json(z.x.j, 'map<string,string>'), NULL), "
            "'at', IF(z.a IS NOT NULL, from_json(z.x.j, 'array<string>'), NULL)))"
        )
    else:
        typed = (
            f"transform({nodes}, x -> named_struct('x', x, "
            "'m', try_variant_get(x.v, '$', 'map<string,variant>'), "
            "'a', try_variant_get(x.v, '$', 'array<variant>')))"
        )
    key = "replace(e.key, '.', '_')"
    obj_child = _node(
        n=f"IF(z.x.n = '', {key}, concat(z.x.n, '_', {key}))",
        p="concat(z.x.p, array(e.key))",
        q="z.x.q",
        c=PENDING,
        v="e.value",
        j="try_element_at(z.mt, e.key)" if with_text else "NULL",
        t="concat(z.x.t, array(e.key))" if with_types else "NULL",
    )
    arr_child = _node(
        n="z.x.n",
        p="z.x.p",
        q="concat(z.x.q, array(i))",
        c=PENDING,
        v="e",
        j="try_element_at(z.at, i + 1)" if with_text else "NULL",
        t="concat(z.x.t, array('[]'))" if with_types else "NULL",
    )
    obj_mark = _node("z.x.n", "z.x.p", "z.x.q", OBJECT, l="size(z.m)", j="z.x.j")
    arr_mark = _node("z.x.n", "z.x.p", "z.x.q", ARRAY, l="size(z.a)", j="z.x.j")
    # Numbers are marked strings; only true and false are no strings by now.
    kind = (f"CASE WHEN startswith(tx, '{MARK}') THEN IF(tx RLIKE '[.eE]', 'fraction', 'integer') "
            "WHEN tx IN ('true', 'false') AND schema_of_variant(z.x.v) = 'BOOLEAN' THEN 'boolean' ELSE 'string' END")
    text = f"IF(startswith(tx, '{MARK}'), substr(tx, 2), tx)"
    scalar_json = f"IF(startswith(tx, '{MARK}'), substr(tx, 2), to_json(z.x.v))" if with_text else "NULL"
    scalar = _node("z.x.n", "z.x.p", "z.x.q", SCALAR, s=text, y=kind, j=scalar_json)
    null_leaf = _node("z.x.n", "z.x.p", "z.x.q", NULL, j="'null'" if with_text else "NULL")
    if with_values:
        leaf = (f"IF(is_variant_null(z.x.v), array({null_leaf}), "
                f"transform(array(try_variant_get(z.x.v, '$', 'string')), tx -> {scalar}))")
    else:
        # Structure only: a scalar's kind and text are not read.
        bare = _node("z.x.n", "z.x.p", "z.x.q", SCALAR)
        leaf = f"array(IF(is_variant_null(z.x.v), {null_leaf}, {bare}))"
    return (
        f"flatten(transform({typed}, z -> CASE "
        f"WHEN z.m IS NOT NULL THEN concat(array({obj_mark}), "
        f"transform(map_entries(z.m), e -> {obj_child})) "
        f"WHEN z.a IS NOT NULL THEN concat(array({arr_mark}), "
        f"transform(z.a, (e, i) -> {arr_child})) "
        f"ELSE {leaf} END))"
    )


def step_expression(nodes: str, with_text: bool = False, with_types: bool = False,
                    with_values: bool = True) -> str:
    """Expand an array of pending nodes by one level (children come out pending).

    ``with_values=False`` reads structure only: scalar leaves get no text or
    kind, which is all that row positions, counts and name checks need.
    """
    return _expand_step(nodes, with_text, with_types, with_values)


def nesting(text: Column) -> Column:
    """How deep the containers of a JSON text are nested, counted over its brackets."""
    no_strings = F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"', "")
    brackets = F.split(F.regexp_replace(no_strings, r"[^\[\]{}]++", ""), "")
    opened = lambda at, b: at["now"] + F.when(b.isin("{", "["), 1).when(b.isin("}", "]"), -1).otherwise(0)
    count = lambda at, b: F.struct(opened(at, b).alias("now"), F.greatest(at["most"], at["now"] + 1).alias("most"))
    return F.aggregate(brackets, F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), count)["most"]


_SURROGATE_PAIR = r"\\u[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}"

def json_text(col: str) -> Column:
    """Compact JSON text of column ``col`` written as the message would be.

    Marked numbers become numbers again. The JSON writer escapes characters beyond the
    Basic Multilingual Plane as UTF-16 surrogate pairs (``\\uD83D\\uDE42``); they are decoded back.
    """
    text = F.regexp_replace(F.expr(col), f'"{MARK}([^"]*+)"', "$1")
    pairs = F.array_distinct(F.regexp_extract_all(text, F.lit(_SURROGATE_PAIR), 0))

    def put_back(acc, m):
        raw = F.unhex(F.concat(F.substring(m, 3, 4), F.substring(m, 9, 4)))
        return F.replace(acc, m, F.decode(raw, "UTF-16BE"))

    return F.when(F.instr(text, "\\u") > 0, F.aggregate(pairs, text, put_back)).otherwise(text)
