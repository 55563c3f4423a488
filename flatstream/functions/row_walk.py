"""Rows of nested JSON, built inside one Spark expression.

A message starts as one row that holds all of its fields. Each step takes every
unfinished row and either looks into its objects or, once none is left, explodes
the arrays that it has found side by side: one new row per position. A new row
takes over the finished fields of the row it came from and one element of each
array, so no row ever searches the rest of the message.

A row is a struct of:

``pos``     the array position taken at each exploded level
``todo``    fields not looked at yet: flat name ``n``, key path ``p`` (null for the
            message itself), value ``v`` and, if wanted, its JSON text ``j``
``arrays``  arrays found so far: name, path, elements ``a`` and their texts ``t``
``leaves``  finished fields: name, path, class ``c`` (see :mod:`json_walk`) and text ``s``
"""

from __future__ import annotations

from flatstream.functions import json_walk as jw

LEAVES = "array<struct<n:string,p:string,c:int,s:string>>"
TODO = "array<struct<n:string,p:string,v:variant,j:string>>"
ARRAYS = "array<struct<n:string,p:string,a:array<variant>,t:array<string>>>"
ROWS = f"array<struct<pos:array<int>,todo:{TODO},arrays:{ARRAYS},leaves:{LEAVES}>>"


def _look_into(with_values: bool, max_levels: int | None) -> str:
    """The row ``r`` with its fields sorted into objects' fields, arrays and leaves."""
    with_text = max_levels is not None
    typed = ("transform(r.todo, x -> named_struct('x', x, 'm', try_variant_get(x.v, '$', 'map<string,variant>'), "
             "'a', try_variant_get(x.v, '$', 'array<variant>')))")
    key = "replace(e.key, '.', '_')"
    fields = (
        "flatten(transform(filter(typed, z -> z.m IS NOT NULL), z -> transform("
        f"array({'from_json(z.x.j, ' + chr(39) + 'map<string,string>' + chr(39) + ')' if with_text else 'NULL'}), texts -> "
        f"transform(map_entries(z.m), e -> named_struct('n', IF(z.x.p IS NULL, {key}, concat(z.x.n, '_', {key})), "
        "'p', IF(z.x.p IS NULL, e.key, concat(z.x.p, '/', e.key)), 'v', e.value, "
        f"'j', {'try_element_at(texts, e.key)' if with_text else 'CAST(NULL AS STRING)'})))[0]))"
    )
    exploded = "z.a IS NOT NULL" + (f" AND size(r.pos) < {max_levels}" if with_text else "")
    arrays = (
        f"transform(filter(typed, z -> {exploded}), z -> named_struct('n', z.x.n, 'p', z.x.p, 'a', z.a, "
        f"'t', {'from_json(z.x.j, ' + chr(39) + 'array<string>' + chr(39) + ')' if with_text else 'CAST(NULL AS array<string>)'}))"
    )
    text = jw.written_text("try_variant_get(z.x.v, '$', 'string')") if with_values else "CAST(NULL AS STRING)"
    kind = f"IF(is_variant_null(z.x.v), {jw.NULL}, {jw.SCALAR})"
    if with_text:
        kind = f"IF(z.a IS NOT NULL, {jw.JSON_LEAF}, {kind})"
        text = f"IF(z.a IS NOT NULL, z.x.j, {text})"
    leaves = (
        f"transform(filter(typed, z -> z.m IS NULL AND NOT ({exploded})), z -> named_struct('n', z.x.n, 'p', z.x.p, 'c', {kind}, 's', {text}))"
    )
    return (f"transform(array({typed}), typed -> named_struct('pos', r.pos, 'todo', {fields}, "
            f"'arrays', concat(r.arrays, {arrays}), 'leaves', concat(r.leaves, {leaves})))")


def _explode() -> str:
    """One row per position of the longest array of ``r``, at least one."""
    return (
        "transform(sequence(0, greatest(1, array_max(transform(r.arrays, a -> size(a.a)))) - 1), i -> named_struct("
        "'pos', concat(r.pos, array(i)), "
        "'todo', filter(transform(r.arrays, a -> IF(size(a.a) > i, named_struct('n', a.n, 'p', a.p, 'v', a.a[i], 'j', a.t[i]), NULL)), a -> a IS NOT NULL), "
        f"'arrays', CAST(array() AS {ARRAYS}), 'leaves', r.leaves))"
    )


def rows_of(message: str, text: str, steps: str, with_values: bool = True, max_levels: int | None = None) -> str:
    """SQL for the finished rows of one message, in the order of their positions.

    ``message`` is its VARIANT, ``text`` its JSON text (read only with ``max_levels``: arrays
    below that many exploded levels stay whole) and ``steps`` a number that its nesting
    cannot exceed. Steps that are left over when all rows are finished cost nothing.
    """
    start = (f"named_struct('rows', CAST(array(named_struct('pos', CAST(array() AS array<int>), 'todo', array(named_struct("
             f"'n', '', 'p', CAST(NULL AS STRING), 'v', {message}, 'j', {text})), 'arrays', array(), 'leaves', array())) AS {ROWS}), 'live', true)")
    step = (f"flatten(transform(acc.rows, r -> CASE WHEN size(r.todo) > 0 THEN {_look_into(with_values, max_levels)} "
            f"WHEN size(r.arrays) > 0 THEN {_explode()} ELSE array(r) END))")
    live = "exists(rows, r -> size(r.todo) > 0 OR size(r.arrays) > 0)"
    return (f"aggregate(sequence(1, 2 * {steps} + 1), {start}, (acc, k) -> IF(acc.live, "
            f"transform(array({step}), rows -> named_struct('rows', rows, 'live', {live}))[0], acc), acc -> acc.rows)")
