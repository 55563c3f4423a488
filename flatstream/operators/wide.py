"""Operators on typed, wide DataFrames (one column per field).

These are the schema-driven building blocks: the plan is derived from the
DataFrame's schema on the driver and expressed with built-in column
expressions, so Catalyst sees one ``Project`` or ``Generate`` per step and
no data leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flat_name(path: list[str]) -> str:
    """Column name of a leaf: its key path joined with ``_``; dots become ``_``."""
    return "_".join(p.replace(".", "_") for p in path)


def _leaves(dtype: T.DataType, path: list[str], stop_at_arrays: bool):
    """(path, type, under_array) for every leaf of a schema, depth first."""
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            yield from _leaves(f.dataType, path + [f.name], stop_at_arrays)
    elif (
        isinstance(dtype, T.ArrayType)
        and isinstance(dtype.elementType, T.StructType)
        and not stop_at_arrays
    ):
        for p, t, _ in _leaves(dtype.elementType, [], True):
            yield path + p, T.ArrayType(t), True
    else:
        yield path, dtype, False


def _get(col: Column, path: list[str]) -> Column:
    for p in path:
        col = col.getField(p)
    return col


def flatten(df: DataFrame, keep_arrays: bool = False, exclude: list[str] | None = None) -> DataFrame:
    """Flattens struct columns into path-named leaf columns in one ``select``.

    Leaves under an array of structs become parallel arrays (one per leaf)
    unless ``keep_arrays``, which stops at every array. Two paths that
    flatten to names equal ignoring case raise an error naming both.
    """
    exclude = set(exclude or [])
    cols, seen = [], {}
    for field in df.schema.fields:
        if field.name in exclude:
            cols.append(F.col(_quote(field.name)))
            continue
        for path, _, under in _leaves(field.dataType, [field.name], keep_arrays):
            name = flat_name(path)
            key = name.lower()
            if key in seen:
                raise ValueError(f"flattened names collide: {seen[key]!r} and {'.'.join(path)!r}")
            seen[key] = ".".join(path)
            if under:
                # The first array of structs on the path: take the leaf from every element.
                for i in range(1, len(path)):
                    head = _get(F.col(_quote(path[0])), path[1:i])
                    if isinstance(_type_at(df.schema[path[0]].dataType, path[1:i]), T.ArrayType):
                        cols.append(F.transform(head, _getter(path[i:])).alias(name))
                        break
            else:
                cols.append(_get(F.col(_quote(path[0])), path[1:]).alias(name))
    return df.select(*cols)


def _getter(path: list[str]):
    def get(e: Column) -> Column:
        return _get(e, path)

    return get


def _type_at(dtype: T.DataType, path: list[str]) -> T.DataType:
    for p in path:
        dtype = dtype[p].dataType
    return dtype


def struct_children(df: DataFrame, name: str) -> DataFrame:
    """Expands one struct column by one level into its direct fields."""
    dtype = df.schema[name].dataType
    if not isinstance(dtype, T.StructType):
        return df.select([c for c in df.columns if c != name])
    others = [F.col(_quote(c)) for c in df.columns if c != name]
    return df.select(*others, *[F.col(_quote(name)).getField(f.name).alias(f.name) for f in dtype.fields])


def select_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Keeps only scalar columns (``kind='scalar'``) or only array columns (``'array'``)."""
    want_array = kind == "array"
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType) == want_array]
    return df.select(*[_quote(c) for c in cols])


def zip_explode(df: DataFrame, arrays: list[str], align: str = "longest", pos: str = "pos",
                keep_empty: bool = True) -> DataFrame:
    """Explodes sibling arrays side by side, by position, not as a cross product.

    ``align='longest'`` gives ``max(1, longest)`` rows per input row (shorter
    and null arrays pad with null; ``keep_empty=False`` drops rows whose
    arrays are all empty); ``align='shortest'`` cuts to the shortest array,
    a null array counting as empty. Other columns repeat on every row and the
    array columns keep their names and places.
    """
    sizes = [F.coalesce(F.size(F.col(_quote(a))), F.lit(0)) for a in arrays]
    if align == "shortest":
        n = F.least(*sizes) if len(sizes) > 1 else sizes[0]
    else:
        longest = F.greatest(*sizes) if len(sizes) > 1 else sizes[0]
        n = F.greatest(F.lit(1), longest) if keep_empty else longest
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    exploded = df.withColumn("_zip_pos", F.explode(positions))
    cols = []
    for c in df.columns:
        if c in arrays:
            cols.append(F.try_element_at(F.col(_quote(c)), F.col("_zip_pos") + 1).alias(c))
        else:
            cols.append(F.col(_quote(c)))
    return exploded.select(*cols, F.col("_zip_pos").alias(pos))


def explode_column(df: DataFrame, name: str, pos: str | None = "position", outer: bool = False) -> DataFrame:
    """Explodes one array column in place; null and empty arrays drop the row unless ``outer``."""
    gen = F.posexplode_outer if outer else F.posexplode
    others = [F.col(_quote(c)) for c in df.columns if c != name]
    out = df.select(*others, gen(F.col(_quote(name))).alias("_p", "_v"))
    cols = [F.col(_quote(c)) if c != name else F.col("_v").alias(name) for c in df.columns]
    if pos:
        cols.append(F.col("_p").alias(pos))
    return out.select(*cols)


def explode_each(df: DataFrame, keys: list[str], arrays: list[str] | None = None) -> dict[str, DataFrame]:
    """One table per array column: the keys, the position and the element."""
    arrays = arrays or [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
    return {
        a: explode_column(df.select(*[_quote(k) for k in keys], _quote(a)), a)
        for a in arrays
    }


def align_by_position(left: DataFrame, right: DataFrame, keys: list[str], position: str = "position",
                      how: str = "inner") -> DataFrame:
    """Lines up two tables on their keys and element position (inner or full outer)."""
    on = [*keys, position]
    return left.join(right, on=on, how=how)


def row_index(df: DataFrame, partition_by: list[str], order_by: list[str], name: str = "index") -> DataFrame:
    """A 0-based index within each partition key, in a fixed order."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w) - 1)


def _relaxed(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _relaxed(f.dataType), True, f.metadata) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_relaxed(dtype.elementType), dtype.containsNull)
    if isinstance(dtype, T.MapType):
        return T.MapType(dtype.keyType, _relaxed(dtype.valueType), dtype.valueContainsNull)
    return dtype


def relax_nullability(df: DataFrame) -> DataFrame:
    """Marks every column and nested struct field nullable; values are untouched.

    ``when(c.isNotNull(), c)`` makes a top-level column nullable; the cast
    relaxes nested fields. Array element nullability is kept.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(_quote(f.name))
        cols.append(F.when(c.isNotNull(), c.cast(_relaxed(f.dataType))).alias(f.name))
    return df.select(*cols)


def _coerced(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _coerced(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.IntegerType):
        return T.StringType()
    if isinstance(dtype, T.ShortType):
        return T.IntegerType()
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return T.DateType()
    return dtype


def coerce_types(df: DataFrame, rename: dict[str, str] | None = None) -> DataFrame:
    """int -> text, short -> int, timestamp -> date (UTC), through structs, not arrays.

    Each rule applies once: a short becomes an int, not text.
    """
    rename = rename or {}
    cols = []
    for f in df.schema.fields:
        c = F.col(_quote(f.name))
        name = rename.get(f.name, f.name)
        if isinstance(f.dataType, T.TimestampType):
            # Calendar date in UTC whatever the session time zone.
            cols.append(F.date_from_unix_date(F.floor(F.unix_micros(c) / 86_400_000_000).cast("int")).alias(name))
        elif isinstance(f.dataType, (T.IntegerType, T.ShortType, T.TimestampNTZType, T.StructType)):
            cols.append(c.cast(_coerced(f.dataType)).alias(name))
        else:
            cols.append(c.alias(name))
    return df.select(*cols)
