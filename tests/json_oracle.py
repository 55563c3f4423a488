"""Brute-force, message-at-a-time versions of the normalization rules.

These walk each message with Python's json module, one message at a time, and
serve as the independent answer the Spark jobs are checked against.
"""

from __future__ import annotations

import json
import re

SPACE = re.compile(r"^[\s\x1c-\x1f\x85   -     　]+|"
                   r"[\s\x1c-\x1f\x85   -     　]+$")


def _no_dupes(pairs):
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def parse(value):
    """(reason, elements): reason is None for a usable record."""
    if value is None:
        return "null_value", None
    text = SPACE.sub("", value)
    if text == "":
        return "blank", None
    try:
        doc = json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_reject_constant)
    except ValueError:
        return "bad_json", None
    if isinstance(doc, dict):
        return None, [doc]
    if isinstance(doc, list) and doc and all(isinstance(e, dict) for e in doc):
        return None, doc
    return "not_object", None


def scalar_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def compact(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def flat(keys):
    return "_".join(k.replace(".", "_") for k in keys)


def leaf_paths(doc):
    """(key path, flat name) of every scalar or null leaf, array levels ignored."""
    out = set()

    def go(v, keys):
        if isinstance(v, dict):
            for k, c in v.items():
                go(c, keys + [k])
        elif isinstance(v, list):
            for c in v:
                go(c, keys)
        else:
            out.add(("/".join(keys), flat(keys)))

    go(doc, [])
    return out


def collisions(doc):
    paths = sorted(leaf_paths(doc))
    pairs = []
    for i, (pa, na) in enumerate(paths):
        for pb, nb in paths[i + 1:]:
            if pa != pb and na.lower() == nb.lower():
                pairs.append((min(pa, pb), max(pa, pb), na.lower()))
    return pairs


def normalize(doc, max_levels=None):
    """Rows of one message: list of (pos, {flat name: text}) in row order."""

    def split(node, keys, scal, arrs, level):
        for k, v in node.items():
            kk = keys + [k]
            if isinstance(v, dict):
                split(v, kk, scal, arrs, level)
            elif isinstance(v, list):
                if max_levels is not None and level >= max_levels:
                    scal[flat(kk)] = compact(v)
                else:
                    arrs.append((kk, v))
            elif v is not None:
                scal[flat(kk)] = scalar_text(v)

    def rows(scal, arrs, pos, level):
        if not arrs:
            return [(pos, scal)]
        n = max([1] + [len(a) for _, a in arrs])
        out = []
        for i in range(n):
            s2 = dict(scal)
            a2 = []
            for kk, a in arrs:
                if i >= len(a):
                    continue
                e = a[i]
                if isinstance(e, dict):
                    split(e, kk, s2, a2, level + 1)
                elif isinstance(e, list):
                    if max_levels is not None and level + 1 >= max_levels:
                        s2[flat(kk)] = compact(e)
                    else:
                        a2.append((kk, e))
                elif e is not None:
                    s2[flat(kk)] = scalar_text(e)
            out.extend(rows(s2, a2, pos + [i], level + 1))
        return out

    scal, arrs = {}, []
    split(doc, [], scal, arrs, 0)
    return rows(scal, arrs, [], 0)


def normalize_records(records, max_levels=None):
    """records: iterable of (topic, partition, offset, value), copies removed.

    Returns (leaf rows, position rows, rejects).
    """
    leaves, positions, rejects = [], [], []
    for topic, part, off, value in records:
        reason, elems = parse(value)
        if reason is None and any(collisions(e) for e in elems):
            reason = "name_collision"
        if reason is not None:
            rejects.append((topic, part, off, reason, value))
            continue
        for elem, doc in enumerate(elems):
            for row_no, (pos, vals) in enumerate(normalize(doc, max_levels)):
                positions.append((topic, part, off, elem, row_no, tuple(pos)))
                for path, v in vals.items():
                    leaves.append((topic, part, off, elem, row_no, path, v))
    return leaves, positions, rejects


# ---- flattening without exploding ----------------------------------------------

def _struct_leaves(node, keys):
    """Leaves of an object reached through objects only: (keys, value)."""
    for k, v in node.items():
        kk = keys + [k]
        if isinstance(v, dict):
            yield from _struct_leaves(v, kk)
        else:
            yield kk, v


def flatten_structs_only(doc):
    """{flat name: text} with arrays kept whole."""
    out = {}
    for kk, v in _struct_leaves(doc, []):
        if v is None:
            continue
        out[flat(kk)] = compact(v) if isinstance(v, list) else scalar_text(v)
    return out


def _entry_text(v):
    return "null" if v is None else compact(v)


def flatten_messages(doc):
    """[(flat name, text, is_array, entries or None)] as flatten_messages defines."""
    out = []
    for kk, v in _struct_leaves(doc, []):
        name = flat(kk)
        if isinstance(v, list):
            if any(isinstance(e, dict) for e in v) and all(e is None or isinstance(e, dict) for e in v):
                subs = {}
                for i, e in enumerate(v):
                    for sk_, sv in _struct_leaves(e or {}, []):
                        subs.setdefault(flat(kk + sk_), {})[i] = sv
                for sub, by_pos in subs.items():
                    entries = [by_pos.get(i) for i in range(len(v))]
                    text = "[" + ",".join(_entry_text(e) for e in entries) + "]"
                    out.append((sub, text, True, entries))
            else:
                out.append((name, compact(v), True, list(v)))
        elif v is not None:
            out.append((name, scalar_text(v), False, None))
    return out


def element_text(e):
    if e is None:
        return None
    if isinstance(e, (dict, list)):
        return compact(e)
    return scalar_text(e)


def expand_struct(doc, name):
    node = doc.get(name)
    if not isinstance(node, dict):
        return []
    return [(k, scalar_text(v) if not isinstance(v, (dict, list)) else compact(v))
            for k, v in node.items() if v is not None]


def usable(records):
    """(topic, partition, offset, elem, doc) of records normalize_messages uses."""
    for topic, part, off, value in records:
        reason, elems = parse(value)
        if reason is None and any(collisions(e) for e in elems):
            reason = "name_collision"
        if reason is None:
            for elem, doc in enumerate(elems):
                yield topic, part, off, elem, doc
