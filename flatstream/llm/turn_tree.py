"""The tree of shared openings of conversations.

Conversations are sorted by their turns, so that those with a common opening stand side by
side. How many turns two neighbours share is an edge between them. Every task takes the
edges of its run of conversations from the longest opening to the shortest and joins the
two sides of each (union-find): a join makes the node where the conversations part.

The nodes on the border of two tasks, the openings shared across it, are few. Every task
reports its part of them; the parts are sums and minima and are merged by opening.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstream.llm.store import small_side, stored
from flatstream.plans.common import work_dir

#: Conversations whose numbers differ in the last two digits only belong to one family.
FAMILY = 100
#: The most turns that a conversation takes over from the first of its family, plus 1.
SHARED = 6
#: Bytes of a turn in a path: 12 of a digest of role and text, 4 of the text's length.
TURN = 16
#: Turns that one task handles, about.
AT_ONCE = 500_000
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
        "ends_sha256 string, opening binary, parent_opening binary, run int, ends string")
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_code(role: Column, text: Column) -> Column:
    """Role and text of a turn as 32 hexadecimal digits that end with the text's length."""
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.md5(whole.cast("binary")), 1, 24), F.lpad(F.hex(F.length(text)), 8, "0"))


def rebuilt(turns: DataFrame) -> DataFrame:
    """Each conversation with the first turns of its family's first one in place of its own.

    Returns ``conv_id`` and ``path``: its turns in order, ``TURN`` bytes each. Only codes of
    turns are shuffled, once: a family's conversations meet in one task.
    """
    first = F.col("conv_id") - F.col("conv_id") % FAMILY
    text = lambda c: F.coalesce(turns[c].cast("string"), F.lit(""))
    codes = turns.select(turns["conv_id"].cast("bigint").alias("conv_id"), turns["turn"].alias("turn"), turn_code(text("role"), text("text")).alias("code"))
    own = F.transform(F.sort_array(F.collect_list(F.struct("turn", "code"))), lambda t: t["code"])
    family = Window.partitionBy("family")
    heads = F.max(F.when(F.col("conv_id") == F.col("family"), F.slice("own", 1, SHARED - 1))).over(family)
    number = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % SHARED).cast("int")
    path = F.concat(F.slice(F.coalesce("head", F.array().cast("array<string>")), F.lit(1), "shared"),
                    F.slice("own", F.col("shared") + 1, F.greatest(F.size("own"), F.lit(1))))
    return (codes.withColumn("family", first).repartition("family").groupBy("family", "conv_id").agg(own.alias("own"))
            .select("conv_id", "own", heads.alias("head"), number.alias("shared"))
            .select("conv_id", F.unhex(F.array_join(path, "")).alias("path")))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // TURN
    differ = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return int(differ.argmax()) // TURN


def border_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last path of a run."""
    first = last = None
    for batch in batches:
        if len(batch):
            run, paths = batch.column(0)[0].as_py(), batch.column(2)
            first, last = first or (run, paths[0].as_py()), paths[-1].as_py()
    if first:
        yield pa.RecordBatch.from_arrays([pa.array([first[0]], pa.int32()), pa.array([first[1]], pa.binary()), pa.array([last], pa.binary())], names=["run", "first", "last"])


class Node:
    """An opening where conversations part or end, within one run."""

    __slots__ = ("depth", "path", "first", "last", "n_convs", "least", "n_children", "n_leaves", "saved", "alone", "parent")

    def __init__(self, depth: int, path: int, n_convs: int = 0, least: int | None = None, n_leaves: int = 0) -> None:
        self.depth, self.path, self.first, self.last = depth, path, path, path
        self.n_convs, self.least, self.n_children, self.n_leaves, self.saved = n_convs, least, 0, n_leaves, 0
        self.alone = n_convs > 0  # no conversation that goes on from here is known yet
        self.parent: Node | None = None


class Forest:
    """The openings of one run of sorted conversations: different paths, each with its conversations.

    ``before`` and ``after`` are the turns that the first and the last path share with the
    neighbouring runs, -1 at the ends of the table. What an earlier run has, its last path
    and all openings of that, is not counted again as a child or a first text.
    """

    def __init__(self, paths: list[bytes], ids: list[list[int]], before: int, after: int) -> None:
        self.paths, self.ids, self.before, self.after = paths, ids, before, after
        sizes = [len(p) // TURN for p in paths]
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        lengths = np.frombuffer(b"".join(paths), ">u4")[TURN // 4 - 1::TURN // 4]
        self.characters = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        self.nodes = [Node(size, i, len(own), own[0], 1) for i, (size, own) in enumerate(zip(sizes, ids))]
        if after == sizes[-1]:
            self.nodes[-1].n_leaves = 0  # the next run has it again, or goes on from it
        self.join_neighbours()

    def join_neighbours(self) -> None:
        """Union-find over neighbours, those with the most turns in common first."""
        shared = np.fromiter(map(shared_turns, self.paths, self.paths[1:]), np.int64, len(self.paths) - 1)
        above, top = list(range(len(self.paths))), list(self.nodes)

        def find(i: int) -> int:
            while above[i] != i:
                above[i] = i = above[above[i]]
            return i

        for edge in np.argsort(-shared, kind="stable").tolist():
            left, right = find(edge), find(edge + 1)
            parting = top[left]
            if parting.depth != shared[edge]:
                parting = Node(int(shared[edge]), edge)
                self.nodes.append(parting)
                self.hang(top[left], parting)
            self.hang(top[right], parting)
            above[right], top[left] = left, parting
        self.root = top[find(0)]
        if self.root.depth:
            child, self.root = self.root, Node(0, 0)
            self.nodes.append(self.root)
            self.hang(child, self.root)

    def hang(self, child: Node, parent: Node) -> None:
        """Adds a finished node to the one it branches off from."""
        if parent.alone:
            parent.n_leaves, parent.alone = 0, False
        child.parent = parent
        parent.first, parent.last = min(parent.first, child.first), max(parent.last, child.last)
        parent.least = child.least if parent.least is None else min(parent.least, child.least)
        parent.n_convs += child.n_convs
        parent.n_leaves += child.n_leaves
        parent.n_children += not (child.first == 0 and self.before > parent.depth)
        parent.saved += int(self.saved(child.saved, child.n_convs, child.path, child.first, child.depth, parent.depth + 1))

    def saved(self, below, n_convs, path, first, node_depth, depth):
        """Characters saved from an opening down: each text counts once less than it has conversations."""
        at, end = self.starts[path], self.characters[self.starts[path] + node_depth]
        counted = np.where(first == 0, np.minimum(self.before, node_depth), 0)
        return below + n_convs * (end - self.characters[at + depth - 1]) - (end - self.characters[at + np.maximum(depth - 1, counted)])

    def table(self, run: int) -> pa.RecordBatch:
        """Every opening of the run: those between a node and its parent belong to the same conversations."""
        nodes = [n for n in self.nodes if n is not self.root]
        column = lambda get, of: np.fromiter(map(get, of), np.int64, len(of))
        fields = {f: column(lambda n: getattr(n, f), nodes) for f in Node.__slots__[:-2]}
        parents = [n.parent for n in nodes]
        above = column(lambda n: n.depth, parents)
        row = np.repeat(np.arange(len(nodes)), fields["depth"] - above)
        depth = np.arange(len(row)) - np.repeat(np.cumsum(fields["depth"] - above) - fields["depth"], fields["depth"] - above) + 1
        each = {f: values[row] for f, values in fields.items()}
        is_top, is_node = depth == above[row] + 1, depth == each["depth"]
        up = lambda f: np.where(is_top, column(lambda n: getattr(n, f), parents)[row], each[f])
        earlier = (each["first"] == 0) & (self.before > depth)
        saved = self.saved(each["saved"], each["n_convs"], each["path"], each["first"], each["depth"], depth)

        # The root has no text and no parent.
        root, last = self.root, len(self.paths) - 1
        with_root = lambda values, value: np.append(values, value).astype(np.int64)
        depths = with_root(depth, 0)
        opening = self.border(with_root(each["first"], root.first), with_root(each["last"], root.last), depths)
        parent_opening = self.border(with_root(up("first"), 1), with_root(up("last"), -1), depths - 1)
        hashes, ends = [NO_ENDS] * len(depths), [None] * len(depths)
        for i, node in zip(np.flatnonzero(np.append(is_node, True)).tolist(), [*(nodes[k] for k in row[is_node]), root]):
            if len(self.paths[node.first]) == node.depth * TURN:  # conversations end here
                ids = ",".join(map(str, self.ids[node.first]))
                hashes[i], ends[i] = hashlib.sha256(ids.encode()).hexdigest(), ids if opening[i].is_valid else None
        parent = pa.array(with_root(up("least"), 0), mask=np.append(np.zeros(len(row), bool), True))
        return pa.RecordBatch.from_arrays([
            pa.array(with_root(each["least"], root.least)), pa.array(depths), parent, pa.array(with_root(each["n_convs"], root.n_convs)),
            pa.array(with_root(np.where(is_node, each["n_children"], 1 - earlier), root.n_children)), pa.array(with_root(each["n_leaves"], root.n_leaves)),
            pa.array(with_root(saved, root.saved)), pa.array(hashes), opening, parent_opening, pa.array(np.full(len(depths), run, np.int32)), pa.array(ends, pa.string()),
        ], names=[part.split()[0] for part in NODE.split(", ")])

    def border(self, first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> pa.Array:
        """Digests of the openings that a neighbouring run has too; null for all others."""
        digests = []
        for path, size in ((self.paths[0], self.before), (self.paths[-1], self.after)):
            digest = hashlib.md5()
            for at in range(size + 1):
                digests.append(digest.digest())
                digest.update(path[at * TURN:(at + 1) * TURN])
        left = (first == 0) & (depth <= self.before) & (depth >= 0)
        right = (last == len(self.paths) - 1) & (depth <= self.after) & (depth >= 0)
        return pa.array(digests, pa.binary()).take(pa.array(np.where(left, depth, self.before + 1 + depth), mask=~(left | right)))


def forest_batches(borders: dict[int, tuple[int, int]]):
    """The openings of each run; all conversations of the run are held at once."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, paths, ids = None, [], []
        for batch in batches:
            for number, conv_id, path in zip(*(c.to_pylist() for c in batch.columns)):
                run = number
                if paths and paths[-1] == path:
                    ids[-1].append(conv_id)
                else:
                    paths.append(path)
                    ids.append([conv_id])
        if paths:
            yield Forest(paths, ids, *borders[run]).table(run)
    return work


def end_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of lists of ids that come in parts, the parts of one list after each other."""
    parts = ((o, e) for batch in batches for o, e in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
    for opening, own in groupby(parts, key=lambda part: part[0]):
        digest = hashlib.sha256()
        for i, (_, ids) in enumerate(own):
            digest.update((b"," if i else b"") + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([opening], pa.binary()), pa.array([digest.hexdigest()])], names=["opening", "ends_sha256"])


def opening_tree(turns: DataFrame, at_once: int = AT_ONCE) -> DataFrame:
    """Every opening that conversations share, as a node of a tree.

    ``turns`` has ``conv_id`` (never null), ``turn``, ``role`` and ``text``. Turns are ordered by
    number, null first; equal numbers by a digest of role and text, and repeated rows all count.
    Null roles and texts are empty. The first turns of each conversation are replaced by those
    of the first one of its family (see :func:`rebuilt`).

    Returns one row per opening of ``depth`` turns, from the root without any: ``conv_id``, the
    smallest conversation that has it, ``parent_conv_id`` of the opening one turn shorter,
    ``n_convs``, ``n_children`` and ``n_leaves`` below it, ``saved_tokens`` (characters that need
    not be kept again, summed over the subtree) and ``ends_sha256`` of the conversations that end
    there. An empty table gives no rows; other columns are not read.
    """
    spark = turns.sparkSession
    work_dir(spark)
    paths = stored(rebuilt(turns), "paths")
    size = paths.agg(F.sum(F.length("path") + TURN)).first()[0] or 0
    runs = max(spark.sparkContext.defaultParallelism, size // (TURN * at_once) + 1)
    ordered = paths.repartitionByRange(runs, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    ordered = ordered.select(F.spark_partition_id().alias("run"), "conv_id", "path").checkpoint()

    # What neighbouring runs share: two numbers per run, read one run at a time.
    borders, before, previous = {}, -1, None
    for r in ordered.mapInArrow(border_batches, "run int, first binary, last binary").orderBy("run").toLocalIterator():
        if previous is not None:
            shared = shared_turns(bytes(previous.last), bytes(r.first))
            borders[previous.run], before = (before, shared), shared
        previous = r
    if previous is not None:
        borders[previous.run] = (before, -1)

    found = stored(ordered.mapInArrow(forest_batches(borders), NODE), "openings")
    on_border = F.col("opening").isNotNull()
    ends = found.filter(on_border & F.col("ends").isNotNull()).select("opening", "run", "ends").repartition("opening").sortWithinPartitions("opening", "run")
    ends = ends.select("opening", "ends").mapInArrow(end_batches, "opening binary, ends_sha256 string")
    merged = found.filter(on_border).groupBy("opening", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in SUMS), F.max("parent_opening").alias("parent_opening"))
    merged = stored(merged.join(ends, "opening", "left").fillna(NO_ENDS, ["ends_sha256"]), "border-openings")

    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    nodes = found.filter(~on_border).select(*columns, "parent_opening")
    nodes = nodes.unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(*columns, "parent_opening"))
    above = small_side(merged.select(F.col("opening").alias("parent_opening"), F.col("conv_id").alias("above")))
    return nodes.join(above, "parent_opening", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(*columns)
