"""The trie of conversation beginnings: which first turns are shared, and what that saves.

Every conversation is a path of turns. Sorting the paths puts the members of each trie node
side by side, so each range of the sort order builds its part of the trie with a stack, in
one pass. Only nodes on the border of two ranges have members in several of them. These
form the skeleton: the trie of what neighbouring ranges' border paths share. It is sent to
all tasks, which give partial counts for its nodes and final ones for all others. Every
count is a sum or a minimum over ranges, so one small aggregation completes the skeleton,
also where a third of all conversations begin or are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humeur.llm.tables import keep
from humeur.session import checkpoint_root

TURN_BYTES = 24
"""A turn in a path: 16 bytes digest of role and text, and 8 bytes length of the text."""

ROWS = 20_000
"""Nodes that a task returns at a time."""

PART = ("border int, parent_border int, parent_conv_id bigint, conv_id bigint, depth bigint, n_convs bigint, "
        "n_children bigint, n_leaves bigint, saved_bytes bigint, ends array<bigint>")


def turn_paths(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, and ``path``, its turns as one binary value.

    Turns are ordered by ``turn``, null first; equal numbers by role, then by digest, so
    repeated rows stand side by side and count as turns of their own. A null role or text is
    empty. Rows without ``conv_id`` are left out. Texts themselves are not shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    length = F.lpad(F.hex(F.octet_length(text).cast("bigint")), 16, "0")
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"),
                            F.concat(digest, length).alias("record")).alias("entry"))
    ordered = F.transform(F.array_sort(F.collect_list("entry")), lambda entry: entry["record"])
    return turns.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def shared_turns(one: bytes, other: bytes) -> int:
    """How many first turns two paths have in common."""
    size = min(len(one), len(other))
    if one[:size] == other[:size]:
        return size // TURN_BYTES
    at = 0
    while one[at:at + TURN_BYTES] == other[at:at + TURN_BYTES]:
        at += TURN_BYTES
    return at // TURN_BYTES


Skeleton = dict[int, tuple[list[int], list[int]]]
"""Range -> numbers of the nodes that it shares with the range before and the one after,
from the root down."""


def skeleton_of(borders: list[tuple[int, bytes, bytes]]) -> Skeleton:
    """Number the shared nodes. ``borders`` has (range, first path, last path) in order."""
    chain, shared, count = [0], b"", 1
    before: dict[int, list[int]] = {borders[0][0]: []} if borders else {}
    after: dict[int, list[int]] = {borders[-1][0]: []} if borders else {}
    for (left, _, last), (right, first, _) in pairwise(borders):
        depth = shared_turns(last, first)
        known = shared_turns(shared, first[:depth * TURN_BYTES])
        shared = first[:depth * TURN_BYTES]
        chain = chain[:known + 1] + list(range(count, count + depth - known))
        count += depth - known
        after[left] = before[right] = chain
    return {number: (before[number], after[number]) for number in before}


@dataclass(slots=True)
class _Node:
    depth: int
    size: int
    begins: bool
    """Whether its first member is in this range."""
    border: int | None = None
    members: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    parted: bool = False
    ends: list[int] = field(default_factory=list)
    waiting: list[tuple] = field(default_factory=list)
    """Finished children that still lack this node's smallest member."""


class _Range:
    """Builds one range's part of the trie from its paths in sort order."""

    def __init__(self, before: list[int], after: list[int]):
        self._before, self._after = before, after
        self._open: list[_Node] = []
        self._last = b""
        self.rows: list[tuple] = []

    def add(self, conv_id: int, path: bytes) -> None:
        first = not self._open
        shared = -1 if first else shared_turns(self._last, path)
        while len(self._open) > shared + 1:
            self._close(going_on=False)
        for depth in range(shared + 1, len(path) // TURN_BYTES + 1):
            size = int.from_bytes(path[depth * TURN_BYTES - 8:depth * TURN_BYTES], "big") if depth else 0
            known = first and depth < len(self._before)
            node = _Node(depth, size, begins=not known, border=self._before[depth] if known else None)
            if depth == 0 and self._after:
                node.border = 0
            self._open.append(node)
        self._open[-1].ends.append(conv_id)
        self._last = path

    def finish(self) -> None:
        for node, border in zip(self._open, self._after, strict=False):
            node.border = border
        while self._open:
            self._close(going_on=len(self._open) <= len(self._after))

    def _close(self, going_on: bool) -> None:
        """Complete the deepest open node and add its counts to its parent's."""
        node = self._open.pop()
        node.members += len(node.ends)
        if node.ends:
            node.least = node.ends[0] if node.least is None else min(node.least, node.ends[0])
        if not node.parted and not going_on:
            node.leaves = 1
        node.saved += (node.members - node.begins) * node.size
        own = None if node.border is not None else node.least
        self.rows += [(child[0], node.border, own, *child[1:]) for child in node.waiting]
        row = (node.border, node.least, node.depth, node.members, node.children, node.leaves, node.saved, node.ends)
        if not self._open:
            self.rows.append((row[0], None, None, *row[1:]))
            return
        parent = self._open[-1]
        parent.parted = True
        parent.members += node.members
        parent.least = node.least if parent.least is None else min(parent.least, node.least)
        parent.children += node.begins
        parent.leaves += node.leaves
        parent.saved += node.saved
        if parent.border is not None:
            self.rows.append((row[0], parent.border, None, *row[1:]))
        else:
            parent.waiting.append(row)


def _build_ranges(skeleton: Skeleton, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None

        def ready() -> pa.RecordBatch:
            rows, part.rows = part.rows, []
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, schema.types, strict=True)],
                                              schema=schema)

        for batch in batches:
            for number, conv_id, path in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if part is None:
                    part = _Range(*skeleton[number])
                part.add(conv_id, path)
                if len(part.rows) >= ROWS:
                    yield ready()
        if part is not None:
            part.finish()
            yield ready()

    return run


@dataclass(frozen=True)
class PrefixTrie:
    nodes: DataFrame
    """One row per node: ``conv_id``, its smallest member, and ``depth``, which together name
    it; ``parent_conv_id`` (root: null); ``n_convs``, conversations that begin with its turns;
    ``n_children``; ``n_leaves``, childless nodes in its subtree; ``saved_bytes``, the text
    bytes that storing its subtree's shared turns once saves."""
    ends: DataFrame
    """The conversations that end at a node: ``conv_id`` and ``depth`` of the node, and
    ``ends``, their ids in ascending order. A node may have several rows, one per range of
    the sort order; their ids don't overlap. Nodes where none ends have no row."""


def build_trie(paths: DataFrame) -> PrefixTrie:
    """The trie of all conversations in ``paths`` (see ``turn_paths``).

    Conversations without turns end at the root. Without conversations there are no nodes.
    The driver holds two paths per range, and numbers for the nodes that ranges share.
    """
    spark = paths.sparkSession
    checkpoint_root(spark)
    ordered = (paths.select("conv_id", "path").repartitionByRange("path", "conv_id")
               .sortWithinPartitions("path", "conv_id").checkpoint()
               .select(F.spark_partition_id().alias("number"), "conv_id", "path"))
    borders = ordered.groupBy("number").agg(F.min("path"), F.max("path")).collect()
    skeleton = skeleton_of(sorted((number, bytes(first), bytes(last)) for number, first, last in borders))
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "array<bigint>": pa.list_(pa.int64())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (entry.split() for entry in PART.split(", "))])
    parts = keep(ordered.mapInArrow(_build_ranges(skeleton, schema), PART), "trie")

    border = (parts.where("border IS NOT NULL").groupBy("border")
              .agg(F.max("parent_border").alias("parent_border"), F.min("conv_id").alias("conv_id"),
                   F.max("depth").alias("depth"), *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes"))))
    named = border.select(F.col("border").alias("known"), F.col("conv_id").alias("smallest"))
    nodes = (parts.where("border IS NULL").drop("ends")
             .unionByName(border.withColumn("parent_conv_id", F.lit(None).cast("bigint")))
             .join(named, F.col("parent_border") == F.col("known"), "left")
             .select("conv_id", "depth", F.coalesce("parent_conv_id", "smallest").alias("parent_conv_id"),
                     "n_convs", "n_children", "n_leaves", "saved_bytes"))
    ends = (parts.where("size(ends) > 0").join(named, F.col("border") == F.col("known"), "left")
            .select(F.coalesce("smallest", "conv_id").alias("conv_id"), "depth", "ends"))
    return PrefixTrie(nodes, ends)
