"""The trie of conversations that begin alike, and what sharing their beginnings saves.

Every turn becomes a fixed number of bytes, so a conversation is a path of bytes, and
sorted paths have those that begin alike next to each other. Each pair of neighbours
is an edge as deep as their common beginning. Taking the edges from the deepest up,
union-find joins conversations to components, and every join makes a node where
paths part. This is done in each partition of the sorted paths. Only nodes that hold
a partition's first or last path may go on in the next partition. They are handed on
as paths of their own, with what hangs below them added up, and are joined in the
same way in one more step, which takes a few short rows from each partition.

A conversation's path takes 20 bytes a turn and lies in one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.mixing import word_count
from tessera.llm.rows import batches_of, rows_of, spread_by
from tessera.session import checkpoint, ship_package

#: Bytes of a turn in a path: a digest of its role and text, and its number of words.
TURN = np.dtype([("digest", "V16"), ("words", ">i4")])
PATHS = pa.schema([("conv_id", pa.int64()), ("path", pa.binary())])
DISTINCT = pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.string())])
NODES = pa.schema([*((c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
                   ("ends_sha256", pa.string()), ("path", pa.binary()), ("above", pa.string())])
NO_ENDS = hashlib.sha256().hexdigest()


@dataclass(slots=True)
class Branch:
    """A node where paths part or end, with sums over the nodes below it.

    An open one may have more below it in other partitions; it is left out of the sums of those above.
    """

    path: bytes
    depth: int
    conv_id: int
    n_convs: int
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str | None = None
    is_open: bool = False
    parent: Branch | None = None

    def take(self, other: Branch) -> None:
        """Add another branch of the same path."""
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends

    def own_path(self) -> bytes:
        return self.path[:self.depth * TURN.itemsize]

    def leaves(self) -> int:
        return self.n_leaves if self.n_children else 1

    def saved_from(self, depth: int) -> np.ndarray:
        """Words saved in this node's subtree and in the nodes above it, for each from ``depth`` down to it."""
        words = np.frombuffer(self.path, TURN, self.depth - depth + 1, (depth - 1) * TURN.itemsize)["words"].astype(np.int64)
        return self.saved + (self.n_convs - 1) * np.cumsum(words[::-1])[::-1]

    def hang(self, parent: Branch) -> None:
        """Put this node, below which all is done, under a higher one."""
        self.parent = parent
        if self.is_open:
            parent.is_open = True
            parent.conv_id = min(parent.conv_id, self.conv_id)
            return
        saved = int(self.saved_from(parent.depth + 1)[0]) if self.n_convs > 1 else 0
        parent.take(Branch(b"", 0, self.conv_id, self.n_convs, 1, self.leaves(), saved))


def common_depth(a: bytes, b: bytes) -> int:
    """Number of turns with which both paths begin."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // TURN.itemsize
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differ.argmax()) // TURN.itemsize


def join_paths(branches: list[Branch]) -> list[Branch]:
    """The branches given, whose paths are sorted and distinct, and those where they part, up to the root."""
    found, top, group = list(branches), list(branches), list(range(len(branches)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    shared = [common_depth(a.path, b.path) for a, b in pairwise(branches)]
    for i in sorted(range(len(shared)), key=shared.__getitem__, reverse=True):
        left, right = find(i), find(i + 1)
        if top[left].depth > shared[i]:
            found.append(Branch(top[left].path, shared[i], top[left].conv_id, 0))
            top[left].hang(found[-1])
            top[left] = found[-1]
        top[right].hang(top[left])
        group[right] = left
    if branches and top[find(0)].depth:
        found.append(Branch(branches[0].path, 0, branches[0].conv_id, 0))
        top[find(0)].hang(found[-1])
    return found


def _nodes(branches: list[Branch], named: bool = False) -> Iterator[tuple]:
    """Rows of ``NODES``: open branches with their paths, and all nodes from each other branch up to the next.

    Nodes below an open branch name it by a digest of its path. If ``named``, nodes where paths part have their paths, too.
    """
    for b in join_paths(branches):
        if b.is_open:
            yield b.conv_id, b.depth, None, b.n_convs, b.n_children, b.n_leaves, b.saved, b.ends, b.own_path(), None
            continue
        first = b.parent.depth + 1 if b.parent else 0
        saved = b.saved_from(first).tolist() if b.n_convs > 1 and first else [b.saved] * (b.depth - first + 1)
        for depth, words in enumerate(saved, first):
            parent, above, last = b.conv_id, None, depth == b.depth
            if depth == first:
                parent = b.parent and b.parent.conv_id
                above = hashlib.md5(b.parent.own_path()).hexdigest() if b.parent and b.parent.is_open else None
            yield (b.conv_id, depth, parent, b.n_convs, b.n_children if last else 1, b.leaves(), words,
                   b.ends if last and b.ends else NO_ENDS, b.own_path() if last and named else None, above)


def _partition_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    branches = [Branch(path, len(path) // TURN.itemsize, conv_id, n, ends=ends) for path, conv_id, n, ends in rows_of(batches)]
    for b in branches[:1] + branches[-1:]:
        b.is_open = True
    return batches_of(_nodes(branches), NODES)


def _joined_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return batches_of(_nodes([Branch(path, len(path) // TURN.itemsize, *rest) for path, *rest in rows_of(batches)], named=True), NODES)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = groupby(rows_of(batches), itemgetter(0))
    return batches_of(((conv_id, b"".join(turn for _, turn in rows if turn)) for conv_id, rows in groups), PATHS, at_once=1000)


def _distinct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each path once, with its smallest conversation, their number and the digest of their ids."""

    def first(rows: Iterator[tuple]) -> tuple:
        _, conv_id, path = next(rows)
        ends, n = hashlib.sha256(str(conv_id).encode()), 1
        for _, other, _ in rows:
            ends.update(f",{other}".encode())
            n += 1
        return path, conv_id, n, ends.hexdigest()

    return batches_of((first(rows) for _, rows in groupby(rows_of(batches), itemgetter(0))), DISTINCT, at_once=1000)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out. Turns are
    taken in order of ``turn``, nulls first, and those of equal number by role and a
    digest of the text; a null role or text counts as empty. ``conversations`` may name more
    conversations by ``conv_id``, for those without turns.

    A node is named by ``conv_id``, the smallest that begins with it, and ``depth``, its
    number of turns; ``parent_conv_id`` and ``depth - 1`` name the node above.
    ``n_convs`` counts the conversations that begin with it, ``n_children`` the nodes
    right below, ``n_leaves`` those in its subtree without any below.
    ``saved_tokens`` adds up, over its subtree, the words of each node's last turn for
    all its conversations but one. ``ends_sha256`` is the digest of the ids of the
    conversations that end there, in order, with commas between.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    element = F.concat(F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))), F.unhex(F.lpad(F.hex(word_count(text)), 8, "0")))
    rows = turns.select("conv_id", "turn", element.alias("element"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = (rows.repartition(spread_by("conv_id")).sortWithinPartitions("conv_id", "turn", "element").select("conv_id", "element")
             .mapInArrow(_paths, _ddl(PATHS)).select(F.md5("path").alias("digest"), "conv_id", "path"))
    distinct = paths.repartition("digest").sortWithinPartitions("digest", "conv_id").mapInArrow(_distinct_paths, _ddl(DISTINCT))
    parts = checkpoint(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_partition_nodes, _ddl(NODES)))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    border = parts.where("path IS NOT NULL").groupBy("path").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends"))
    joined = border.repartition(1).sortWithinPartitions("path").mapInArrow(_joined_nodes, _ddl(NODES))
    names = joined.where("path IS NOT NULL").select(F.md5("path").alias("above"), F.col("conv_id").alias("named"))
    inner = parts.where("path IS NULL")
    below = inner.where("above IS NOT NULL").join(names, "above").withColumn("parent_conv_id", F.col("named"))
    result = [f.name for f in NODES][:8]
    return inner.where("above IS NULL").select(result).union(below.select(result)).union(joined.select(result))


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)
