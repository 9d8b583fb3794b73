"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of word shingles, and two are linked when their Jaccard
similarity reaches a threshold. Candidates come from independent random trees:
every node of a tree picks one minwise coordinate, its documents branch by their
value there, and a node that is small enough is compared exhaustively. A pair of
similarity s stays together at a branching with probability s, so dissimilar
documents part quickly and similar ones meet in at least one tree. Trees have a
bounded depth, at which nodes of any size are compared, and there are as many as a
pair at the threshold needs to meet with the wanted probability. Candidate
pairs are then confirmed on their full shingle sets. In a dense group most pairs are
redundant, so each large node first compares its members with one of them, then each
member with the one that looks closest, and only documents that this hasn't connected
are compared pair by pair.

Copies with equal shingle sets are folded into one document before the trees.
Nodes too large for one task branch again in Spark. If they are still too large, there
are two cases. Members of a node that hardly shrinks are mostly near copies of each other.
They are dealt into parts, first with the node's most central members in each, which tie
most of them together. Then every member that isn't in the node's largest group yet meets
all others in some part, so no pair is left out for the node's size. Other nodes hold texts
on one template, most of them less similar than asked for: their documents get deeper
trees, and more of them, as a pair at the threshold then meets in fewer.

Where more pairs look similar than a node has members, the pairs are not listed: the node
only says which members belong to one crowd. A crowd's texts then meet as a whole and are
compared in place, so what is moved grows with the crowd's size and not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import mix, shingles, span_hashes, text_slices, word_spans
from tessera.session import checkpoint, ship_package

#: Minwise values that nodes branch by, and single bytes of others that tell more exactly how similar two documents are.
COORDINATES, DETAILS = 64, 256
#: Share of the pairs at the threshold that meet in a tree.
RECALL = 0.999
#: Largest node that is compared before the last branching, and that one task splits by itself.
LEAF_SIZE, TASK_NODE_SIZE = 24, 4096
#: Branchings in Spark before a node counts as one that doesn't split, and those inside a task.
SPARK_DEPTH, TASK_DEPTH = 3, 3
CENTRES = 4
#: Documents of a large node that are compared with the others at a time.
BLOCK = 256
#: Pairs whose values are compared at a time.
PAIRS_AT_ONCE = 1 << 16
#: Documents on either side of the candidate pairs that are confirmed together.
GROUP_TEXTS = 1000
#: Ways in which the pairs of one group spread when they look up its size.
SALTS = 64
#: Bits that tell which texts are needed; they take at most 8 MB, however many documents there are.
MARKS = 1 << 26

_ODD = mix(np.arange(1, COORDINATES + DETAILS + 1, dtype=np.uint64)) | np.uint64(1)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when ``100 * |A & B| >= min_percent * |A | B|`` over
    their sets of distinct ``shingle_words``-word runs, with A-Z read as a-z. A
    document with fewer words has its whole word sequence as its one shingle; an
    empty or null text has none and is linked with nothing. ``component_id`` is
    the smallest ``doc_id`` reachable over links, and the document of that id is
    the one to keep. Rows with a null ``doc_id`` are left out; other columns of
    ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    sketches = checkpoint(docs.mapInArrow(
        lambda batches: _sketch(batches, shingle_words),
        "doc_id long, n_shingles long, set_a long, set_b long, minwise binary"))
    filled = sketches.where("n_shingles > 0")
    sets = checkpoint(filled.groupBy("n_shingles", "set_a", "set_b").agg(
        F.min("doc_id").alias("rep"), F.first("minwise").alias("minwise")))
    members = _members(sets, min_percent, recall)
    agree = _least_agreement(min_percent, COORDINATES, 4), _least_agreement(min_percent, DETAILS, 3)
    alone = sets.select("rep", F.col("rep").alias("group"))
    groups, tried, links = alone, None, None
    for which in ("central", "closest", "all"):
        near = _pairs(members, sets, groups, agree, which)
        pairs, crowded = near.where("not crowded").select("a", "b"), near.where("crowded")
        if tried:
            pairs = checkpoint(pairs.join(tried, ["a", "b"], "left_anti"))
        if which != "all" or crowded.isEmpty():
            found = checkpoint(_confirm(docs, pairs, shingle_words, min_percent))
        else:
            crowds = checkpoint(connected_components(crowded).select(F.col("node").alias("rep"), F.col("component").alias("node")))
            within = checkpoint(_confirm_crowds(docs, crowds, sets, groups, agree, shingle_words, min_percent))
            found = checkpoint(_confirm(docs, checkpoint(_outside(pairs, crowds)), shingle_words, min_percent)).union(within)
        tried, links = (tried.union(pairs), links.union(found)) if tried else (pairs, found)
        roots = connected_components(links).withColumnRenamed("node", "rep")
        groups = alone.drop("group").join(roots, "rep", "left").select("rep", F.coalesce("component", "rep").alias("group"))
    of_set = sets.drop("minwise").join(roots, "rep", "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component", "rep").alias("component"))
    return sketches.drop("minwise").join(checkpoint(of_set), ["n_shingles", "set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))


def _sketch(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and minwise values of every text's shingle set."""
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            runs, bounds = _shingle_hashes(texts, k)
            n = len(texts)
            for i in range(n):
                runs[bounds[i]:bounds[i + 1]].sort()
            new = np.ones(len(runs), bool)
            new[1:] = runs[1:] != runs[:-1]
            new[bounds[:-1][np.diff(bounds) > 0]] = True
            runs, bounds = runs[new], np.concatenate([[0], np.cumsum(new)])[bounds]
            filled = np.flatnonzero(np.diff(bounds))
            at = bounds[:-1][filled]
            prints, minwise, details = np.zeros((2, n), np.uint64), np.zeros((n, COORDINATES), np.uint32), np.zeros((n, DETAILS), np.uint8)
            if len(filled):
                prints[0, filled] = np.add.reduceat(mix(runs ^ _ODD[0]), at)
                prints[1, filled] = np.add.reduceat(mix(runs ^ _ODD[1]), at)
                for c in range(COORDINATES + DETAILS):
                    least = np.minimum.reduceat(((runs * _ODD[c]) >> np.uint64(32)).astype(np.uint32), at)
                    if c < COORDINATES:
                        minwise[filled, c] = least
                    else:
                        details[filled, c - COORDINATES] = least & 0xFF
            rows = np.hstack([minwise.view(np.uint8), details]).tobytes()
            size = 4 * COORDINATES + DETAILS
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(texts.first, n).cast(pa.int64()), pa.array(np.diff(bounds), pa.int64()),
                pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                pa.array([rows[i * size:(i + 1) * size] for i in range(n)], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "minwise"])


def _shingle_hashes(texts, k: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(texts)
    return shingles(span_hashes(texts.data, starts, ends, lower=True), first, k)


def _minwise(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The minwise values and the bytes of others, a row for each document."""
    values = column.to_pylist()
    rows = np.frombuffer(b"".join(values), np.uint8).reshape(len(values), 4 * COORDINATES + DETAILS)
    return np.ascontiguousarray(rows[:, :4 * COORDINATES]).view(np.uint32), rows[:, 4 * COORDINATES:]


def _branch(nodes: np.ndarray, minwise: np.ndarray) -> np.ndarray:
    """The child node of every row: each node chooses the coordinate that its rows branch by."""
    chosen = (mix(nodes ^ np.uint64(0xC0FFEE)) % np.uint64(COORDINATES)).astype(np.int64)
    return mix(nodes * _ODD[0] + minwise[np.arange(len(nodes)), chosen].astype(np.uint64))


def _paths(batches: Iterator[pa.RecordBatch], trees: int, depth: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        minwise, _ = _minwise(batch.column("minwise"))
        for tree in range(trees):
            nodes, levels = mix(np.full(len(minwise), 1000 * depth + tree, np.uint64)), []
            for _ in range(depth):
                nodes = _branch(nodes, minwise)
                levels.append(pa.array(nodes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("rep"), *levels], ["rep", *(f"n{i}" for i in range(depth))])


def _members(sets: DataFrame, min_percent: int, recall: float) -> DataFrame:
    """``rep, node, size``: the documents of every node, most of which one task can split."""
    placed, depth = [], SPARK_DEPTH
    while True:
        levels, trees = ", ".join(f"n{i} long" for i in range(depth)), _trees(min_percent, recall, depth)
        rows = sets.select("rep", "minwise").mapInArrow(lambda batches, t=trees, d=depth: _paths(batches, t, d), f"rep long, {levels}")
        for level in range(depth):
            sizes = checkpoint(rows.groupBy(F.col(f"n{level}").alias("node")).count().where("count > 1"))
            members = rows.withColumn("node", F.col(f"n{level}")).join(sizes, "node")
            placed.append(members.where(F.col("count") <= TASK_NODE_SIZE).select("rep", "node", F.col("count").alias("size")))
            if sizes.where(F.col("count") > TASK_NODE_SIZE).isEmpty():
                return _together(placed)
            first = F.col("count") if level == 0 else F.col("first")
            rows = checkpoint(members.where(F.col("count") > TASK_NODE_SIZE).withColumn("first", first).withColumn("last", F.col("count")).drop("node", "count"))
        # Of a node of near copies, each branching keeps at least the share that is asked of similar documents.
        hardly_shrinks = F.col("last") >= F.col("first") * (min_percent / 100) ** (depth - 1)
        placed.append(rows.where(hardly_shrinks).select("rep", F.col(f"n{depth - 1}").alias("node"), F.col("last").alias("size")))
        sets = checkpoint(sets.join(rows.where(~hardly_shrinks).select("rep").distinct(), "rep", "left_semi"))
        if sets.isEmpty():
            return _together(placed)
        depth += SPARK_DEPTH


def _together(placed: list[DataFrame]) -> DataFrame:
    for rest in placed[1:]:
        placed[0] = placed[0].unionByName(rest)
    return checkpoint(placed[0])


def _pairs(members: DataFrame, sets: DataFrame, groups: DataFrame, agree: tuple[int, int], which: str) -> DataFrame:
    """Distinct pairs ``a < b`` that meet in a node, look similar enough and are not in one group yet.

    ``crowded`` ones stand for many: they tie all members of a node together that such pairs connect.
    ``which`` are those of a large node's ``central`` member with the others, those of each
    of its members with the ``closest`` other one, or ``all`` of every node.
    """
    if which != "all":  # all pairs of small nodes are compared anyway
        members = members.where(F.col("size") > LEAF_SIZE)
    dealt = _around_centres(members, sets) if which == "central" else _meeting(members.join(groups, "rep"), TASK_NODE_SIZE)
    grouped = dealt.join(sets.select("rep", "minwise").join(groups, "rep"), "rep").repartition("node", "part").sortWithinPartitions("node", "part")
    return checkpoint(grouped.mapInArrow(lambda batches: _compare(batches, agree, which), "a long, b long, crowded boolean").distinct())


def _around_centres(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``rep, node, part``: large nodes are dealt into parts, with the node's central members in every part."""
    whole = members.where(F.col("size") <= TASK_NODE_SIZE).select("rep", "node", F.lit(0).alias("part"))
    members = members.where(F.col("size") > TASK_NODE_SIZE).withColumn("parts", F.ceil(F.col("size") / TASK_NODE_SIZE).cast("int"))
    dealt = members.select("rep", "node", F.pmod(F.xxhash64("rep", "node"), F.col("parts")).cast("int").alias("part"))
    with_values = members.select("rep", "node", "parts").join(sets.select("rep", "minwise"), "rep")
    first = F.conv(F.hex(F.substring("minwise", 1, 4)), 16, 10)
    usual = with_values.groupBy("node", first.alias("value")).agg(
        F.count("*").alias("n"), *(F.min(F.struct(F.xxhash64("rep", F.lit(i)), "rep", "parts")).alias(f"c{i}") for i in range(CENTRES)))
    centres = usual.groupBy("node").agg(F.max_by(F.array(*(f"c{i}" for i in range(CENTRES))), "n").alias("c"))
    centres = centres.select("node", F.explode("c").alias("c")).select(
        F.col("c.rep").alias("rep"), "node", F.explode(F.sequence(F.lit(0), F.col("c.parts") - 1)).alias("part"))
    return whole.union(dealt.union(centres).distinct())


def _meeting(members: DataFrame, part_size: int) -> DataFrame:
    """``rep, node, part``: any two members of a node that are in different groups share a part.

    Nodes in one group are left out. In a node larger than ``part_size``, those outside its largest group
    are dealt into rows and all members into columns, and a part is where a row crosses a column.
    """
    counts = members.groupBy("node", "group").count().groupBy("node").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"), F.sum("count").alias("n"), F.max("count").alias("most")).where("most < n")

    def parts(n: str) -> Column:
        return F.when(F.col("n") > part_size, F.ceil(2 * F.expr(n) / part_size)).otherwise(1).cast("int")

    counts = counts.select("node", "largest", parts("n - most").alias("rows"), parts("n").alias("columns"))
    at = F.xxhash64("rep", "node")
    row, column = F.pmod(at, F.col("rows")).cast("int"), F.pmod(at, F.col("columns")).cast("int")
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: r * F.col("columns") + column)
    across = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: row * F.col("columns") + c)
    both = F.when(F.col("group") == F.col("largest"), down).otherwise(F.array_union(down, across))
    return members.join(counts, "node").select("rep", "node", F.explode(both).alias("part"))


def _trees(min_percent: int, recall: float, depth: int) -> int:
    """Trees with ``depth`` branchings in Spark in which a pair at the threshold meets with probability ``recall`` at least once."""
    meets = min(min_percent / 100, 0.999) ** (depth + TASK_DEPTH)
    return math.ceil(math.log(1 - recall) / math.log1p(-meets))


def _least_agreement(min_percent: int, values: int, deviations: int) -> int:
    """How many of ``values`` minwise values a pair at the threshold has in common, less some standard deviations."""
    s = min_percent / 100
    return max(1, int(values * s - deviations * (values * s * (1 - s)) ** 0.5))


def _compare(batches: Iterator[pa.RecordBatch], agree: tuple[int, int], which: str) -> Iterator[pa.RecordBatch]:
    """Branch whole nodes until they are small, and give the pairs of small nodes that agree enough."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= 8 * TASK_NODE_SIZE:
            table = pa.Table.from_batches(held).combine_chunks()
            node, part = table["node"].to_numpy(), table["part"].to_numpy()
            last = int(np.flatnonzero((node != node[-1]) | (part != part[-1]))[-1]) + 1 if (node[0], part[0]) != (node[-1], part[-1]) else 0
            if last:
                yield from _split(table.slice(0, last), agree, which)
            held = table.slice(last).to_batches()
            rows = len(table) - last
    if rows:
        yield from _split(pa.Table.from_batches(held), agree, which)


def _split(table: pa.Table, agree: tuple[int, int], which: str) -> Iterator[pa.RecordBatch]:
    nodes = mix(table["node"].to_numpy().view(np.uint64) + table["part"].to_numpy().astype(np.uint64))
    reps, groups, (minwise, details) = table["rep"].to_numpy(), table["group"].to_numpy(), _minwise(table["minwise"])

    def similar(i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
        i, j = _similar(i, j, groups, (minwise, details), agree)
        return _pair_rows(reps[i], reps[j])

    for depth in range(TASK_DEPTH + 1):
        order = np.argsort(nodes, kind="stable")
        nodes, reps, groups, minwise, details = nodes[order], reps[order], groups[order], minwise[order], details[order]
        _, start, size = np.unique(nodes, return_index=True, return_counts=True)
        small = np.repeat(size, size) <= LEAF_SIZE
        if which == "central":
            middle = start.copy()
            for i in np.flatnonzero(size > LEAF_SIZE):
                middle[i] += _middle(minwise[start[i]:start[i] + size[i]])
            yield similar(np.repeat(middle, size), np.arange(len(nodes)))
        else:
            for lag in range(1, min(LEAF_SIZE, len(nodes)) if which == "all" else 0):
                at = np.flatnonzero(small[:-lag] & (nodes[:-lag] == nodes[lag:]))
                if not len(at):
                    break
                yield similar(at, at + lag)
            if depth == TASK_DEPTH:
                for i in np.flatnonzero(size > LEAF_SIZE):
                    own = slice(start[i], start[i] + size[i])
                    yield from _pairs_or_crowds(reps[own], groups[own], (minwise[own], details[own]), agree, which == "closest")
        nodes, reps, groups, minwise, details = nodes[~small], reps[~small], groups[~small], minwise[~small], details[~small]
        if not len(nodes) or depth == TASK_DEPTH:
            return
        nodes = _branch(nodes, minwise)


def _similar(i: np.ndarray, j: np.ndarray, groups: np.ndarray, values: tuple[np.ndarray, np.ndarray], agree: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs ``i, j``, those in different groups whose minwise values agree enough."""
    apart = groups[i] != groups[j]
    i, j = i[apart], j[apart]
    for own, least in zip(values, agree, strict=True):
        near = [(own[i[at:at + PAIRS_AT_ONCE]] == own[j[at:at + PAIRS_AT_ONCE]]).sum(axis=1) >= least for at in range(0, len(i), PAIRS_AT_ONCE)]
        i, j = (x[np.concatenate(near)] if near else x for x in (i, j))
    return i, j


def _pair_rows(a: np.ndarray, b: np.ndarray, crowded: bool = False) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(np.full(len(a), crowded))], ["a", "b", "crowded"])


def _pairs_or_crowds(reps: np.ndarray, groups: np.ndarray, values: tuple[np.ndarray, np.ndarray], agree: tuple[int, int], closest: bool) -> Iterator[pa.RecordBatch]:
    """A large node's similar pairs or, if they outnumber its members, a pair of each member with the first one that they connect it to."""
    found, n, root = [], 0, np.arange(len(reps))
    for a, b in _apart(groups, values[0], agree[0], closest):
        a, b = _similar(a, b, groups, values, agree)
        n += len(a)
        if n <= len(reps):
            found.append((a, b))
        while (apart := root[a] != root[b]).any():
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root != root[root]).any():
                root = root[root]
    if n <= len(reps):
        yield from (_pair_rows(reps[a], reps[b]) for a, b in found)
        return
    first = reps.copy()
    np.minimum.at(first, root, reps)
    tied = first[root] != reps
    yield _pair_rows(first[root][tied], reps[tied], crowded=True)


def _apart(groups: np.ndarray, minwise: np.ndarray, agree: int, closest: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a node's members that are in different groups and agree enough, a block at a time: all, or each member's best."""
    _, of, n = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.argsort(of == n.argmax(), kind="stable")  # members of the largest group come last, and need no block of their own
    of, values = of[order], np.ascontiguousarray(minwise[order].T)
    others = len(order) - n.max()
    for first in range(0, others, BLOCK):
        last = min(first + BLOCK, others)
        same = np.zeros((last - first, len(order) - first), np.uint8)
        for value in values:
            same += value[first:last, None] == value[first:]
        same *= np.triu(of[first:last, None] != of[first:], 1)
        if closest:
            a, b = np.arange(last - first), same.argmax(axis=1)
            a, b = a[same[a, b] >= agree], b[same[a, b] >= agree]
        else:
            a, b = np.nonzero(same >= agree)
        yield order[first + a], order[first + b]


def _middle(minwise: np.ndarray) -> int:
    score = np.zeros(len(minwise), np.int64)
    for c in range(0, COORDINATES, 4):
        _, at, n = np.unique(minwise[:, c], return_inverse=True, return_counts=True)
        score += n[at]
    return int(score.argmax())


def _confirm(docs: DataFrame, pairs: DataFrame, k: int, min_percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    Pairs are grouped around common neighbours, so that a text travels once to
    each group that needs it and not once per pair. A large group is dealt out by
    both documents of each pair, the less connected one first, so that the many partners
    of one document spread over the parts and many pairs of few documents stay together.
    """
    both = pairs.union(pairs.select("b", "a"))
    nearest = checkpoint(both.groupBy("a").agg(F.least("a", F.min("b")).alias("near"), F.count("*").alias("n")))
    of_b = nearest.select(F.col("a").alias("b"), F.col("near").alias("near_b"), F.col("n").alias("n_b"))
    grouped = checkpoint(pairs.join(nearest, "a").join(of_b, "b").select(
        "a", "b", F.least("near", "near_b").alias("near"), F.expr("if(n <= n_b, a, b)").alias("leaf"), F.expr("if(n <= n_b, b, a)").alias("hub")))
    # Only large groups need dealing. Their pairs meet the group's size under many salts, so that no task gets them all.
    large = grouped.groupBy("near").agg(*(F.ceil(F.approx_count_distinct(side) / GROUP_TEXTS).alias(f"{side}_parts") for side in ("leaf", "hub")))
    large = large.where("leaf_parts > 1 or hub_parts > 1").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = grouped.withColumn("salt", F.pmod(F.xxhash64("a", "b"), F.lit(SALTS)).cast("int"))
    part = F.pmod(F.xxhash64("leaf"), F.col("leaf_parts")) * F.col("hub_parts") + F.pmod(F.xxhash64("hub"), F.col("hub_parts"))
    parted = salted.join(checkpoint(large), ["near", "salt"], "left").withColumn("part", F.coalesce(part, F.lit(0)).cast("int"))
    ends = parted.select("near", "part", F.explode(F.array(
        F.struct(F.col("a").alias("doc_id"), F.col("b").alias("partner")),
        F.struct(F.col("b").alias("doc_id"), F.lit(None).cast("long").alias("partner")))).alias("e"))
    wanted = ends.groupBy("near", "part", "e.doc_id").agg(F.collect_list("e.partner").alias("partners"))
    texts = wanted.join(_marked(docs, nearest.select("a")), "doc_id").select("near", "part", "doc_id", "partners", "text").repartition("near", "part").sortWithinPartitions("near", "part")
    return texts.mapInArrow(lambda batches: _verify(batches, k, min_percent), "a long, b long")


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with one of the ``ids``, and few others, so that a join with them needn't shuffle all texts.

    Every id sets one bit, and each task gets the bits. Ids that share a bit let some more documents through.
    """
    def mark(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(MARKS))

    marks = ids.select(mark(ids.columns[0]).alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    place = F.bitmap_bit_position(mark("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (place % 8).cast("int")) == 1
    return docs.join(F.broadcast(marks), (F.bitmap_bucket_number(mark("doc_id")) == F.col("bucket")) & is_set, "left_semi")


def _outside(pairs: DataFrame, crowds: DataFrame) -> DataFrame:
    """The pairs that are not in one crowd."""
    of_a, of_b = (crowds.select(F.col("rep").alias(side), F.col("node").alias(f"of_{side}")) for side in ("a", "b"))
    return pairs.join(of_a, "a", "left").join(of_b, "b", "left").where("of_a is null or of_b is null or of_a != of_b").select("a", "b")


def _confirm_crowds(docs: DataFrame, crowds: DataFrame, sets: DataFrame, groups: DataFrame, agree: tuple[int, int], k: int, min_percent: int) -> DataFrame:
    """Links that join the groups of each crowd (``rep, node``), as far as its members' full shingle sets are similar enough."""
    dealt = _meeting(crowds.join(groups, "rep"), 2 * GROUP_TEXTS)
    needed = _marked(docs, crowds.select("rep")).withColumnRenamed("doc_id", "rep")
    texts = dealt.join(sets.select("rep", "minwise").join(groups, "rep"), "rep").join(needed, "rep")
    texts = texts.select("node", "part", "rep", "group", "minwise", "text").repartition("node", "part").sortWithinPartitions("node", "part")
    return texts.mapInArrow(lambda batches: _verify_crowds(batches, agree, k, min_percent), "a long, b long")


def _with_sets(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple]:
    """Every row with its distinct shingles in place of its text, which is the last column."""
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns[:-1]]
        for texts in text_slices(batch.column("text")):
            runs, bounds = _shingle_hashes(texts, k)
            for i in range(len(texts)):
                yield *(c[texts.first + i] for c in columns), np.unique(runs[bounds[i]:bounds[i + 1]])


def _link_rows(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _verify(batches: Iterator[pa.RecordBatch], k: int, min_percent: int) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(_with_sets(batches, k), itemgetter(0, 1)):
        sets, partners = {}, {}
        for _, _, doc, others, found in rows:
            sets[doc] = found
            if others:
                partners[doc] = others
        yield _link_rows([(a, b) for a, others in partners.items() for b in others if b in sets and _reaches(sets[a], sets[b], min_percent)])


def _verify_crowds(batches: Iterator[pa.RecordBatch], agree: tuple[int, int], k: int, min_percent: int) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(_with_sets(batches, k), itemgetter(0, 1)):
        members = {row[2]: row[3:] for row in rows}
        reps, (of, minwise, sets) = list(members), zip(*members.values(), strict=True)
        groups, values, links = np.array(of), _minwise(pa.array(minwise, pa.binary())), []
        for a, b in _apart(groups, values[0], agree[0], closest=False):
            for i, j in zip(*(x.tolist() for x in _similar(a, b, groups, values, agree)), strict=True):
                if groups[i] != groups[j] and _reaches(sets[i], sets[j], min_percent):
                    groups[groups == groups[j]] = groups[i]  # one link is enough to join two groups
                    links.append((reps[i], reps[j]))
        yield _link_rows(links)


def _reaches(a: np.ndarray, b: np.ndarray, min_percent: int) -> bool:
    if 100 * min(len(a), len(b)) < min_percent * max(len(a), len(b)):
        return False
    if len(a) > len(b):
        a, b = b, a
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= min_percent * (len(a) + len(b) - common)
