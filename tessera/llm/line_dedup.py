"""Removing passages that repeat anywhere in a corpus, with DataFrame functions only.

Chunks begin at lines that the text itself chooses: of every two neighbouring lines,
the one with the smaller hash. A chunk is as many lines from there on as together have
``CHUNK`` characters, so a passage is cut alike in every document, whatever
stands around it. Chunks whose bytes repeat are removed from all places but the first, and
with them the lines before and after that are the same there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a chunk; a line of that length is a chunk of its own.
CHUNK = 150
#: Lines before and after a repeated chunk that are compared, too. More of them hold another chunk.
AROUND = 16


def remove_repeated_passages(docs: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``n_lines, n_removed_lines``.

    Of each passage the place with the smallest ``doc_id``, and the first in that
    document, stays. A null text stays null and has no lines; a text of which
    every line repeats becomes empty. ``docs`` needs a unique ``doc_id`` and
    ``text``; its other columns stay, apart from any named like the added ones.
    Rows of null ``doc_id`` are left as they are.
    """
    docs = docs.drop("n_lines", "n_removed_lines")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    chunks = texts.select("doc_id", F.explode(_with(_lines(), lambda lines: _chunks(lines, chunk))).alias("c")).select("doc_id", "c.*")
    repeated = chunks.groupBy("hash").count().where("count > 1").select("hash")
    suspects = chunks.join(repeated, "hash").groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("chunks"))
    passages = texts.join(suspects, "doc_id").select("doc_id", F.explode(_with(_lines(), lambda lines: F.transform(
        "chunks", lambda c: F.struct(c["first"].alias("first"), c["n"].alias("n"), _text(lines, c["first"], c["n"]).alias("passage"),
                                     _before(lines, c["first"]).alias("before"), _after(lines, c["first"] + c["n"]).alias("after"))))).alias("c"))
    passages = passages.select("doc_id", "c.*")
    kept = passages.groupBy("passage").agg(F.min(F.struct("doc_id", "first", "before", "after")).alias("kept"), F.count("*").alias("count")).where("count > 1")
    repeats = passages.join(kept, "passage").where(F.struct("doc_id", "first") != F.struct("kept.doc_id", "kept.first"))
    begin = F.col("first") - _same(F.col("before"), F.col("kept.before"))
    end = F.col("first") + F.col("n") - 1 + _same(F.col("after"), F.col("kept.after"))
    removed = repeats.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence(begin, end)))).alias("_removed"))
    # With the same filter as above, Spark moves the texts to their ids once for both joins.
    out = docs.where("doc_id is not null").join(removed, "doc_id", "left").unionByName(docs.where("doc_id is null"), allowMissingColumns=True)
    rest = _with(_lines(), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_removed"), lambda i: F.get(lines, i)), "\n"))
    return out.withColumns({
        "text": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(rest),
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines())),
        "n_removed_lines": F.coalesce(F.array_size("_removed"), F.lit(0)),
    }).drop("_removed")


def _lines() -> Column:
    return F.split("text", "\n", -1)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _text(lines: Column, first: Column, n: Column) -> Column:
    return F.array_join(F.slice(lines, first + 1, n), "\n")


def _before(lines: Column, first: Column) -> Column:
    """Hashes of the lines before one, the nearest first."""
    n = F.least(first, F.lit(AROUND))
    return F.transform(F.reverse(F.slice(lines, first - n + 1, n)), lambda line: F.xxhash64(line))


def _after(lines: Column, end: Column) -> Column:
    return F.transform(F.slice(lines, end + 1, AROUND), lambda line: F.xxhash64(line))


def _same(a: Column, b: Column) -> Column:
    """With how many equal values two arrays begin."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1)


def _chunks(lines: Column, chunk: int) -> Column:
    """Position, line count and hash of every chunk."""

    def starts(hashes: Column) -> Column:
        lower = F.transform(F.sequence(F.lit(0), F.greatest(F.size(lines) - 2, F.lit(0))),
                            lambda i: F.when(F.get(hashes, i + 1) < F.get(hashes, i), i + 1).otherwise(i))
        return F.array_union(lower, F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.length(F.get(lines, i)) >= chunk))

    def count(lengths: Column, first: Column) -> Column:
        """Lines from ``first`` on that together have ``chunk`` characters, 0 if the text ends before."""
        so_far = F.aggregate(F.slice(lengths, first + 1, chunk), F.struct(F.lit(0).alias("size"), F.lit(0).alias("n")), lambda seen, length: F.when(
            seen["size"] < chunk, F.struct((seen["size"] + length).alias("size"), (seen["n"] + 1).alias("n"))).otherwise(seen))
        return _with(so_far, lambda seen: F.when(seen["size"] >= chunk, seen["n"]).otherwise(0))

    firsts = _with(F.transform(lines, lambda line: F.xxhash64(line)), starts)
    # Each line counts for one character at least, so no chunk has more than ``chunk`` lines.
    lengths = F.transform(lines, lambda line: F.greatest(F.length(line), F.lit(1)))
    found = _with(lengths, lambda sizes: F.transform(firsts, lambda first: F.struct(first.alias("first"), count(sizes, first).alias("n"))))
    return F.transform(F.filter(found, lambda c: c["n"] > 0), lambda c: F.struct(
        c["first"].alias("first"), c["n"].alias("n"), F.xxhash64(_text(lines, c["first"], c["n"])).alias("hash")))
