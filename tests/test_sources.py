"""Text folders read back as tables of lines, exactly."""

from __future__ import annotations

import os

import pytest

from tessera.sources import (
    EmptyInputError,
    find_header,
    find_header_in_folder,
    headed_records,
    read_line_values,
    read_lines,
)

from helpers import write_files


def test_read_lines_numbers_every_line_of_every_file(spark, scratch):
    files = {
        "d/p0/a.tsv": ["x\t1", "", "y\t2\r", "  spaced  "],
        "d/p0/b.tsv": ["", "", "z"],
        "d/p1/c.tsv": ["ção\tñ"],
    }
    root = write_files(os.path.join(scratch, "in"), files)
    got = sorted(tuple(r) for r in read_lines(spark, root).collect())
    want = sorted((name, i + 1, v) for name, ls in files.items() for i, v in enumerate(ls))
    assert got == want


def test_source_file_is_relative_even_with_spaces_in_paths(spark, scratch):
    root = write_files(os.path.join(scratch, "in folder"), {"p 0/f 1.tsv": ["a", "b"]})
    got = sorted(tuple(r) for r in read_lines(spark, root).collect())
    assert got == [("p 0/f 1.tsv", 1, "a"), ("p 0/f 1.tsv", 2, "b")]


def test_file_without_final_newline_and_empty_file(spark, scratch):
    root = os.path.join(scratch, "in")
    write_files(root, {"a.txt": ["one", "two"]}, final_newline=False)
    write_files(root, {"b.txt": []})
    got = sorted(tuple(r) for r in read_lines(spark, root).collect())
    assert got == [("a.txt", 1, "one"), ("a.txt", 2, "two")]


def test_read_lines_matches_the_stored_line_table(spark, scratch):
    """Staging a stored line table to files and reading it back gives the same rows."""
    import pyarrow.parquet as pq

    from helpers import data_dir

    t = pq.read_table(os.path.join(data_dir("sf0.001"), "user_lines.parquet")).to_pylist()
    files: dict[str, list[str]] = {}
    for r in sorted(t, key=lambda r: (r["source_file"], r["line_no"])):
        files.setdefault(r["source_file"], []).append(r["value"])
    root = write_files(os.path.join(scratch, "in"), files)
    got = sorted(tuple(r) for r in read_lines(spark, root).collect())
    assert got == sorted((r["source_file"], r["line_no"], r["value"]) for r in t)
    values = sorted(r.value for r in read_line_values(spark, root).collect())
    assert values == sorted(r["value"] for r in t)


def test_header_is_first_line_of_first_file_only(spark, scratch):
    # Made-up request files: a repeated header, a blank line, a quoted field.
    files = {
        "a.tsv": ["id\tamount\tsegment", "1\t100\tA", "2\t\tB", "id\tamount\tsegment", "", '3\t900\t"C"'],
        "b.tsv": ["4\t50\tA", "5\t700"],
    }
    root = write_files(os.path.join(scratch, "in"), files)
    lines = read_lines(spark, root)
    header = find_header(lines)
    assert header.names == ("id", "amount", "segment")
    assert find_header_in_folder(spark, root) == header
    rows = sorted(tuple(r) for r in headed_records(lines, header).collect())
    assert rows == [
        ("a.tsv", 2, "1", "100", "A"),
        ("a.tsv", 3, "2", "", "B"),
        ("a.tsv", 4, "id", "amount", "segment"),
        ("a.tsv", 6, "3", "900", '"C"'),
        ("b.tsv", 1, "4", "50", "A"),
        ("b.tsv", 2, "5", "700", None),
    ]


def test_empty_input_has_no_header(spark, scratch):
    root = write_files(os.path.join(scratch, "in"), {"a.tsv": []})
    with pytest.raises(EmptyInputError):
        find_header(read_lines(spark, root))
    with pytest.raises(EmptyInputError):
        find_header_in_folder(spark, root)


def test_header_of_a_folder_skips_empty_first_files(spark, scratch):
    root = write_files(os.path.join(scratch, "in dir"), {"a 0.tsv": [], "a 1.tsv": ["x\ty\r", "1\t2"], "b.tsv": ["q"]})
    assert find_header_in_folder(spark, root) == find_header(read_lines(spark, root))
    assert find_header_in_folder(spark, root).names == ("x", "y")


def test_header_names_must_be_distinct(spark, scratch):
    root = write_files(os.path.join(scratch, "in"), {"a.tsv": ["id\tid", "1\t2"]})
    lines = read_lines(spark, root)
    with pytest.raises(ValueError, match="repeat"):
        headed_records(lines, find_header(lines))


def test_large_file_reader_numbers_lines_across_splits(spark, scratch):
    import random

    rnd = random.Random(4)
    files = {
        f"d/f{i}.tsv": [f"{i}\t{rnd.randrange(10**6)}" + ("\r" if rnd.random() < 0.1 else "") if rnd.random() > 0.05 else ""
                        for _ in range(rnd.randrange(1, 3000))]
        for i in range(5)
    }
    root = write_files(os.path.join(scratch, "in"), files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_lines(spark, root)
        assert spark.read.option("recursiveFileLookup", "true").text(root).rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted(tuple(r) for r in df.collect())  # with another split size than when the query was built
    want = sorted((name, i + 1, v) for name, ls in files.items() for i, v in enumerate(ls))
    assert got == want


def test_large_files_with_spaces_in_their_paths(spark, scratch):
    root = write_files(os.path.join(scratch, "in folder"), {"p 0/f 1.tsv": ["a", "", "b\r"], "p 0/g.tsv": ["c"]})
    got = sorted(tuple(r) for r in read_lines(spark, root).collect())
    assert got == [("p 0/f 1.tsv", 1, "a"), ("p 0/f 1.tsv", 2, ""), ("p 0/f 1.tsv", 3, "b\r"), ("p 0/g.tsv", 1, "c")]


def test_small_files_are_read_whole_without_a_job(spark, scratch):
    from tessera.sources.files import read_small_file

    path = os.path.join(scratch, "model.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"a": "ção"}\n\nend')
    assert read_small_file(spark, path) == '{"a": "ção"}\n\nend'
    with pytest.raises(Exception):
        read_small_file(spark, os.path.join(scratch, "missing.json"))


def test_byte_order_mark_and_other_encodings_are_read(spark, scratch):
    os.makedirs(os.path.join(scratch, "in"))
    with open(os.path.join(scratch, "in", "a+b.tsv"), "wb") as f:
        f.write(b"\xef\xbb\xbfhead\ncaf\xe9\nend\n")
    lines = read_lines(spark, os.path.join(scratch, "in"))
    got = sorted(tuple(r) for r in lines.select("source_file", "line_no").collect())
    assert got == [("a+b.tsv", 1), ("a+b.tsv", 2), ("a+b.tsv", 3)]
    assert lines.where("line_no = 1").first()["value"] == "head"
