"""Parsers against plain-Python versions of the same rules, on random lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import parsing

PIECES = ["|", "\t", "\r", "", " ", "0", "7", "+", "-", "12", "2147483647", "2147483648", "x", "é", "CodigoCliente", "٣"]
LINES = st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=1, max_size=60)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def fields(line: str, sep: str) -> list[str]:
    return strip_cr(line).rstrip(sep).split(sep)


def user_by_hand(line: str):
    f = fields(line, "|")
    return (f[0], f[3]) if len(f) >= 4 else None


def client_by_hand(line: str):
    line = strip_cr(line)
    if line.startswith("CodigoCliente"):
        return "header"
    f = line.rstrip("\t").split("\t")
    if len(f) < 3 or not re.fullmatch(r"[+-]?[0-9]+", f[0], flags=re.ASCII):
        return None
    v = int(f[0])
    if not -(2**31) <= v < 2**31:
        return None
    return (v, f[1], f[2])


def frame(spark, lines):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)], "source_file STRING, line_no BIGINT, value STRING")


@SETTINGS
@given(lines=LINES)
def test_user_lines_match_plain_python(spark, lines):
    df = frame(spark, lines)
    got = {r.line_no: (r.user_id, r.occupation) for r in parsing.parse_user_lines(df).collect()}
    bad = {r.line_no for r in parsing.malformed_user_lines(df).collect()}
    want = {i + 1: user_by_hand(v) for i, v in enumerate(lines)}
    assert got == {k: v for k, v in want.items() if v is not None}
    assert bad == {k for k, v in want.items() if v is None}


@SETTINGS
@given(lines=LINES)
def test_client_lines_match_plain_python(spark, lines):
    df = frame(spark, lines).withColumn("load_no", F.lit(1))
    got = {r.line_no: (r.client_id, r.residence, r.operation_code) for r in parsing.parse_client_records(df).collect()}
    bad = {r.line_no for r in parsing.malformed_client_lines(df).collect()}
    want = {i + 1: client_by_hand(v) for i, v in enumerate(lines)}
    assert got == {k: v for k, v in want.items() if v not in (None, "header")}
    assert bad == {k for k, v in want.items() if v is None}


@SETTINGS
@given(lines=LINES)
def test_rating_keys_match_plain_python(spark, lines):
    got = [r.user_id for r in parsing.parse_rating_lines(frame(spark, lines)).orderBy("line_no").collect()]
    assert got == [strip_cr(v).split("\t")[0] for v in lines]


AMOUNTS = ["", "500", "499", "+500", "-900", " 700 ", "\t", "007", "5e2", "500.0", "٥٠٠", "１０００",
           "9223372036854775807", "9223372036854775808", "99999999999999999999", "x", "  ", "+", "-"]
REQUEST = st.tuples(st.sampled_from(["1", "2", "", "id", " 3"]), st.sampled_from(AMOUNTS),
                    st.sampled_from(["", "\tretail", "\tretail\tweb", "\r"]))


def band_by_hand(amount: str | None) -> str:
    if amount is None:
        return "low"
    text = amount.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return "low"
    value = int(text)
    return "high" if -(2**63) <= value < 2**63 and value >= 500 else "low"


@SETTINGS
@given(rows=st.lists(REQUEST.map(lambda t: f"{t[0]}\t{t[1]}{t[2]}"), min_size=1, max_size=40),
       blanks=st.lists(st.integers(0, 39), max_size=3))
def test_band_rule_matches_plain_python(spark, rows, blanks):
    from tessera.plans.requests import BAND_RULES
    from tessera.sources.headed import find_header, headed_records

    lines = ["id\tamount\tsegment\tchannel"] + [("" if i in blanks else r) for i, r in enumerate(rows)]
    df = frame(spark, lines)
    got = sorted(r.value for r in BAND_RULES.apply(headed_records(df, find_header(df))).collect())
    want = []
    for line in lines[1:]:
        line = strip_cr(line)
        if line == "":
            continue
        fields = line.split("\t")
        want.append(f"{fields[0]}\t{band_by_hand(fields[1] if len(fields) > 1 else None)}")
    assert got == sorted(want)


TEXT_LINES = st.lists(st.lists(st.sampled_from(["a", "é", "\t", "\r", " ", "|", "12", "日本"]), max_size=6).map("".join),
                      max_size=30)


@SETTINGS
@given(files=st.lists(TEXT_LINES, min_size=1, max_size=4), final_newline=st.booleans())
def test_read_lines_round_trip(spark, files, final_newline):
    import os
    import tempfile

    from tessera.sources.lines import read_lines

    root = tempfile.mkdtemp(prefix="tessera-roundtrip-")
    want = []
    for i, lines in enumerate(files):
        name = f"d/f{i}.txt"
        os.makedirs(os.path.join(root, "d"), exist_ok=True)
        body = "\n".join(lines) + ("\n" if lines and final_newline else "")
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)
        # Without a final newline a trailing empty line cannot be told apart from none.
        kept = lines if final_newline or not lines or lines[-1] != "" else lines[:-1]
        want += [(name, n + 1, v) for n, v in enumerate(kept)]
    assert sorted(tuple(r) for r in read_lines(spark, root).collect()) == sorted(want)
