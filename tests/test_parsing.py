"""Line parsers on small hand-made lines, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions import int32_key_hex, parse_int32, split_strict, tuple_line, row_line
from tessera.operators import parsing

LINES = "source_file STRING, line_no BIGINT, value STRING"


def lines_df(spark, values, name="f.txt"):
    return spark.createDataFrame([(name, i + 1, v) for i, v in enumerate(values)], LINES)


def test_user_lines_split_strictly(spark):
    # Made-up users lines covering padding, quotes, empty fields and malformed shapes.
    values = [
        "1|24|M|engineer|11111",
        "2|53|F|writer|22222\r",
        "3|23|M||33333",
        "7|20|M||z",
        '7|20|M|"a|b"|z',
        "8|30|F|engineer |x",
        " 9|30|F|Engineer|x",
        "7|20|M",
        "7|20|M||",
        "",
        "just a header",
    ]
    df = lines_df(spark, values)
    parsed = {r.line_no: (r.user_id, r.occupation) for r in parsing.parse_user_lines(df).collect()}
    assert parsed == {
        1: ("1", "engineer"),
        2: ("2", "writer"),
        3: ("3", ""),
        4: ("7", ""),
        5: ("7", '"a'),
        6: ("8", "engineer "),
        7: (" 9", "Engineer"),
    }
    bad = {r.line_no: r.value for r in parsing.malformed_user_lines(df).collect()}
    assert bad == {8: "7|20|M", 9: "7|20|M||", 10: "", 11: "just a header"}


def test_rating_key_is_text_before_first_tab(spark):
    values = ["1\t10\t5\t100", "01\t10\t5", "", "nokey", "5\r", "\t7"]
    df = lines_df(spark, values)
    keys = [r.user_id for r in parsing.parse_rating_lines(df).orderBy("line_no").collect()]
    assert keys == ["1", "01", "", "nokey", "5", ""]


def test_client_records_and_malformed_lines(spark):
    # Made-up client delivery lines, including deliberately malformed ones.
    values = [
        "CodigoCliente\tResidencia\tCodigoOperacion",
        "1\tLisboa\tOP1",
        "256\tSão João\tOP2\textra",
        "-2\tFaro\tOP3",
        "CodigoClienteX\tfoo\tbar",
        "007\t\tOP4",
        "+1\tPorto\tOP5\r",
        " 7\tA\tB",
        "7.0\tA\tB",
        "2147483648\tA\tB",
        "-2147483648\tA\tB",
        "7\tA",
        "7\tA\t",
        "",
        "codigocliente\tA\tB",
        "٣\tA\tB",
    ]
    df = lines_df(spark, values).withColumn("load_no", F.lit(1))
    recs = {r.line_no: (r.client_id, r.residence, r.operation_code) for r in parsing.parse_client_records(df).collect()}
    assert recs == {
        2: (1, "Lisboa", "OP1"),
        3: (256, "São João", "OP2"),
        4: (-2, "Faro", "OP3"),
        6: (7, "", "OP4"),
        7: (1, "Porto", "OP5"),
        11: (-2147483648, "A", "B"),
    }
    bad = sorted(r.line_no for r in parsing.malformed_client_lines(df).collect())
    assert bad == [8, 9, 10, 12, 13, 14, 15, 16]
    assert parsing.parse_client_records(df).columns == [
        "load_no", "source_file", "line_no", "client_id", "residence", "operation_code"]


def test_strict_client_parse_fails_the_job(spark):
    # Made-up malformed client line.
    df = lines_df(spark, ["1\tA\tB", "x\tA\tB"]).withColumn("load_no", F.lit(1))
    with pytest.raises(Exception, match="malformed client line"):
        parsing.parse_client_records(df, on_malformed="fail").collect()


def test_require_none_reports_first_example(spark):
    df = lines_df(spark, ["7|20|M", "ok|1|2|3"])
    with pytest.raises(parsing.MalformedInputError, match="1 malformed"):
        parsing.require_none(parsing.malformed_user_lines(df), "users lines")
    parsing.require_none(parsing.malformed_user_lines(lines_df(spark, ["a|b|c|d"])), "users lines")


def test_int32_parse_and_key(spark):
    texts = ["7", "+7", "007", "-2", "2147483647", "-2147483648", "2147483648", " 7", "7 ", "7.0", "", None,
             "99999999999999999999999", "7\r", "7\n", "7\u0085"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(parse_int32("t")).collect()]
    assert got == [7, 7, 7, -2, 2147483647, -2147483648, None, None, None, None, None, None, None, None, None, None]
    keys = spark.createDataFrame([(7,), (-2,), (256,), (-2147483648,)], "v INT").select(int32_key_hex("v")).collect()
    assert [k[0] for k in keys] == ["00000007", "FFFFFFFE", "00000100", "80000000"]


def test_split_strict_drops_only_trailing_empties(spark):
    df = spark.createDataFrame([("a||b||",), ("",), ("||",), ("a",)], "v STRING")
    got = [r[0] for r in df.select(split_strict("v", "|")).collect()]
    assert got == [["a", "", "b"], [""], [""], ["a"]]


def test_report_line_formats(spark):
    df = spark.createDataFrame([("engineer", 4), (None, 1), ("a,(b)", 2)], "k STRING, n BIGINT")
    got = df.select(tuple_line("k", "n"), row_line("k", "n")).collect()
    assert [tuple(r) for r in got] == [
        ("(engineer,4)", "[engineer,4]"), ("(null,1)", "[null,1]"), ("(a,(b),2)", "[a,(b),2]")]


def test_a_missing_line_counts_as_blank(spark):
    df = spark.createDataFrame([("f", 1, None), ("f", 2, "1|2|M|eng|z")], "source_file STRING, line_no BIGINT, value STRING")
    assert [r.line_no for r in parsing.parse_user_lines(df).collect()] == [2]
    assert [(r.line_no, r.value) for r in parsing.malformed_user_lines(df).collect()] == [(1, "")]
    assert [r.user_id for r in parsing.parse_rating_lines(df).orderBy("line_no").collect()] == ["", "1|2|M|eng|z"]
    clients = df.withColumn("load_no", F.lit(1))
    assert [(r.line_no, r.value) for r in parsing.malformed_client_lines(clients).collect()] == [(1, ""), (2, "1|2|M|eng|z")]


def test_malformed_client_lines_are_counted_by_reason(spark):
    # Made-up delivery lines, one per kind of problem, plus a header and a valid line.
    values = ["CodigoCliente\tR\tO", "1\tA\tB", "", "\r", "7\tA", "7\tA\t\t", "x\tA\tB", " 7\tA\tB", "7.0\tA\tB",
              "2147483648\tA\tB", "-2147483649\tA\tB", "99999999999999999999\tA\tB"]
    df = lines_df(spark, values).withColumn("load_no", F.lit(3))
    got = {(r.load_no, r.reason): r.n_lines for r in parsing.malformed_client_lines_by_reason(df).collect()}
    assert got == {(3, "blank"): 2, (3, "too_few_fields"): 2, (3, "bad_id"): 3, (3, "id_out_of_range"): 3}
