"""Streaming jobs: the final tables equal the batch results, and a restart changes nothing."""

from __future__ import annotations

import os
import time

from tessera.sources.lines import number_lines, read_lines, read_lines_stream
from tessera.streaming.batches import start_batches
from tessera.streaming.clients import read_client_cells, start_client_cells_stream
from tessera.streaming.ranking import rank_files_stream, read_ranking, read_top
from tessera.streaming.requests import read_request_results, start_request_stream

from helpers import write_files

NOW = {"availableNow": True}


def arrive(root, files, start=1_700_000_000):
    """Write files with modification times in the given order, as if they arrived one by one."""
    write_files(root, files)
    for i, name in enumerate(files):
        os.utime(os.path.join(root, name), (start + i, start + i))


def test_ranking_stream_with_restart(spark, scratch):
    # Made-up ratings and users.
    ratings = os.path.join(scratch, "ratings")
    users = write_files(os.path.join(scratch, "users"), {"u.txt": ["1|1|M|eng|x", "2|1|F|art|x", "2|1|F|art|x", "3|1|M"]})
    arrive(ratings, {"r/f0.tsv": ["1\t1", "2\t1", ""], "r/f1.tsv": ["1\t2", "01\t3"]})
    table, ckpt = os.path.join(scratch, "rank"), os.path.join(scratch, "ckpt")
    tops = []
    rank_files_stream(spark, ratings, users, table, ckpt, max_files_per_trigger=1, trigger=NOW,
                      on_top=lambda batch, rows: tops.append((batch, rows))).awaitTermination()
    assert [tuple(r) for r in read_ranking(spark, table).collect()] == [("art", 2), ("eng", 2)]
    assert tops == [(0, [(1, "art", 2), (2, "eng", 1)]), (1, [(1, "art", 2), (2, "eng", 2)])]
    # More files arrive; the restarted stream takes only those.
    arrive(ratings, {"r/f2.tsv": ["2\t9", "1\t9\r"]}, start=int(time.time()) + 100)
    rank_files_stream(spark, ratings, users, table, ckpt, max_files_per_trigger=1, trigger=NOW).awaitTermination()
    assert [tuple(r) for r in read_ranking(spark, table).collect()] == [("art", 4), ("eng", 3)]
    assert [tuple(r) for r in read_top(spark, table, 1).collect()] == [(1, "art", 4)]


def test_client_stream_upserts_in_delivery_order(spark, scratch):
    # Made-up client deliveries.
    header = "CodigoCliente\tResidencia\tCodigoOperacion"
    inp = os.path.join(scratch, "in")
    arrive(inp, {
        "clients/load001/a.tsv": [header, "1\tA\tOP1", "2\tB\tOP2", "x\tbad\tline"],
        "clients/load002/a.tsv": [header, "1\tC\tOP3", "1\tD\tOP4"],
    })
    table = os.path.join(scratch, "cells")
    q = start_client_cells_stream(spark, inp, table, os.path.join(scratch, "ckpt"),
                                  rejected_path=os.path.join(scratch, "rej"), max_files_per_trigger=1, trigger=NOW)
    q.awaitTermination()
    got = {r.row_key_hex: (r.client_id, r.residence, r.operation_code) for r in read_client_cells(spark, table).collect()}
    assert got == {"00000001": (1, "D", "OP4"), "00000002": (2, "B", "OP2")}
    assert spark.read.parquet(os.path.join(scratch, "rej")).count() == 1


def test_request_stream_keeps_header_across_restart(spark, scratch):
    # Made-up request files.
    inp = os.path.join(scratch, "in")
    arrive(inp, {"r/a.tsv": ["id\tamount", "1\t700", "id\tamount"]})
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    start_request_stream(spark, inp, out, ckpt, trigger=NOW).awaitTermination()
    arrive(inp, {"r/b.tsv": ["2\t5", "", "3\t500"]}, start=int(time.time()) + 100)
    start_request_stream(spark, inp, out, ckpt, trigger=NOW).awaitTermination()
    got = sorted(r.value for r in read_request_results(spark, out).collect())
    assert got == sorted(["1\thigh", "id\tlow", "2\tlow", "3\thigh"])


def test_table_stream_counts_every_row_once(spark, scratch):
    from tessera.streaming.ranking import rank_table_stream

    # Made-up rating rows arriving as three Parquet files, one of them late and repeated.
    rows = [("1", 1), ("2", 2), ("1", 3), (None, 4), ("3", 5), ("1", 6), ("2", 6)]
    schema = "user_id STRING, seq INT"
    folder = os.path.join(scratch, "rows")
    for i, part in enumerate([rows[:3], rows[3:5], rows[5:] + rows[5:]]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
    files = sorted(os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet"))
    for i, f in enumerate(files):
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").option(
        "recursiveFileLookup", "true").parquet(folder)
    users = spark.createDataFrame([("1", "eng"), ("2", None), ("2", None), ("3", "art")], "user_id STRING, occupation STRING")
    table = os.path.join(scratch, "rank")
    rank_table_stream(stream, users, table, os.path.join(scratch, "ckpt"), trigger=NOW).awaitTermination()
    got = {r.occupation: r.n_ratings for r in read_ranking(spark, table).collect()}
    assert got == {"eng": 4, None: 6, "art": 1}
    assert len([d for d in os.listdir(table) if d.startswith("batch_id=")]) == 3


def test_replayed_batch_changes_nothing(spark, scratch):
    """A stop after a batch wrote its version but before it was committed replays that batch."""
    ratings = os.path.join(scratch, "ratings")
    users = write_files(os.path.join(scratch, "users"), {"u.txt": ["1|1|M|eng|x", "2|1|F|art|x"]})
    arrive(ratings, {"r/f0.tsv": ["1\t1", "2\t1"], "r/f1.tsv": ["1\t2"]})
    table, ckpt = os.path.join(scratch, "rank"), os.path.join(scratch, "ckpt")
    rank_files_stream(spark, ratings, users, table, ckpt, max_files_per_trigger=1, trigger=NOW).awaitTermination()
    before = sorted(os.listdir(table))
    commits = os.path.join(ckpt, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    # As a stop between the write and the commit leaves it: no commit record, nor its checksum.
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    rank_files_stream(spark, ratings, users, table, ckpt, max_files_per_trigger=1, trigger=NOW).awaitTermination()
    assert sorted(os.listdir(table)) == before
    assert [tuple(r) for r in read_ranking(spark, table).collect()] == [("eng", 2), ("art", 1)]
    assert last in os.listdir(commits)


def test_replayed_client_batch_changes_nothing(spark, scratch):
    header = "CodigoCliente\tResidencia\tCodigoOperacion"
    inp = os.path.join(scratch, "in")
    # Made-up client deliveries.
    arrive(inp, {"clients/load001/a.tsv": [header, "1\tA\tOP1", "bad"], "clients/load002/a.tsv": [header, "1\tB\tOP2"]})
    table, ckpt, rej = os.path.join(scratch, "cells"), os.path.join(scratch, "ckpt"), os.path.join(scratch, "rej")

    def run():
        start_client_cells_stream(spark, inp, table, ckpt, rejected_path=rej,
                                  max_files_per_trigger=1, trigger=NOW).awaitTermination()

    run()
    before = (sorted(os.listdir(table)), sorted(os.listdir(rej)))
    commits = os.path.join(ckpt, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    # As a stop between the write and the commit leaves it: no commit record, nor its checksum.
    os.remove(os.path.join(commits, last))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    run()
    assert (sorted(os.listdir(table)), sorted(os.listdir(rej))) == before
    got = {r.row_key_hex: (r.client_id, r.residence, r.operation_code) for r in read_client_cells(spark, table).collect()}
    assert got == {"00000001": (1, "B", "OP2")}


def test_configured_stream_with_a_python_processor(spark, scratch):
    from tessera.plans.requests import SCORECARD_CLASS, packaged_model
    from tessera.streaming.requests import start_configured_request_stream

    # Made-up request files.
    inp = os.path.join(scratch, "in")
    header = "id\tamount\tterm_months\tsegment\tchannel"
    arrive(inp, {"r/a.tsv": [header, "1\t100\t12\tretail\tweb", ""], "r/b.tsv": ["2\t\t60\tsmb\tbranch"]})
    out = os.path.join(scratch, "out")
    cfg = os.path.join(scratch, "job.xml")
    with open(cfg, "w", encoding="utf-8") as f:
        f.write(f'<processor><input>{inp}</input><output>{out}</output>'
                f'<python class="{SCORECARD_CLASS}" model="{packaged_model("request_scorecard.json")}"/></processor>')
    for _ in range(2):  # the second start finds its output folder and nothing new to do
        start_configured_request_stream(spark, cfg, os.path.join(scratch, "ckpt"), trigger=NOW).awaitTermination()
    got = sorted(r.value for r in read_request_results(spark, out).collect())
    assert got == ["1\t85\tapprove", "2\t23\tdecline"]


def test_streamed_lines_of_a_split_file_keep_their_numbers(spark, scratch):
    """A file of several splits is read by several tasks, and numbered as in a batch read."""
    inp, seen = os.path.join(scratch, "in"), []
    arrive(inp, {"a/big file.txt": [f"line {i} " + "x" * (i % 50) for i in range(3000)], "b.txt": ["", "one"]})
    # Made-up bytes: a byte-order mark and a byte that isn't UTF-8.
    with open(os.path.join(inp, "c.txt"), "wb") as f:
        f.write(b"\xef\xbb\xbfid\tname\n1\tcaf\xe9\n")

    def batch(df, _):
        seen.append((df.rdd.getNumPartitions(), number_lines(df, inp).selectExpr("source_file", "line_no", "hex(value)").collect()))

    split, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set(split, "10000")
    try:
        start_batches(read_lines_stream(spark, inp), batch, os.path.join(scratch, "ckpt"), NOW).awaitTermination()
    finally:
        spark.conf.set(split, before)
    (partitions, rows), = seen
    assert partitions > 5
    assert sorted(rows) == sorted(read_lines(spark, inp).selectExpr("source_file", "line_no", "hex(value)").collect())
    by_place = {(r[0], r[1]): bytes.fromhex(r[2]) for r in rows}
    assert by_place["a/big file.txt", 2346].startswith(b"line 2345 ") and by_place["c.txt", 1] == b"id\tname" and by_place["c.txt", 2] == b"1\tcaf\xe9"
