"""The command line runs the jobs with their arguments."""

from __future__ import annotations

import os

import pytest

from tessera.__main__ import main, parser

from helpers import read_part_lines, write_files


def test_rank_files_and_load_clients_from_the_command_line(spark, scratch, capsys):
    # Made-up ratings, users and client delivery.
    ratings = write_files(os.path.join(scratch, "ratings"), {"f.tsv": ["1\t1\t5\t1", "2\t1\t5\t1", "1\t2\t4\t1"]})
    users = write_files(os.path.join(scratch, "users"), {"u.txt": ["1|2|M|eng|z", "2|3|F|art|z", "9|1|M"]})
    out = os.path.join(scratch, "out")
    with pytest.raises(Exception, match="malformed"):
        main(["rank-files", users, ratings, out], spark=spark)
    path = main(["rank-files", users, ratings, out, "--drop-malformed"], spark=spark)
    assert path.startswith(out + "/") and path.endswith("_JoinAndOrder")
    assert read_part_lines(path) == [["(eng,2)", "(art,1)"]]
    assert "(eng,2)" in capsys.readouterr().out

    clients = write_files(os.path.join(scratch, "load1"), {"a.tsv": ["CodigoCliente\tR\tO", "7\tBraga\tOP6"]})
    result = main(["load-clients", clients, os.path.join(scratch, "cliente")], spark=spark)
    assert result.endswith("load 1 (1 cells)")
    assert main(["withdraw-clients", os.path.join(scratch, "cliente"), "1"], spark=spark).endswith("without load 1")


def test_jdbc_commands_need_a_url():
    with pytest.raises(SystemExit):
        parser().parse_args(["rank-tables", "/out"])
    args = parser().parse_args(["rank-tables", "/out", "--url", "jdbc:x", "--partitions", "8",
                                "--partition-column", "loaded_at", "--partitioned"])
    assert (args.partitions, args.partition_column, args.partitioned, args.ratings_table) == (8, "loaded_at", True, "data")


def test_command_runs_as_its_own_process(scratch):
    import subprocess
    import sys

    # Made-up ratings and users.
    ratings = write_files(os.path.join(scratch, "ratings"), {"f.tsv": ["1\t1\t5\t1", "1\t2\t4\t1", "2\t1\t3\t1"]})
    users = write_files(os.path.join(scratch, "users"), {"u.txt": ["1|2|M|eng|z", "2|3|F|art|z"]})
    out = os.path.join(scratch, "out")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run(
        [sys.executable, "-m", "tessera", "rank-files", users, ratings, out],
        capture_output=True, text=True, env=env, timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "(eng,2)" in done.stdout and "wrote " in done.stdout
    (report,) = os.listdir(out)
    assert report.endswith("_JoinAndOrder")
    assert read_part_lines(os.path.join(out, report)) == [["(eng,2)", "(art,1)"]]
