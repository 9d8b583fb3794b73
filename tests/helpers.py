from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ["rating_rows", "rating_lines", "user_rows", "user_lines", "request_lines", "client_lines"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_files(root: str, files: dict[str, list[str]], final_newline: bool = True) -> str:
    """Write each file's lines under ``root``, each followed by a newline."""
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        body = "\n".join(lines) + ("\n" if final_newline and lines else "")
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(body)
    return root


def read_part_lines(folder: str) -> list[list[str]]:
    """The lines of every part file of a Spark text output folder, files in name order."""
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    out = []
    for p in parts:
        with open(os.path.join(folder, p), encoding="utf-8", newline="") as f:
            text = f.read()
        out.append(text.split("\n")[:-1] if text else [])
    return out


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    return cols, rows


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    if ordered:
        assert actual == expected
    else:
        ca, ce = Counter(actual), Counter(expected)
        missing = ce - ca
        extra = ca - ce
        assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
