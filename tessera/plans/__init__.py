"""End-to-end jobs: ranking, request processing and client loads, plus their runs over a table folder."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The DuckDB statement that states what the query ``name`` returns, over views named by table.

    Used to check the Spark plans against an independent engine.
    """
    return resources.files("tessera.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def expected_sql_names() -> list[str]:
    """Names of the queries that have an expected-result statement."""
    folder = resources.files("tessera.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
