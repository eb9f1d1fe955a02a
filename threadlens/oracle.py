"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file beside this module computes a query's result over
the forum tables registered as views under their table names.  The test
suite runs them with DuckDB and compares the rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("threadlens").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files("threadlens").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
