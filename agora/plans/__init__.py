"""Analyses over the marketplace table set: reports, charts, breakdowns, quality checks.

``sql/`` holds, for many of them, the same result written as DuckDB SQL over
the tables registered as views under their names; the test suite checks each
Spark plan against it.
"""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str:
    """The DuckDB SQL that states the result of query ``name``."""
    return resources.files("agora.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def check_sql_names() -> list[str]:
    """Names of the queries that have DuckDB SQL."""
    folder = resources.files("agora.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
