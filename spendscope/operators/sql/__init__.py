"""Reference SQL (DuckDB dialect) stating what a query returns, one file per query.

Each file reads the input tables as views named ``ledger``, ``profiles``,
``questions``, ``uploads`` and ``category_rules`` and returns the same rows
and columns as the Spark job of the same name.  The tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
