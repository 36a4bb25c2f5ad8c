"""Reference SQL for the jobs, runnable on an embedded SQL engine.

Each ``<query>.sql`` computes the same result as the job of that name from the
six raw feeds registered as views under their table names. The shared prefix
``feeds_cleaned.sql`` defines the cleaned feeds and the per-project score
inputs; a query body either starts with ``SELECT`` or adds CTEs with ``, name AS``.
Tests compare every job that has a file here with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PREFIX = "feeds_cleaned"


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _PREFIX)


def statement(body: str) -> str:
    """A query body behind the shared prefix."""
    return "WITH\n" + (_HERE / f"{_PREFIX}.sql").read_text().rstrip() + "\n" + body


def reference_sql(name: str) -> str:
    """The full statement for one query."""
    return statement((_HERE / f"{name}.sql").read_text())
