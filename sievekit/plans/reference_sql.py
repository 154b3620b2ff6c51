"""Reference SQL, written for DuckDB over the same tables registered as views.

Each query that a plain set-based statement can describe has a ``.sql`` file in
``sql/`` named after it. The statements use a different method from the Spark
plans (self-joins, correlated subqueries, explicit position sets) so that the two
can check each other.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference statement of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
