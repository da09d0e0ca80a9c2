"""Plain-SQL statements of what several reports return, for cross-checking the Spark plans.

Each ``sql/<report>.sql`` file states one report's result in DuckDB's SQL dialect over views
named after the raw clinic tables. They are written for clarity, not speed (correlated
subqueries and full fan-out joins are kept as is), and the test-suite compares every plan
with its statement.
"""

from __future__ import annotations

from importlib import resources


def statement_names() -> list[str]:
    folder = resources.files("pulsebook.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return (resources.files("pulsebook.plans") / "sql" / f"{name}.sql").read_text()
