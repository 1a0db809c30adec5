"""Named queries over a folder of tables.

Each query is a function ``(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` and returns a lazy result. Queries whose job
also writes files take an optional output folder. Reference SQL for a query,
where its result can be stated in SQL, sits beside it as ``sql/<name>.sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect, tables as views under their names)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
