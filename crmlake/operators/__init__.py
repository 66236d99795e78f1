"""The jobs' DataFrame logic, one module per family of jobs.

``reference_sql(name)`` returns the independent DuckDB statement that states what a
job returns, where one exists; tests compare the job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
