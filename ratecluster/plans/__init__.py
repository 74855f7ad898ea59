"""Whole jobs over a folder of tables, and the reference SQL that states their results.

Each job function takes ``(spark, folder)`` plus keyword parameters with
defaults. ``sql/<name>.sql`` holds, where the result can be stated in SQL, a
query over the same tables (registered as views under their names) that
returns the same rows with the default parameters.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` (raises FileNotFoundError when there is none)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
