"""Reference SQL stating what some jobs return, for checking them on another engine.

Each statement reads the job's tables registered as views under their
names and returns the job's columns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL text of ``sql/<name>.sql``."""
    return resources.files("cohortlens.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have a reference statement."""
    folder = resources.files("cohortlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
