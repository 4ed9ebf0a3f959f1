"""Reference SQL (DuckDB dialect) that states the result of a job exactly.

Each ``<job name>.sql`` reads the source tables registered as views under
their own names; the test suite compares every job that has one with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files(__package__)
    return {entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
