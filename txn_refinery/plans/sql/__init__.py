"""Reference SQL for reports, one ``<report>.sql`` file each.

Each file states in plain SQL (DuckDB dialect, tables as views under their own names) what the
report of the same name returns; the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{report name: SQL text}`` for every report that has a SQL statement."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
