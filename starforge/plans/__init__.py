"""Warehouse builds and reports.

Each public function maps input DataFrames to a result DataFrame; ``starforge.jobs`` binds them
to tables stored in a folder.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what the query ``name`` returns, over views named as the tables."""
    return resources.files("starforge.plans").joinpath("sql", f"{name}.sql").read_text()


def has_reference_sql(name: str) -> bool:
    return resources.files("starforge.plans").joinpath("sql", f"{name}.sql").is_file()
