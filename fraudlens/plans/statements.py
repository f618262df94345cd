"""SQL statements of what some jobs return, kept as files in ``plans/sql``.

Each file states one job's result directly over the raw tables, registered
as views under their names (DuckDB dialect). They are an independent
statement of the job's rules, and the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The text of ``plans/sql/<name>.sql``."""
    return resources.files("fraudlens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
