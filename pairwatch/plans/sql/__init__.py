"""Reference SQL (DuckDB dialect) stating what each batch job returns.

Each ``<job>.sql`` reads views named after the input tables (``topic_records``,
``producer_log``, ``processor_launches``) and returns the rows the job of the same
name must return.  The tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
