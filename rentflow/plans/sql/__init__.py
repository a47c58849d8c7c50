"""Reference SQL for the jobs, one file per job, in a portable dialect.

Each file states what its job returns over views named after the source
tables.  The test suite runs them on DuckDB and compares with Spark.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
