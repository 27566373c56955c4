"""Reference SQL (DuckDB dialect) stating what some catalogue jobs return.

Each ``<job>.sql`` file answers the job of the same name directly over the raw dump tables,
registered as views under their dump names.  The test suite runs them with DuckDB and
compares the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
