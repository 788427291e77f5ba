"""Reference SQL of the ready-made jobs.

Each ``<job>.sql`` file states, in plain SQL over the tables registered as
views under their own names, what the job of the same name returns with its
default parameters. The test suite runs them in DuckDB and compares the rows
with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
