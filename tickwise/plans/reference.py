"""Reference SQL of the jobs, kept beside them as ``<job>.sql`` files.

Each file states a job's expected result in plain SQL (DuckDB dialect)
over the landed tables registered as views under their names.  The tests
compare each Spark job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("tickwise.plans").joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files("tickwise.plans").iterdir() if p.name.endswith(".sql"))
