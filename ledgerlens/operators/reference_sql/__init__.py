"""Reference SQL that states what each query returns, in DuckDB's dialect.

Each ``<query>.sql`` file reads the tables as views under their names and is written in the plainest form (unbinned joins, window
ranks, ordered aggregates), so that comparing it with the Spark job checks
the job's rewrites: binned joins, distributed quantiles, per-hour windows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
