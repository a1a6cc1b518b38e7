"""Reference SQL, one file per query, stating in plain SQL what each query returns.

The files run on any SQL engine with views named after the tables; the tests run them
on DuckDB and compare with the Spark results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Every query that has reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
