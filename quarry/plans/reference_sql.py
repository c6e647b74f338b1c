"""Reference SQL for some of the business queries and their variants.

Each ``sql/<name>.sql`` file states, in portable SQL over tables named
``dss_*``, what the query of the same name returns at its default
parameters. The tests run them on DuckDB and compare with the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return resources.files("quarry.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("quarry.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
