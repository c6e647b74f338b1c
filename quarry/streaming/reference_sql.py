"""Reference SQL of the replication jobs (``sql/<name>.sql``)."""

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("quarry.streaming").joinpath("sql", f"{name}.sql").read_text()
