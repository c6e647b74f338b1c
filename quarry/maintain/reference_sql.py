"""Reference SQL of the refresh jobs (``sql/<name>.sql``)."""

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("quarry.maintain").joinpath("sql", f"{name}.sql").read_text()
