"""Reference SQL for the validation jobs (``sql/<name>.sql``), stating what
each job reports over tables named ``dss_*``."""

from __future__ import annotations

from importlib import resources

from quarry.schema import BENCHMARK_TABLES, MONEY


def reference_sql(name: str) -> str:
    if name == "schema":
        return SCHEMA_VIOLATIONS_SQL
    return resources.files("quarry.validation").joinpath("sql", f"{name}.sql").read_text()


def _schema_violations_sql() -> str:
    parts = []
    for spec in BENCHMARK_TABLES:
        for c in spec.columns:
            if not c.nullable:
                parts.append(
                    f"SELECT '{spec.name}' AS table_name, '{c.name}' AS column_name, 'not_null' AS rule, "
                    f"count(*) FILTER (WHERE {c.name} IS NULL) AS violations FROM {spec.name}"
                )
            if c.max_length is not None:
                parts.append(
                    f"SELECT '{spec.name}', '{c.name}', 'max_length', "
                    f"count(*) FILTER (WHERE length({c.name}) > {c.max_length}) FROM {spec.name}"
                )
            if c.dtype == MONEY:
                parts.append(
                    f"SELECT '{spec.name}', '{c.name}', 'decimal_range', "
                    f"count(*) FILTER (WHERE abs({c.name}) >= 10000000000000) FROM {spec.name}"
                )
    body = "\nUNION ALL ".join(parts)
    return f"SELECT * FROM (\n{body}\n) v WHERE violations > 0"


SCHEMA_VIOLATIONS_SQL = _schema_violations_sql()
"""Not-null, length and money-range violations of the eight tables."""
