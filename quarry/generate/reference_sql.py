"""Reference SQL for the generators whose output is pure arithmetic."""

from quarry.generate.lists import NATIONS, REGIONS

GEOGRAPHY_SQL = (
    "SELECT * FROM (VALUES "
    + ", ".join(f"('region', {k}, '{n}', NULL)" for k, n in enumerate(REGIONS))
    + ", "
    + ", ".join(f"('nation', {k}, '{n}', {r})" for k, (n, r) in enumerate(NATIONS))
    + ") AS g(kind, key, name, parent)"
)
"""Regions then nations as (kind, key, name, parent)."""

CALENDAR_SQL = """
SELECT CAST(d - DATE '1970-01-01' + 1 AS BIGINT) AS time_key,
       strftime(d, '%Y-%m-%d') AS date_text,
       CAST(year(d) AS INTEGER) AS year,
       CAST((year(d) - 1970) * 12 + month(d) AS INTEGER) AS month,
       CAST((dayofyear(d) - 1) // 7 + 1 AS INTEGER) AS week,
       CAST(day(d) AS INTEGER) AS day
FROM (SELECT CAST(DATE '1992-01-01' + INTERVAL (i) DAY AS DATE) AS d FROM range(2557) t(i)) days
"""
"""Every day of 1992 to 1998 with Unix-based keys."""


def delete_keys_sql(count: int, n: int = 1, segments: int = 4) -> str:
    """Delete keys of refresh set ``n`` for ``count`` deletes per set."""
    per = count // segments + 1
    lo = (n - 1) * count + 1
    return f"""
SELECT CAST((i // 8) * 32 + i % 8 AS BIGINT) AS d_orderkey,
       CAST((i - {lo}) // {per} + 1 AS INTEGER) AS segment
FROM range({lo}, {lo + count}) t(i)
"""
