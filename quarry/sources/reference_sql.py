"""Reference SQL for the source and sink jobs, over tables named ``dss_*``."""

from __future__ import annotations

from quarry.schema import LINEITEM, ORDERS, TableSpec
from quarry.sources.text import WHOLE_NUMBER_COLUMNS


def _field(name: str, whole: bool) -> str:
    value = f"CAST({name} AS BIGINT)" if whole else name
    return f"coalesce(CAST({value} AS VARCHAR), '')"


def _line_sql(spec: TableSpec, trailing: bool, whole=WHOLE_NUMBER_COLUMNS) -> str:
    fields = ", ".join(_field(c.name, c.name in whole) for c in spec.columns)
    tail = " || '|'" if trailing else ""
    return f"SELECT concat_ws('|', {fields}){tail} AS line FROM {spec.name}"


LINEITEM_TBL_LINES_SQL = _line_sql(LINEITEM, trailing=True)
"""Lines of the line table in tbl form (trailing delimiter, whole quantities)."""

ORDERS_PLAIN_LINES_SQL = _line_sql(ORDERS, trailing=False, whole=())
"""Lines of the order table as plain delimited text."""

ORDER_COLUMN_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT o_orderkey, '{c.name}' AS column_name, CAST({c.name} AS VARCHAR) AS value "
    f"FROM (SELECT DISTINCT * FROM dss_orders) o"
    for c in ORDERS.columns[1:]
)
"""Distinct orders, one row per (order, non-key column) with the value as text."""

PARTSUPP_ROWS_SQL = "SELECT * FROM dss_partsupp"
"""All supply rows as stored."""

STAGED_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, 'written' AS action, count(*) AS cnt FROM {n}"
    for n in ("dss_region", "dss_nation", "dss_supplier", "dss_customer", "dss_part", "dss_partsupp", "dss_orders", "dss_lineitem")
)
"""Row counts of the eight tables after a first staging run."""

FULL_LOAD_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS cnt FROM {n}"
    for n in ("dss_region", "dss_nation", "dss_supplier", "dss_customer", "dss_part", "dss_partsupp",
              "dss_orders", "dss_lineitem", "dss_delete_keys")
)
"""Row counts of the tables the standard rules copy (all dss_ tables but the new ones)."""
