"""Reference SQL of the layout jobs: a layout stores the same rows."""

LINEITEM_ROWS_SQL = "SELECT * FROM dss_lineitem"
"""All lines as stored."""

LINEITEM_WITH_SHIP_YEAR_SQL = "SELECT *, CAST(year(l_shipdate) AS INTEGER) AS ship_year FROM dss_lineitem"
"""All lines as stored with their ship year."""

LINES_PER_REGION_SQL = """
SELECT r_name, count(*) AS lines
FROM dss_lineitem
JOIN dss_supplier ON l_suppkey = s_suppkey
JOIN dss_nation ON s_nationkey = n_nationkey
JOIN dss_region ON n_regionkey = r_regionkey
GROUP BY r_name
"""
"""Lines as stored per region of their supplier's nation."""
