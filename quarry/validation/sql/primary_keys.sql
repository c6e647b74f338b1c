-- Null or repeated primary keys of the eight tables.
WITH k AS (
  SELECT 'dss_region' AS table_name, coalesce(CAST(r_regionkey AS VARCHAR), '') AS key_value, count(*) AS cnt, bool_or(r_regionkey IS NULL) AS has_null FROM dss_region GROUP BY r_regionkey
  UNION ALL SELECT 'dss_nation', coalesce(CAST(n_nationkey AS VARCHAR), ''), count(*), bool_or(n_nationkey IS NULL) FROM dss_nation GROUP BY n_nationkey
  UNION ALL SELECT 'dss_supplier', coalesce(CAST(s_suppkey AS VARCHAR), ''), count(*), bool_or(s_suppkey IS NULL) FROM dss_supplier GROUP BY s_suppkey
  UNION ALL SELECT 'dss_customer', coalesce(CAST(c_custkey AS VARCHAR), ''), count(*), bool_or(c_custkey IS NULL) FROM dss_customer GROUP BY c_custkey
  UNION ALL SELECT 'dss_part', coalesce(CAST(p_partkey AS VARCHAR), ''), count(*), bool_or(p_partkey IS NULL) FROM dss_part GROUP BY p_partkey
  UNION ALL SELECT 'dss_partsupp', coalesce(CAST(ps_partkey AS VARCHAR), '') || '|' || coalesce(CAST(ps_suppkey AS VARCHAR), ''), count(*), bool_or(ps_partkey IS NULL OR ps_suppkey IS NULL) FROM dss_partsupp GROUP BY ps_partkey, ps_suppkey
  UNION ALL SELECT 'dss_orders', coalesce(CAST(o_orderkey AS VARCHAR), ''), count(*), bool_or(o_orderkey IS NULL) FROM dss_orders GROUP BY o_orderkey
  UNION ALL SELECT 'dss_lineitem', coalesce(CAST(l_orderkey AS VARCHAR), '') || '|' || coalesce(CAST(l_linenumber AS VARCHAR), ''), count(*), bool_or(l_orderkey IS NULL OR l_linenumber IS NULL) FROM dss_lineitem GROUP BY l_orderkey, l_linenumber
)
SELECT table_name, key_value, cnt, CASE WHEN has_null THEN 'null' ELSE 'duplicate' END AS problem
FROM k WHERE has_null OR cnt > 1
