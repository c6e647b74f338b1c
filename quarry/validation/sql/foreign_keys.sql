-- Child key values of the eight references with no parent row.
SELECT 'nation_region' AS fk_name, CAST(n_regionkey AS VARCHAR) AS child_key, count(*) AS cnt FROM dss_nation
  WHERE n_regionkey IS NOT NULL AND n_regionkey NOT IN (SELECT r_regionkey FROM dss_region WHERE r_regionkey IS NOT NULL) GROUP BY n_regionkey
UNION ALL SELECT 'supplier_nation', CAST(s_nationkey AS VARCHAR), count(*) FROM dss_supplier
  WHERE s_nationkey IS NOT NULL AND s_nationkey NOT IN (SELECT n_nationkey FROM dss_nation WHERE n_nationkey IS NOT NULL) GROUP BY s_nationkey
UNION ALL SELECT 'customer_nation', CAST(c_nationkey AS VARCHAR), count(*) FROM dss_customer
  WHERE c_nationkey IS NOT NULL AND c_nationkey NOT IN (SELECT n_nationkey FROM dss_nation WHERE n_nationkey IS NOT NULL) GROUP BY c_nationkey
UNION ALL SELECT 'partsupp_part', CAST(ps_partkey AS VARCHAR), count(*) FROM dss_partsupp
  WHERE ps_partkey IS NOT NULL AND ps_partkey NOT IN (SELECT p_partkey FROM dss_part WHERE p_partkey IS NOT NULL) GROUP BY ps_partkey
UNION ALL SELECT 'partsupp_supplier', CAST(ps_suppkey AS VARCHAR), count(*) FROM dss_partsupp
  WHERE ps_suppkey IS NOT NULL AND ps_suppkey NOT IN (SELECT s_suppkey FROM dss_supplier WHERE s_suppkey IS NOT NULL) GROUP BY ps_suppkey
UNION ALL SELECT 'orders_customer', CAST(o_custkey AS VARCHAR), count(*) FROM dss_orders
  WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM dss_customer WHERE c_custkey IS NOT NULL) GROUP BY o_custkey
UNION ALL SELECT 'lineitem_orders', CAST(l_orderkey AS VARCHAR), count(*) FROM dss_lineitem
  WHERE l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM dss_orders WHERE o_orderkey IS NOT NULL) GROUP BY l_orderkey
UNION ALL SELECT 'lineitem_partsupp', CAST(l_partkey AS VARCHAR) || '|' || CAST(l_suppkey AS VARCHAR), count(*) FROM dss_lineitem l
  WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dss_partsupp WHERE ps_partkey = l.l_partkey AND ps_suppkey = l.l_suppkey)
  GROUP BY l_partkey, l_suppkey
