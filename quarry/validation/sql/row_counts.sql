-- Row count of each of the eight tables, as stored.
SELECT 'dss_region' AS table_name, count(*) AS cnt FROM dss_region
UNION ALL SELECT 'dss_nation', count(*) FROM dss_nation
UNION ALL SELECT 'dss_supplier', count(*) FROM dss_supplier
UNION ALL SELECT 'dss_customer', count(*) FROM dss_customer
UNION ALL SELECT 'dss_part', count(*) FROM dss_part
UNION ALL SELECT 'dss_partsupp', count(*) FROM dss_partsupp
UNION ALL SELECT 'dss_orders', count(*) FROM dss_orders
UNION ALL SELECT 'dss_lineitem', count(*) FROM dss_lineitem
