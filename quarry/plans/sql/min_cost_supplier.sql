-- Region OCCIDENS suppliers at the region's lowest cost for size-15 BRASS parts.
WITH offers AS (
  SELECT ps_partkey, ps_suppkey, ps_supplycost
  FROM dss_partsupp, dss_supplier, dss_nation, dss_region
  WHERE s_suppkey = ps_suppkey AND s_nationkey = n_nationkey
    AND n_regionkey = r_regionkey AND r_name = 'OCCIDENS'
)
SELECT s_acctbal, s_name, n_name, p_partkey, p_mfgr, s_address, s_phone, s_comment
FROM dss_part, dss_supplier, dss_partsupp, dss_nation, dss_region
WHERE p_partkey = ps_partkey AND s_suppkey = ps_suppkey
  AND p_size = 15 AND p_type LIKE '%BRASS'
  AND s_nationkey = n_nationkey AND n_regionkey = r_regionkey AND r_name = 'OCCIDENS'
  AND ps_supplycost = (SELECT min(o.ps_supplycost) FROM offers o WHERE o.ps_partkey = p_partkey)
ORDER BY s_acctbal DESC, n_name, s_name, p_partkey
LIMIT 100
