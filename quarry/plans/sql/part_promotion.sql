-- DUNMARCH suppliers with stock above half their 1994 shipments of 'forest' parts.
WITH lineitem AS (SELECT DISTINCT * FROM dss_lineitem),
     shipped AS (
  SELECT l_partkey, l_suppkey, sum(l_quantity) AS qty
  FROM lineitem
  WHERE l_shipdate >= DATE '1994-01-01' AND l_shipdate < DATE '1995-01-01'
  GROUP BY l_partkey, l_suppkey
)
SELECT s_name, s_address
FROM dss_supplier, dss_nation
WHERE s_nationkey = n_nationkey AND n_name = 'DUNMARCH'
  AND s_suppkey IN (
    SELECT ps_suppkey FROM dss_partsupp, shipped
    WHERE ps_partkey = l_partkey AND ps_suppkey = l_suppkey
      AND ps_partkey IN (SELECT p_partkey FROM dss_part WHERE p_name LIKE 'forest%')
      AND ps_availqty > 0.5 * qty)
ORDER BY s_name
