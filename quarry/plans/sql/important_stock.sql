-- Parts above 0.0001 of HESTMARK suppliers' total stock value.
WITH stock AS (
  SELECT ps_partkey, ps_supplycost * ps_availqty AS v
  FROM dss_partsupp, dss_supplier, dss_nation
  WHERE ps_suppkey = s_suppkey AND s_nationkey = n_nationkey AND n_name = 'HESTMARK'
)
SELECT ps_partkey, CAST(sum(v) AS DECIMAL(38,2)) AS value
FROM stock
GROUP BY ps_partkey
HAVING sum(v) > (SELECT sum(v) * 0.0001 FROM stock)
ORDER BY value DESC, ps_partkey
