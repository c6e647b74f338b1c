-- Yearly revenue of Brand#23 MED BOX lines below a fifth of the part's average quantity.
WITH lineitem AS (SELECT DISTINCT * FROM dss_lineitem)
SELECT CAST(sum(l_extendedprice) AS DOUBLE) / 7.0 AS avg_yearly
FROM lineitem, dss_part
WHERE p_partkey = l_partkey AND p_brand = 'Brand#23' AND p_container = 'MED BOX'
  AND l_quantity * 5 * (SELECT count(*) FROM lineitem l2 WHERE l2.l_partkey = p_partkey)
      < (SELECT sum(l_quantity) FROM lineitem l2 WHERE l2.l_partkey = p_partkey)
