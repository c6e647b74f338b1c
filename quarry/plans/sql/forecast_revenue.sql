-- 1994 revenue from discounts of 0.05 to 0.07 on lines of fewer than 24 units.
WITH lineitem AS (SELECT DISTINCT * FROM dss_lineitem)
SELECT sum(l_extendedprice * l_discount) AS revenue
FROM lineitem
WHERE l_shipdate >= DATE '1994-01-01' AND l_shipdate < DATE '1995-01-01'
  AND l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24
