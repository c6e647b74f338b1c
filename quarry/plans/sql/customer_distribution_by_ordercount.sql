-- Customers by (as ordercount) number of orders whose comment does not match %special%requests%.
WITH orders AS (SELECT DISTINCT * FROM dss_orders)
SELECT ordercount, count(*) AS custdist
FROM (
  SELECT c_custkey, count(o_orderkey) AS ordercount
  FROM dss_customer LEFT OUTER JOIN orders
    ON c_custkey = o_custkey AND o_comment NOT LIKE '%special%requests%'
  GROUP BY c_custkey
) c_orders
GROUP BY ordercount
ORDER BY custdist DESC, ordercount DESC
