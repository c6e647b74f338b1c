-- Distinct orders plus refresh set 1's new orders whose key is absent.
WITH base AS (SELECT DISTINCT * FROM dss_orders),
     new AS (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate,
                             o_orderpriority, o_clerk, o_shippriority, o_comment
             FROM dss_new_orders WHERE refresh_set = 1)
SELECT * FROM base
UNION ALL
SELECT * FROM new WHERE o_orderkey NOT IN (SELECT o_orderkey FROM base)
