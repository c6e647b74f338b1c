-- Distinct orders without refresh set 1's delete keys.
SELECT DISTINCT * FROM dss_orders
WHERE o_orderkey NOT IN (SELECT d_orderkey FROM dss_delete_keys WHERE refresh_set = 1)
