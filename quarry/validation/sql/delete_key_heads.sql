-- The first 100 distinct delete keys of each refresh set.
SELECT refresh_set, d_orderkey, CAST(position AS INTEGER) AS position
FROM (SELECT refresh_set, d_orderkey,
             row_number() OVER (PARTITION BY refresh_set ORDER BY d_orderkey) AS position
      FROM (SELECT DISTINCT refresh_set, d_orderkey FROM dss_delete_keys) k) ranked
WHERE position <= 100
