-- Forecast revenue for four parameter batches in one statement.
WITH lineitem AS (SELECT DISTINCT * FROM dss_lineitem),
     batches(batch_id, d, discount, quantity) AS (
  VALUES (1, DATE '1994-01-01', 0.06, 24), (2, DATE '1995-01-01', 0.02, 25),
         (3, DATE '1997-01-01', 0.09, 24), (4, DATE '1994-01-01', 0.06, 24)
)
SELECT batch_id,
       (SELECT sum(l_extendedprice * l_discount) FROM lineitem
        WHERE l_shipdate >= d AND l_shipdate < d + INTERVAL 1 YEAR
          AND l_discount BETWEEN discount - 0.01 AND discount + 0.01
          AND l_quantity < quantity) AS revenue
FROM batches
ORDER BY batch_id
