-- Every distinct line with what its order, customer, part, supplier and supply row know.
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag,
       l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode,
       o_custkey, o_orderstatus, o_orderdate, o_orderpriority, c_mktsegment, cn.n_name AS cust_nation, cr.r_name AS cust_region,
       sn.n_name AS supp_nation, sr.r_name AS supp_region, p_name, p_brand, p_type, p_size, p_container, ps_supplycost,
       l_extendedprice * (1 - l_discount) AS revenue,
       l_extendedprice * (1 - l_discount) - ps_supplycost * l_quantity AS profit
FROM (SELECT DISTINCT * FROM dss_lineitem) l
LEFT JOIN (SELECT DISTINCT * FROM dss_orders) o ON l_orderkey = o_orderkey
LEFT JOIN dss_customer c ON o_custkey = c_custkey
LEFT JOIN dss_nation cn ON c_nationkey = cn.n_nationkey LEFT JOIN dss_region cr ON cn.n_regionkey = cr.r_regionkey
LEFT JOIN dss_supplier s ON l_suppkey = s_suppkey
LEFT JOIN dss_nation sn ON s_nationkey = sn.n_nationkey LEFT JOIN dss_region sr ON sn.n_regionkey = sr.r_regionkey
LEFT JOIN dss_part p ON l_partkey = p_partkey
LEFT JOIN dss_partsupp ps ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
