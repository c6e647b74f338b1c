"""Focused queries, one per relational construct the business queries use.

Each query exercises one construct on the order and line tables (a
comparison filter, a semi join, a two-level aggregate, a date interval …)
so it can be checked, timed and read in isolation. Order and line copies are
counted once, as in the business queries. ``FOCUSED_SQL`` states each
answer in portable SQL over tables named ``dss_*``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import contains_in_order, decode, exact_ratio, in_period, net_price
from quarry.operators import histogram_of_counts, not_in, replicated, top_k, union_all
from quarry.tables import Tables

L, O = "dss_lineitem", "dss_orders"


def D(text: str):
    """A date literal from ``yyyy-mm-dd``."""
    return F.lit(dt.date.fromisoformat(text))


def project_arithmetic(t: Tables) -> DataFrame:
    """Discounted price and charge of every distinct line, exact in decimal."""
    lines = t.distinct(L, ["l_extendedprice", "l_discount", "l_tax"])
    return lines.select(
        "l_orderkey", "l_linenumber",
        net_price().alias("net_price"),
        (net_price() * (F.lit(1) + F.col("l_tax"))).alias("charge"),
    )


def filter_compare(t: Tables) -> DataFrame:
    """Lines received after their commit date with a quantity of at least 45, per ship mode."""
    lines = t.distinct(L, ["l_shipmode"], where=(F.col("l_commitdate") < F.col("l_receiptdate")) & (F.col("l_quantity") >= 45))
    return lines.groupBy("l_shipmode").agg(F.count(F.lit(1)).alias("lines"))


def filter_between(t: Tables) -> DataFrame:
    """Lines of 1994 with a discount from 0.05 to 0.07 and a quantity from 1 to 24, inclusive."""
    lines = t.distinct(L, ["l_extendedprice"], where=F.col("l_shipdate").between(D("1994-01-01"), D("1994-12-31"))
                       & F.col("l_discount").between(F.lit(Decimal("0.05")), F.lit(Decimal("0.07")))
                       & F.col("l_quantity").between(1, 24))
    return lines.agg(F.count(F.lit(1)).alias("lines"), F.sum("l_extendedprice").alias("price"))


def filter_in_list(t: Tables) -> DataFrame:
    """Urgent and high-priority orders per order status."""
    orders = t.distinct(O, ["o_orderstatus"], where=F.col("o_orderpriority").isin("1-URGENT", "2-HIGH"))
    return orders.groupBy("o_orderstatus").agg(F.count(F.lit(1)).alias("orders"))


def filter_like(t: Tables) -> DataFrame:
    """Parts matching a prefix, a suffix, an infix, a two-word and a negated pattern."""
    p = t.part
    return p.agg(
        F.count_if(F.col("p_type").startswith("PROMO")).alias("promo_prefix"),
        F.count_if(F.col("p_type").endswith("BRASS")).alias("brass_suffix"),
        F.count_if(F.col("p_name").contains("green")).alias("green_infix"),
        F.count_if(contains_in_order("p_name", "red", "blue")).alias("red_then_blue"),
        F.count_if(~F.col("p_container").like("%BOX")).alias("not_box"),
    )


def filter_boolean(t: Tables) -> DataFrame:
    """Lines meeting nested AND and OR conditions, per ship mode."""
    cond = ((F.col("l_shipmode") == "AIR") & (F.col("l_quantity") < 10)) | (
        (F.col("l_shipmode") == "MAIL") & ((F.col("l_discount") >= Decimal("0.09")) | (F.col("l_tax") == 0))
    )
    return t.distinct(L, ["l_shipmode"], where=cond).groupBy("l_shipmode").agg(F.count(F.lit(1)).alias("lines"))


def project_case(t: Tables) -> DataFrame:
    """Orders per size class chosen by a searched CASE on the total price."""
    size = F.when(F.col("o_totalprice") > 300000, "large").when(F.col("o_totalprice") > 100000, "medium").otherwise("small")
    return t.distinct(O, ["o_totalprice"]).groupBy(size.alias("size_class")).agg(F.count(F.lit(1)).alias("orders"))


def project_subrelation(t: Tables) -> DataFrame:
    """Customers with at least 20 orders, through a derived table with renamed columns."""
    per = t.distinct(O, ["o_custkey", "o_totalprice"]).groupBy("o_custkey").agg(
        F.count(F.lit(1)), F.sum("o_totalprice")
    ).toDF("cust", "orders", "spend")
    return per.filter(F.col("orders") >= 20)


def join_inner(t: Tables) -> DataFrame:
    """Lines per (order status, line status), lines joined to their orders."""
    lines = t.distinct(L, ["l_linestatus"])
    orders = t.distinct(O, ["o_orderstatus"])
    return lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).groupBy("o_orderstatus", "l_linestatus").agg(
        F.count(F.lit(1)).alias("lines")
    )


def join_composite(t: Tables) -> DataFrame:
    """Supply cost of the shipped quantity per ship mode, joining on part and supplier."""
    lines = t.distinct(L, ["l_partkey", "l_suppkey", "l_quantity", "l_shipmode"])
    ps = t.partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost")
    j = lines.join(ps, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")))
    return j.groupBy("l_shipmode").agg(F.sum(F.col("l_quantity") * F.col("ps_supplycost")).alias("cost"))


def join_multiway(t: Tables) -> DataFrame:
    """1995 revenue per region of the customer's nation, across six tables."""
    nation = replicated(t.nation.select("n_nationkey", "n_regionkey"))
    region = replicated(t.region.select("r_regionkey", "r_name"))
    orders = t.distinct(O, ["o_custkey"], where=in_period("o_orderdate", "1995-01-01", 1, "year"))
    j = (
        t.distinct(L, ["l_suppkey", "l_extendedprice", "l_discount"])
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(t.customer.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
        .join(t.supplier.select("s_suppkey"), F.col("l_suppkey") == F.col("s_suppkey"))
        .join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
        .join(region, F.col("n_regionkey") == F.col("r_regionkey"))
    )
    return j.groupBy("r_name").agg(F.sum(net_price()).alias("revenue"))


def join_self_alias(t: Tables) -> DataFrame:
    """Lines whose customer and supplier nations differ but share a region, per region."""
    n1 = replicated(t.nation.select(F.col("n_nationkey").alias("cn"), F.col("n_regionkey").alias("cr")))
    n2 = replicated(t.nation.select(F.col("n_nationkey").alias("sn"), F.col("n_regionkey").alias("sr")))
    j = (
        t.distinct(L, ["l_suppkey"])
        .join(t.distinct(O, ["o_custkey"]), F.col("l_orderkey") == F.col("o_orderkey"))
        .join(t.customer.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
        .join(t.supplier.select("s_suppkey", "s_nationkey"), F.col("l_suppkey") == F.col("s_suppkey"))
        .join(n1, F.col("c_nationkey") == F.col("cn"))
        .join(n2, F.col("s_nationkey") == F.col("sn"))
        .filter((F.col("cr") == F.col("sr")) & (F.col("cn") != F.col("sn")))
    )
    return j.groupBy(F.col("cr").alias("r_regionkey")).agg(F.count(F.lit(1)).alias("lines"))


def join_left_outer(t: Tables) -> DataFrame:
    """Every customer with its number of 1996 orders, zero included (filter in the join)."""
    orders = t.distinct(O, ["o_custkey"], where=in_period("o_orderdate", "1996-01-01", 1, "year"))
    counts = orders.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n"))
    return t.customer.select("c_custkey").join(counts, F.col("c_custkey") == F.col("o_custkey"), "left").select(
        "c_custkey", F.coalesce("n", F.lit(0)).cast("bigint").alias("orders_1996")
    )


def join_semi(t: Tables) -> DataFrame:
    """Customers with at least one urgent order, per market segment."""
    urgent = t.orders.filter(F.col("o_orderpriority") == "1-URGENT").select("o_custkey")
    return t.customer.join(urgent, F.col("c_custkey") == F.col("o_custkey"), "left_semi").groupBy("c_mktsegment").agg(
        F.count(F.lit(1)).alias("customers")
    )


def join_anti(t: Tables) -> DataFrame:
    """Parts with no line shipped in 1997, per brand."""
    ordered = t.lineitem.filter(in_period("l_shipdate", "1997-01-01", 1, "year")).select("l_partkey")
    return t.part.join(ordered, F.col("p_partkey") == F.col("l_partkey"), "left_anti").groupBy("p_brand").agg(
        F.count(F.lit(1)).alias("parts")
    )


def join_not_in(t: Tables) -> DataFrame:
    """Parts whose key is NOT IN the parts of lines with a quantity above 45."""
    big = t.lineitem.filter(F.col("l_quantity") > 45).select("l_partkey")
    return not_in(t.part.select("p_partkey", "p_brand"), "p_partkey", big, "l_partkey").select("p_partkey")


def join_theta_residual(t: Tables) -> DataFrame:
    """Orders that have a line from another supplier than some other line, per status.

    The equality-plus-inequality self join is answered from each order's
    smallest and largest supplier, so no pairs of lines are formed.
    """
    per = t.lineitem.groupBy("l_orderkey").agg(F.min("l_suppkey").alias("lo"), F.max("l_suppkey").alias("hi"))
    multi = per.filter(F.col("lo") != F.col("hi")).select("l_orderkey")
    orders = t.distinct(O, ["o_orderstatus"]).join(multi, F.col("o_orderkey") == F.col("l_orderkey"), "left_semi")
    return orders.groupBy("o_orderstatus").agg(F.count(F.lit(1)).alias("orders"))


def join_disjunctive(t: Tables) -> DataFrame:
    """Lines matching one of two part profiles, the join key shared by both branches, per brand."""
    parts = t.part.select("p_partkey", "p_brand", "p_container", "p_size")
    j = t.distinct(L, ["l_partkey", "l_quantity"]).join(parts, F.col("l_partkey") == F.col("p_partkey")).filter(
        ((F.col("p_brand") == "Brand#12") & F.col("p_container").startswith("SM") & (F.col("l_quantity") <= 20))
        | ((F.col("p_brand") == "Brand#23") & (F.col("p_size") <= 10))
    )
    return j.groupBy("p_brand").agg(F.count(F.lit(1)).alias("lines"))


def subquery_scalar(t: Tables) -> DataFrame:
    """Customers whose balance exceeds the average balance, per segment (scalar subquery)."""
    stats = t.customer.agg(F.sum("c_acctbal").alias("s"), F.count(F.lit(1)).alias("n"))
    above = t.customer.filter(F.col("c_acctbal") * stats.select("n").scalar() > stats.select("s").scalar())
    return above.groupBy("c_mktsegment").agg(F.count(F.lit(1)).alias("customers"))


def subquery_correlated(t: Tables) -> DataFrame:
    """Lines whose quantity exceeds their part's average quantity, per ship mode."""
    lines = t.distinct(L, ["l_partkey", "l_quantity", "l_shipmode"])
    avg = lines.groupBy(F.col("l_partkey").alias("a_part")).agg(F.sum("l_quantity").alias("qs"), F.count(F.lit(1)).alias("qn"))
    j = lines.join(avg, F.col("l_partkey") == F.col("a_part")).filter(F.col("l_quantity") * F.col("qn") > F.col("qs"))
    return j.groupBy("l_shipmode").agg(F.count(F.lit(1)).alias("lines"))


def agg_global(t: Tables) -> DataFrame:
    """Smallest, largest and total price and the mean quantity over all distinct lines."""
    lines = t.distinct(L, ["l_extendedprice", "l_quantity"])
    return lines.agg(
        F.min("l_extendedprice").alias("min_price"), F.max("l_extendedprice").alias("max_price"),
        F.sum("l_extendedprice").alias("sum_price"), exact_ratio(F.sum("l_quantity"), F.count(F.lit(1))).alias("avg_qty"),
    )


def agg_grouped(t: Tables) -> DataFrame:
    """Quantity sum, mean discount and line count per return flag and ship mode."""
    lines = t.distinct(L, ["l_returnflag", "l_shipmode", "l_quantity", "l_discount"])
    g = lines.groupBy("l_returnflag", "l_shipmode").agg(
        F.sum("l_quantity").alias("sum_qty"), F.sum("l_discount").alias("_d"), F.count(F.lit(1)).alias("lines")
    )
    return g.select("l_returnflag", "l_shipmode", "sum_qty", exact_ratio("_d", "lines").alias("avg_disc"), "lines")


def agg_count_distinct(t: Tables) -> DataFrame:
    """Distinct ordering customers per order priority."""
    return t.orders.groupBy("o_orderpriority").agg(F.count_distinct("o_custkey").alias("customers"))


def agg_conditional(t: Tables) -> DataFrame:
    """Per ship mode: quantity of discounted lines and the count of untaxed lines."""
    lines = t.distinct(L, ["l_shipmode", "l_quantity", "l_discount", "l_tax"])
    return lines.groupBy("l_shipmode").agg(
        F.sum(F.when(F.col("l_discount") > Decimal("0.05"), F.col("l_quantity")).otherwise(F.lit(0))).alias("discounted_qty"),
        F.sum(F.when(F.col("l_tax") == 0, 1).otherwise(0)).alias("untaxed_lines"),
    )


def agg_ratio(t: Tables) -> DataFrame:
    """Share of each ship year's revenue shipped by air."""
    lines = t.distinct(L, ["l_shipdate", "l_shipmode", "l_extendedprice", "l_discount"])
    g = lines.groupBy(F.year("l_shipdate").alias("year")).agg(
        F.sum(F.when(F.col("l_shipmode") == "AIR", net_price()).otherwise(F.lit(0))).alias("_air"),
        F.sum(net_price()).alias("_all"),
    )
    return g.select("year", exact_ratio("_air", "_all").alias("air_share"))


def agg_having(t: Tables) -> DataFrame:
    """Customers with more than 20 orders and their order count."""
    g = t.distinct(O, ["o_custkey"]).groupBy("o_custkey").agg(F.count(F.lit(1)).alias("orders"))
    return g.filter(F.col("orders") > 20)


def agg_two_level(t: Tables) -> DataFrame:
    """Histogram of orders by their number of distinct lines."""
    per = t.distinct(L, []).groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("line_count"))
    return histogram_of_counts(per, "line_count", "orders")


def sort_multi_key(t: Tables) -> DataFrame:
    """Distinct orders by priority, then total price descending, then key."""
    orders = t.distinct(O, ["o_orderpriority", "o_totalprice"])
    return orders.orderBy("o_orderpriority", F.col("o_totalprice").desc(), "o_orderkey")


def top_k_orders(t: Tables, k: int = 10) -> DataFrame:
    """The ten most expensive distinct orders, ties by key."""
    orders = t.distinct(O, ["o_custkey", "o_totalprice"])
    return top_k(orders, [F.col("o_totalprice").desc(), "o_orderkey"], k)


def union_all_orders(t: Tables) -> DataFrame:
    """Base and new orders as one bag, tagged with their source table."""
    base = t.orders.select("o_orderkey", "o_totalprice", F.lit("base").alias("source"))
    new = t["dss_new_orders"].select("o_orderkey", "o_totalprice", F.lit("new").alias("source"))
    return union_all([base, new])


def fn_date_interval(t: Tables) -> DataFrame:
    """Each distinct order's date 90 days before, and 3 months and 1 year after."""
    orders = t.distinct(O, ["o_orderdate"])
    return orders.select(
        "o_orderkey", F.date_sub("o_orderdate", 90).alias("minus_90_days"),
        F.add_months("o_orderdate", 3).alias("plus_3_months"), F.add_months("o_orderdate", 12).alias("plus_1_year"),
    )


def fn_extract_year(t: Tables) -> DataFrame:
    """Distinct orders per order year."""
    return t.distinct(O, ["o_orderdate"]).groupBy(F.year("o_orderdate").alias("year")).agg(F.count(F.lit(1)).alias("orders"))


def fn_substring(t: Tables) -> DataFrame:
    """Customers per phone country code (first two characters; null phones form their own group)."""
    return t.customer.groupBy(F.substring("c_phone", 1, 2).alias("cntrycode")).agg(F.count(F.lit(1)).alias("customers"))


def fn_decode(t: Tables) -> DataFrame:
    """Distinct orders per priority rank mapped by a value lookup with a default."""
    rank = decode("o_orderpriority", [("1-URGENT", 1), ("2-HIGH", 2), ("3-MEDIUM", 3)], 9)
    return t.distinct(O, ["o_orderpriority"]).groupBy(rank.alias("rank")).agg(F.count(F.lit(1)).alias("orders"))


FOCUSED = {
    "project_arithmetic": project_arithmetic, "filter_compare": filter_compare, "filter_between": filter_between,
    "filter_in_list": filter_in_list, "filter_like": filter_like, "filter_boolean": filter_boolean,
    "project_case": project_case, "project_subrelation": project_subrelation, "join_inner": join_inner,
    "join_composite": join_composite, "join_multiway": join_multiway, "join_self_alias": join_self_alias,
    "join_left_outer": join_left_outer, "join_semi": join_semi, "join_anti": join_anti, "join_not_in": join_not_in,
    "join_theta_residual": join_theta_residual, "join_disjunctive": join_disjunctive,
    "subquery_scalar": subquery_scalar, "subquery_correlated": subquery_correlated, "agg_global": agg_global,
    "agg_grouped": agg_grouped, "agg_count_distinct": agg_count_distinct, "agg_conditional": agg_conditional,
    "agg_ratio": agg_ratio, "agg_having": agg_having, "agg_two_level": agg_two_level,
    "sort_multi_key": sort_multi_key, "top_k": top_k_orders, "union_all": union_all_orders,
    "fn_date_interval": fn_date_interval, "fn_extract_year": fn_extract_year, "fn_substring": fn_substring,
    "fn_decode": fn_decode,
}
"""The focused queries by the construct they exercise."""

_LD = "(SELECT DISTINCT * FROM dss_lineitem)"
_OD = "(SELECT DISTINCT * FROM dss_orders)"

FOCUSED_SQL = {
    "project_arithmetic": f"SELECT l_orderkey, l_linenumber, l_extendedprice * (1 - l_discount) AS net_price, l_extendedprice * (1 - l_discount) * (1 + l_tax) AS charge FROM {_LD} l",
    "filter_compare": f"SELECT l_shipmode, count(*) AS lines FROM {_LD} l WHERE l_commitdate < l_receiptdate AND l_quantity >= 45 GROUP BY l_shipmode",
    "filter_between": f"SELECT count(*) AS lines, sum(l_extendedprice) AS price FROM {_LD} l WHERE l_shipdate BETWEEN DATE '1994-01-01' AND DATE '1994-12-31' AND l_discount BETWEEN 0.05 AND 0.07 AND l_quantity BETWEEN 1 AND 24",
    "filter_in_list": f"SELECT o_orderstatus, count(*) AS orders FROM {_OD} o WHERE o_orderpriority IN ('1-URGENT', '2-HIGH') GROUP BY o_orderstatus",
    "filter_like": "SELECT count(*) FILTER (WHERE p_type LIKE 'PROMO%') AS promo_prefix, count(*) FILTER (WHERE p_type LIKE '%BRASS') AS brass_suffix, count(*) FILTER (WHERE p_name LIKE '%green%') AS green_infix, count(*) FILTER (WHERE p_name LIKE '%red%blue%') AS red_then_blue, count(*) FILTER (WHERE p_container NOT LIKE '%BOX') AS not_box FROM dss_part",
    "filter_boolean": f"SELECT l_shipmode, count(*) AS lines FROM {_LD} l WHERE (l_shipmode = 'AIR' AND l_quantity < 10) OR (l_shipmode = 'MAIL' AND (l_discount >= 0.09 OR l_tax = 0)) GROUP BY l_shipmode",
    "project_case": f"SELECT CASE WHEN o_totalprice > 300000 THEN 'large' WHEN o_totalprice > 100000 THEN 'medium' ELSE 'small' END AS size_class, count(*) AS orders FROM {_OD} o GROUP BY 1",
    "project_subrelation": f"SELECT * FROM (SELECT o_custkey, count(*), sum(o_totalprice) FROM {_OD} o GROUP BY o_custkey) AS per(cust, orders, spend) WHERE orders >= 20",
    "join_inner": f"SELECT o_orderstatus, l_linestatus, count(*) AS lines FROM {_LD} l JOIN {_OD} o ON l_orderkey = o_orderkey GROUP BY 1, 2",
    "join_composite": f"SELECT l_shipmode, sum(l_quantity * ps_supplycost) AS cost FROM {_LD} l JOIN dss_partsupp ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey GROUP BY l_shipmode",
    "join_multiway": f"SELECT r_name, sum(l_extendedprice * (1 - l_discount)) AS revenue FROM {_LD} l JOIN {_OD} o ON l_orderkey = o_orderkey JOIN dss_customer ON o_custkey = c_custkey JOIN dss_supplier ON l_suppkey = s_suppkey JOIN dss_nation ON c_nationkey = n_nationkey JOIN dss_region ON n_regionkey = r_regionkey WHERE o_orderdate >= DATE '1995-01-01' AND o_orderdate < DATE '1996-01-01' GROUP BY r_name",
    "join_self_alias": f"SELECT n1.n_regionkey AS r_regionkey, count(*) AS lines FROM {_LD} l JOIN {_OD} o ON l_orderkey = o_orderkey JOIN dss_customer ON o_custkey = c_custkey JOIN dss_supplier ON l_suppkey = s_suppkey JOIN dss_nation n1 ON c_nationkey = n1.n_nationkey JOIN dss_nation n2 ON s_nationkey = n2.n_nationkey WHERE n1.n_regionkey = n2.n_regionkey AND n1.n_nationkey <> n2.n_nationkey GROUP BY 1",
    "join_left_outer": f"SELECT c_custkey, count(o_orderkey) AS orders_1996 FROM dss_customer LEFT JOIN {_OD} o ON c_custkey = o_custkey AND o_orderdate >= DATE '1996-01-01' AND o_orderdate < DATE '1997-01-01' GROUP BY c_custkey",
    "join_semi": "SELECT c_mktsegment, count(*) AS customers FROM dss_customer WHERE EXISTS (SELECT 1 FROM dss_orders WHERE o_custkey = c_custkey AND o_orderpriority = '1-URGENT') GROUP BY c_mktsegment",
    "join_anti": "SELECT p_brand, count(*) AS parts FROM dss_part WHERE NOT EXISTS (SELECT 1 FROM dss_lineitem WHERE l_partkey = p_partkey AND l_shipdate >= DATE '1997-01-01' AND l_shipdate < DATE '1998-01-01') GROUP BY p_brand",
    "join_not_in": "SELECT p_partkey FROM dss_part WHERE p_partkey NOT IN (SELECT l_partkey FROM dss_lineitem WHERE l_quantity > 45)",
    "join_theta_residual": f"SELECT o_orderstatus, count(*) AS orders FROM {_OD} o WHERE EXISTS (SELECT 1 FROM dss_lineitem l1 JOIN dss_lineitem l2 ON l1.l_orderkey = l2.l_orderkey AND l1.l_suppkey <> l2.l_suppkey WHERE l1.l_orderkey = o_orderkey) GROUP BY o_orderstatus",
    "join_disjunctive": f"SELECT p_brand, count(*) AS lines FROM {_LD} l JOIN dss_part ON l_partkey = p_partkey WHERE (p_brand = 'Brand#12' AND p_container LIKE 'SM%' AND l_quantity <= 20) OR (p_brand = 'Brand#23' AND p_size <= 10) GROUP BY p_brand",
    "subquery_scalar": "SELECT c_mktsegment, count(*) AS customers FROM dss_customer WHERE c_acctbal * (SELECT count(*) FROM dss_customer) > (SELECT sum(c_acctbal) FROM dss_customer) GROUP BY c_mktsegment",
    "subquery_correlated": f"WITH l AS {_LD} SELECT l_shipmode, count(*) AS lines FROM l WHERE l_quantity * (SELECT count(*) FROM l l2 WHERE l2.l_partkey = l.l_partkey) > (SELECT sum(l_quantity) FROM l l2 WHERE l2.l_partkey = l.l_partkey) GROUP BY l_shipmode",
    "agg_global": f"SELECT min(l_extendedprice) AS min_price, max(l_extendedprice) AS max_price, sum(l_extendedprice) AS sum_price, CAST(sum(l_quantity) AS DOUBLE) / count(*) AS avg_qty FROM {_LD} l",
    "agg_grouped": f"SELECT l_returnflag, l_shipmode, sum(l_quantity) AS sum_qty, CAST(sum(l_discount) AS DOUBLE) / count(*) AS avg_disc, count(*) AS lines FROM {_LD} l GROUP BY 1, 2",
    "agg_count_distinct": "SELECT o_orderpriority, count(DISTINCT o_custkey) AS customers FROM dss_orders GROUP BY 1",
    "agg_conditional": f"SELECT l_shipmode, sum(CASE WHEN l_discount > 0.05 THEN l_quantity ELSE 0 END) AS discounted_qty, sum(CASE WHEN l_tax = 0 THEN 1 ELSE 0 END) AS untaxed_lines FROM {_LD} l GROUP BY 1",
    "agg_ratio": f"SELECT CAST(year(l_shipdate) AS INTEGER) AS year, CAST(sum(CASE WHEN l_shipmode = 'AIR' THEN l_extendedprice * (1 - l_discount) ELSE 0 END) AS DOUBLE) / CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS air_share FROM {_LD} l GROUP BY 1",
    "agg_having": f"SELECT o_custkey, count(*) AS orders FROM {_OD} o GROUP BY o_custkey HAVING count(*) > 20",
    "agg_two_level": "SELECT line_count, count(*) AS orders FROM (SELECT l_orderkey, count(*) AS line_count FROM (SELECT DISTINCT l_orderkey, l_linenumber FROM dss_lineitem) l GROUP BY l_orderkey) c GROUP BY line_count",
    "sort_multi_key": f"SELECT o_orderkey, o_orderpriority, o_totalprice FROM {_OD} o ORDER BY o_orderpriority, o_totalprice DESC, o_orderkey",
    "top_k": f"SELECT o_orderkey, o_custkey, o_totalprice FROM {_OD} o ORDER BY o_totalprice DESC, o_orderkey LIMIT 10",
    "union_all": "SELECT o_orderkey, o_totalprice, 'base' AS source FROM dss_orders UNION ALL SELECT o_orderkey, o_totalprice, 'new' FROM dss_new_orders",
    "fn_date_interval": f"SELECT o_orderkey, CAST(o_orderdate - INTERVAL 90 DAY AS DATE) AS minus_90_days, CAST(o_orderdate + INTERVAL 3 MONTH AS DATE) AS plus_3_months, CAST(o_orderdate + INTERVAL 1 YEAR AS DATE) AS plus_1_year FROM {_OD} o",
    "fn_extract_year": f"SELECT CAST(year(o_orderdate) AS INTEGER) AS year, count(*) AS orders FROM {_OD} o GROUP BY 1",
    "fn_substring": "SELECT substring(c_phone, 1, 2) AS cntrycode, count(*) AS customers FROM dss_customer GROUP BY 1",
    "fn_decode": f"SELECT CASE o_orderpriority WHEN '1-URGENT' THEN 1 WHEN '2-HIGH' THEN 2 WHEN '3-MEDIUM' THEN 3 ELSE 9 END AS rank, count(*) AS orders FROM {_OD} o GROUP BY 1",
}
"""What each focused query returns, in portable SQL."""

ORDERED = frozenset({"sort_multi_key", "top_k"})
"""Focused queries whose row order is part of the answer."""


def _on_folder(query):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return query(Tables.load(spark, folder))

    job.__name__ = f"{query.__name__}_job"
    job.__doc__ = query.__doc__
    return job

project_arithmetic_job = _on_folder(project_arithmetic)
filter_compare_job = _on_folder(filter_compare)
filter_between_job = _on_folder(filter_between)
filter_in_list_job = _on_folder(filter_in_list)
filter_like_job = _on_folder(filter_like)
filter_boolean_job = _on_folder(filter_boolean)
project_case_job = _on_folder(project_case)
project_subrelation_job = _on_folder(project_subrelation)
join_inner_job = _on_folder(join_inner)
join_composite_job = _on_folder(join_composite)
join_multiway_job = _on_folder(join_multiway)
join_self_alias_job = _on_folder(join_self_alias)
join_left_outer_job = _on_folder(join_left_outer)
join_semi_job = _on_folder(join_semi)
join_anti_job = _on_folder(join_anti)
join_not_in_job = _on_folder(join_not_in)
join_theta_residual_job = _on_folder(join_theta_residual)
join_disjunctive_job = _on_folder(join_disjunctive)
subquery_scalar_job = _on_folder(subquery_scalar)
subquery_correlated_job = _on_folder(subquery_correlated)
agg_global_job = _on_folder(agg_global)
agg_grouped_job = _on_folder(agg_grouped)
agg_count_distinct_job = _on_folder(agg_count_distinct)
agg_conditional_job = _on_folder(agg_conditional)
agg_ratio_job = _on_folder(agg_ratio)
agg_having_job = _on_folder(agg_having)
agg_two_level_job = _on_folder(agg_two_level)
sort_multi_key_job = _on_folder(sort_multi_key)
top_k_orders_job = _on_folder(top_k_orders)
union_all_orders_job = _on_folder(union_all_orders)
fn_date_interval_job = _on_folder(fn_date_interval)
fn_extract_year_job = _on_folder(fn_extract_year)
fn_substring_job = _on_folder(fn_substring)
fn_decode_job = _on_folder(fn_decode)
