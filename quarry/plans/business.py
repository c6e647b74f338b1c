"""The twenty-two business queries of the decision-support workload.

Each query is a function of a :class:`~quarry.tables.Tables` bundle and its
parameters (defaults are the standard validation values), and returns a
DataFrame in the documented column order. Plans are written so that:

* filters and projections come first, so they reach the Parquet scans;
* exact repeated rows of the order and line tables are removed after those
  filters (see :meth:`Tables.distinct`), with map-side combining;
* keys that can be hot (one part on many lines, one customer with many
  orders) are only ever grouped with partial aggregation before the shuffle,
  or joined against a side with one row per key, which adaptive execution
  can split; no unpartitioned window or cross join is used;
* only the fixed-size nation and region tables are forced to broadcast;
  everything else is sized by the planner at run time;
* every money sum is exact ``decimal``; ratios and averages divide exact sums
  once, at the end.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import (
    as_date,
    charge,
    contains_in_order,
    exact_ratio,
    in_period,
    net_price,
)
from quarry.operators import histogram_of_counts, replicated, top_k
from quarry.tables import Tables

LINES = "dss_lineitem"
ORDERS = "dss_orders"


def _nations_of_region(t: Tables, region: str) -> DataFrame:
    r = t.region.filter(F.col("r_name") == region).select("r_regionkey")
    return replicated(
        t.nation.join(replicated(r), F.col("n_regionkey") == F.col("r_regionkey")).select(
            "n_nationkey", "n_name"
        )
    )


def _nation_named(t: Tables, name: str) -> DataFrame:
    return replicated(t.nation.filter(F.col("n_name") == name).select("n_nationkey", "n_name"))


def pricing_summary(t: Tables, delta: int = 90) -> DataFrame:
    """Totals of shipped lines by return flag and line status, for lines
    shipped by ``1998-12-01 − delta`` days."""
    cutoff = F.date_sub(F.lit(_dt.date(1998, 12, 1)), delta)
    lines = t.distinct(
        LINES,
        [
            "l_returnflag",
            "l_linestatus",
            "l_quantity",
            "l_extendedprice",
            "l_discount",
            "l_tax",
        ],
        where=F.col("l_shipdate") <= cutoff,
    )
    agg = lines.groupBy("l_returnflag", "l_linestatus").agg(
        F.sum("l_quantity").alias("sum_qty"),
        F.sum("l_extendedprice").alias("sum_base_price"),
        F.sum(net_price()).alias("sum_disc_price"),
        F.sum(charge()).alias("sum_charge"),
        F.sum("l_discount").alias("_sum_disc"),
        F.count(F.lit(1)).alias("count_order"),
    )
    return agg.select(
        "l_returnflag",
        "l_linestatus",
        "sum_qty",
        "sum_base_price",
        "sum_disc_price",
        "sum_charge",
        exact_ratio("sum_qty", "count_order").alias("avg_qty"),
        exact_ratio("sum_base_price", "count_order").alias("avg_price"),
        exact_ratio("_sum_disc", "count_order").alias("avg_disc"),
        "count_order",
    ).orderBy("l_returnflag", "l_linestatus")


def min_cost_supplier(
    t: Tables,
    size: int = 15,
    type_suffix: str = "BRASS",
    region: str = "OCCIDENS",
    limit: int | None = 100,
) -> DataFrame:
    """Suppliers of the region offering a part at the region's lowest supply
    cost, for parts of one size and type suffix; ties are kept."""
    nations = _nations_of_region(t, region)
    parts = t.part.filter((F.col("p_size") == size) & F.col("p_type").endswith(type_suffix)).select(
        "p_partkey", "p_mfgr"
    )
    suppliers = t.supplier.join(nations, F.col("s_nationkey") == F.col("n_nationkey")).select(
        "s_suppkey", "s_name", "s_address", "s_phone", "s_acctbal", "s_comment", "n_name"
    )
    offers = (
        t.partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost")
        .join(parts.select("p_partkey"), F.col("ps_partkey") == F.col("p_partkey"), "left_semi")
        .join(suppliers.select("s_suppkey"), F.col("ps_suppkey") == F.col("s_suppkey"), "left_semi")
    )
    cheapest = offers.groupBy("ps_partkey").agg(F.min("ps_supplycost").alias("min_cost"))
    best = offers.join(
        cheapest,
        (offers["ps_partkey"] == cheapest["ps_partkey"])
        & (offers["ps_supplycost"] == cheapest["min_cost"]),
        "left_semi",
    )
    rows = best.join(suppliers, F.col("ps_suppkey") == F.col("s_suppkey")).join(
        parts, F.col("ps_partkey") == F.col("p_partkey")
    )
    out = rows.select(
        "s_acctbal", "s_name", "n_name", "p_partkey", "p_mfgr", "s_address", "s_phone", "s_comment"
    )
    return top_k(
        out, [F.col("s_acctbal").desc(), "n_name", "s_name", "p_partkey"], limit
    )


def shipping_priority(
    t: Tables,
    segment: str = "BUILDING",
    date: str = "1995-03-15",
    limit: int | None = 10,
) -> DataFrame:
    """Revenue still to ship on a segment's orders placed before ``date``;
    the largest ``limit`` orders."""
    d = F.lit(as_date(date))
    customers = t.customer.filter(F.col("c_mktsegment") == segment).select("c_custkey")
    orders = t.distinct(
        ORDERS, ["o_custkey", "o_orderdate", "o_shippriority"], where=F.col("o_orderdate") < d
    ).join(customers, F.col("o_custkey") == F.col("c_custkey"), "left_semi")
    lines = t.distinct(
        LINES, ["l_extendedprice", "l_discount"], where=F.col("l_shipdate") > d
    )
    rev = (
        lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("l_orderkey", "o_orderdate", "o_shippriority")
        .agg(F.sum(net_price()).alias("revenue"))
    )
    out = rev.select("l_orderkey", "revenue", "o_orderdate", "o_shippriority")
    return top_k(out, [F.col("revenue").desc(), "o_orderdate", "l_orderkey"], limit)


def order_priority(t: Tables, date: str = "1993-07-01", limit: int | None = None) -> DataFrame:
    """Orders of the quarter from ``date`` with a line received after its
    commit date, counted by priority."""
    orders = t.distinct(
        ORDERS, ["o_orderpriority"], where=in_period("o_orderdate", date, 3, "months")
    )
    late = t.lineitem.filter(F.col("l_commitdate") < F.col("l_receiptdate")).select("l_orderkey")
    counted = orders.join(late, F.col("o_orderkey") == F.col("l_orderkey"), "left_semi")
    out = counted.groupBy("o_orderpriority").agg(F.count(F.lit(1)).alias("order_count"))
    return top_k(out, ["o_orderpriority"], limit)


def local_supplier_volume(
    t: Tables, region: str = "ORIENTIS", date: str = "1994-01-01"
) -> DataFrame:
    """Revenue of lines whose customer and supplier share a nation of the
    region, for orders of the year from ``date``."""
    nations = _nations_of_region(t, region)
    customers = t.customer.select("c_custkey", "c_nationkey").join(
        nations.select("n_nationkey"), F.col("c_nationkey") == F.col("n_nationkey"), "left_semi"
    )
    suppliers = t.supplier.select("s_suppkey", "s_nationkey").join(
        nations.select("n_nationkey"), F.col("s_nationkey") == F.col("n_nationkey"), "left_semi"
    )
    orders = t.distinct(ORDERS, ["o_custkey"], where=in_period("o_orderdate", date, 1, "year")).join(
        customers, F.col("o_custkey") == F.col("c_custkey")
    )
    lines = t.distinct(LINES, ["l_suppkey", "l_extendedprice", "l_discount"])
    joined = (
        lines.join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .filter(F.col("c_nationkey") == F.col("s_nationkey"))
        .join(nations, F.col("s_nationkey") == F.col("n_nationkey"))
    )
    out = joined.groupBy("n_name").agg(F.sum(net_price()).alias("revenue"))
    return out.orderBy(F.col("revenue").desc())


def forecast_revenue(
    t: Tables,
    date: str = "1994-01-01",
    discount: str | Decimal = "0.06",
    quantity: int = 24,
) -> DataFrame:
    """Revenue from small discounts on low-quantity lines of one year."""
    disc = Decimal(str(discount))
    lo, hi = disc - Decimal("0.01"), disc + Decimal("0.01")
    lines = t.distinct(
        LINES,
        ["l_extendedprice", "l_discount"],
        where=in_period("l_shipdate", date, 1, "year")
        & F.col("l_discount").between(F.lit(lo), F.lit(hi))
        & (F.col("l_quantity") < quantity),
    )
    return lines.agg(F.sum(F.col("l_extendedprice") * F.col("l_discount")).alias("revenue"))


def volume_shipping(
    t: Tables, nation1: str = "GALLOREN", nation2: str = "HESTMARK"
) -> DataFrame:
    """Revenue shipped between two nations, both directions, in 1995–1996."""
    pair = replicated(
        t.nation.filter(F.col("n_name").isin(nation1, nation2)).select("n_nationkey", "n_name")
    )
    supp_n = pair.select(F.col("n_nationkey").alias("sn_key"), F.col("n_name").alias("supp_nation"))
    cust_n = pair.select(F.col("n_nationkey").alias("cn_key"), F.col("n_name").alias("cust_nation"))
    suppliers = t.supplier.select("s_suppkey", "s_nationkey").join(
        supp_n, F.col("s_nationkey") == F.col("sn_key")
    )
    customers = t.customer.select("c_custkey", "c_nationkey").join(
        cust_n, F.col("c_nationkey") == F.col("cn_key")
    )
    lines = t.distinct(
        LINES,
        ["l_suppkey", "l_shipdate", "l_extendedprice", "l_discount"],
        where=F.col("l_shipdate").between(F.lit(_dt.date(1995, 1, 1)), F.lit(_dt.date(1996, 12, 31))),
    )
    orders = t.distinct(ORDERS, ["o_custkey"]).join(customers, F.col("o_custkey") == F.col("c_custkey"))
    joined = (
        lines.join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .filter(
            ((F.col("supp_nation") == nation1) & (F.col("cust_nation") == nation2))
            | ((F.col("supp_nation") == nation2) & (F.col("cust_nation") == nation1))
        )
    )
    out = joined.groupBy(
        "supp_nation", "cust_nation", F.year("l_shipdate").alias("l_year")
    ).agg(F.sum(net_price()).alias("revenue"))
    return out.orderBy("supp_nation", "cust_nation", "l_year")


def _market_share_lines(t: Tables, region: str, part_type: str) -> DataFrame:
    """Lines of one part type on 1995–1996 orders of the region's customers,
    with the supplier's nation name and the order year."""
    nations = _nations_of_region(t, region)
    parts = t.part.filter(F.col("p_type") == part_type).select("p_partkey")
    customers = t.customer.select("c_custkey", "c_nationkey").join(
        nations.select("n_nationkey"), F.col("c_nationkey") == F.col("n_nationkey"), "left_semi"
    )
    orders = t.distinct(
        ORDERS,
        ["o_custkey", "o_orderdate"],
        where=F.col("o_orderdate").between(F.lit(_dt.date(1995, 1, 1)), F.lit(_dt.date(1996, 12, 31))),
    ).join(customers, F.col("o_custkey") == F.col("c_custkey"), "left_semi")
    supp_nation = replicated(
        t.nation.select(F.col("n_nationkey").alias("sn_key"), F.col("n_name").alias("supp_nation"))
    )
    suppliers = t.supplier.select("s_suppkey", "s_nationkey").join(
        supp_nation, F.col("s_nationkey") == F.col("sn_key")
    )
    lines = t.distinct(
        LINES,
        ["l_partkey", "l_suppkey", "l_extendedprice", "l_discount"],
        among=(parts, F.col("l_partkey") == F.col("p_partkey")),
    )
    return (
        lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .select(
            F.year("o_orderdate").alias("o_year"),
            net_price().alias("volume"),
            "supp_nation",
        )
    )


def market_share(
    t: Tables,
    nation: str = "CASTOVIA",
    region: str = "BOREALIS",
    part_type: str = "ECONOMY ANODIZED STEEL",
) -> DataFrame:
    """A nation's share of the region's revenue for one part type, by year."""
    lines = _market_share_lines(t, region, part_type)
    out = lines.groupBy("o_year").agg(
        F.sum(F.when(F.col("supp_nation") == nation, F.col("volume")).otherwise(F.lit(0))).alias(
            "_nation_volume"
        ),
        F.sum("volume").alias("_volume"),
    )
    return out.select("o_year", exact_ratio("_nation_volume", "_volume").alias("mkt_share")).orderBy(
        "o_year"
    )


def product_profit(t: Tables, word: str = "green") -> DataFrame:
    """Profit on parts whose name contains ``word``, by supplier nation and
    order year."""
    parts = t.part.filter(F.col("p_name").contains(word)).select("p_partkey")
    lines = t.distinct(
        LINES,
        ["l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount"],
        among=(parts, F.col("l_partkey") == F.col("p_partkey")),
    )
    supply = t.partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost").join(
        parts, F.col("ps_partkey") == F.col("p_partkey"), "left_semi"
    )
    nation = replicated(t.nation.select("n_nationkey", F.col("n_name").alias("nation")))
    suppliers = t.supplier.select("s_suppkey", "s_nationkey").join(
        nation, F.col("s_nationkey") == F.col("n_nationkey")
    )
    orders = t.distinct(ORDERS, ["o_orderdate"])
    joined = (
        lines.join(
            supply,
            (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")),
        )
        .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    )
    amount = net_price() - F.col("ps_supplycost") * F.col("l_quantity")
    out = joined.groupBy("nation", F.year("o_orderdate").alias("o_year")).agg(
        F.sum(amount).alias("sum_profit")
    )
    return out.orderBy("nation", F.col("o_year").desc())


def returned_items(t: Tables, date: str = "1993-10-01", limit: int | None = 20) -> DataFrame:
    """Customers losing the most revenue to returned lines in one quarter."""
    orders = t.distinct(ORDERS, ["o_custkey"], where=in_period("o_orderdate", date, 3, "months"))
    lines = t.distinct(
        LINES, ["l_extendedprice", "l_discount"], where=F.col("l_returnflag") == "R"
    )
    per_customer = (
        lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("o_custkey")
        .agg(F.sum(net_price()).alias("revenue"))
    )
    nation = replicated(t.nation.select("n_nationkey", "n_name"))
    rows = per_customer.join(t.customer, F.col("o_custkey") == F.col("c_custkey")).join(
        nation, F.col("c_nationkey") == F.col("n_nationkey")
    )
    out = rows.select(
        "c_custkey", "c_name", "revenue", "c_acctbal", "n_name", "c_address", "c_phone", "c_comment"
    )
    return top_k(out, [F.col("revenue").desc(), "c_custkey"], limit)


def important_stock(
    t: Tables,
    nation: str = "HESTMARK",
    fraction: str | Decimal = "0.0001",
    limit: int | None = None,
) -> DataFrame:
    """Parts whose stock value at one nation's suppliers exceeds ``fraction``
    of that nation's total stock value."""
    suppliers = t.supplier.select("s_suppkey", "s_nationkey").join(
        _nation_named(t, nation), F.col("s_nationkey") == F.col("n_nationkey"), "left_semi"
    )
    stock = (
        t.partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost", "ps_availqty")
        .join(suppliers, F.col("ps_suppkey") == F.col("s_suppkey"), "left_semi")
        .select("ps_partkey", (F.col("ps_supplycost") * F.col("ps_availqty")).alias("v"))
    )
    per_part = stock.groupBy("ps_partkey").agg(F.sum("v").cast("decimal(38,2)").alias("value"))
    total = stock.agg(F.sum("v").alias("total"))
    threshold = total.scalar() * F.lit(Decimal(str(fraction)))
    out = per_part.filter(F.col("value") > threshold)
    return top_k(out, [F.col("value").desc(), "ps_partkey"], limit)


HIGH_PRIORITIES = ("1-URGENT", "2-HIGH")


def _late_mode_lines(t: Tables, mode1: str, mode2: str, date: str) -> DataFrame:
    lines = t.distinct(
        LINES,
        ["l_shipmode"],
        where=F.col("l_shipmode").isin(mode1, mode2)
        & (F.col("l_commitdate") < F.col("l_receiptdate"))
        & (F.col("l_shipdate") < F.col("l_commitdate"))
        & in_period("l_receiptdate", date, 1, "year"),
    )
    orders = t.distinct(ORDERS, ["o_orderpriority"])
    return lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))


def shipping_modes(
    t: Tables, mode1: str = "MAIL", mode2: str = "SHIP", date: str = "1994-01-01"
) -> DataFrame:
    """Late lines of two ship modes received in one year, split by high and
    low order priority."""
    high = F.col("o_orderpriority").isin(*HIGH_PRIORITIES)
    out = _late_mode_lines(t, mode1, mode2, date).groupBy("l_shipmode").agg(
        F.sum(F.when(high, 1).otherwise(0)).alias("high_line_count"),
        F.sum(F.when(high, 0).otherwise(1)).alias("low_line_count"),
    )
    return out.orderBy("l_shipmode")


def orders_per_customer(t: Tables, word1: str, word2: str, count_name: str) -> DataFrame:
    """Per customer, the number of distinct orders whose comment does not
    match ``%word1%word2%``; customers without such orders get 0."""
    ordinary = t.distinct(
        ORDERS, ["o_custkey"], where=~contains_in_order("o_comment", word1, word2)
    )
    counts = ordinary.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("_n"))
    return (
        t.customer.select("c_custkey")
        .join(counts, F.col("c_custkey") == F.col("o_custkey"), "left")
        .select("c_custkey", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(count_name))
    )


def customer_distribution(
    t: Tables, word1: str = "special", word2: str = "requests", limit: int | None = None
) -> DataFrame:
    """Histogram of customers by their number of ordinary orders, customers
    without orders included."""
    per_customer = orders_per_customer(t, word1, word2, "c_count")
    out = histogram_of_counts(per_customer, "c_count")
    return top_k(out, [F.col("custdist").desc(), F.col("c_count").desc()], limit)


def _promo_lines(t: Tables, date: str) -> DataFrame:
    lines = t.distinct(
        LINES,
        ["l_partkey", "l_extendedprice", "l_discount"],
        where=in_period("l_shipdate", date, 1, "month"),
    )
    return lines.join(
        t.part.select("p_partkey", "p_type"), F.col("l_partkey") == F.col("p_partkey")
    )


def promotion_effect(t: Tables, date: str = "1995-09-01") -> DataFrame:
    """Percentage of one month's shipped revenue from promotional parts."""
    lines = _promo_lines(t, date)
    agg = lines.agg(
        F.sum(F.when(F.col("p_type").startswith("PROMO"), net_price()).otherwise(F.lit(0))).alias(
            "_promo"
        ),
        F.sum(net_price()).alias("_all"),
    )
    return agg.select(exact_ratio("_promo", "_all", 100.0).alias("promo_revenue"))


def supplier_revenue(t: Tables, date: str) -> DataFrame:
    """Revenue per supplier from lines shipped in the quarter from ``date``."""
    lines = t.distinct(
        LINES,
        ["l_suppkey", "l_extendedprice", "l_discount"],
        where=in_period("l_shipdate", date, 3, "months"),
    )
    return lines.groupBy(F.col("l_suppkey").alias("supplier_no")).agg(
        F.sum(net_price()).alias("total_revenue")
    )


def top_supplier(t: Tables, date: str = "1996-01-01") -> DataFrame:
    """Suppliers with the largest revenue shipped in one quarter; ties kept."""
    revenue = supplier_revenue(t, date)
    best = revenue.agg(F.max("total_revenue").alias("m"))
    top = revenue.filter(F.col("total_revenue") == best.scalar())
    # A plain equality would drop lines without a supplier from one use of the revenue only, and
    # Spark would then add it up twice.
    suppliers = t.supplier.filter(F.col("s_suppkey").isNotNull())
    out = top.join(suppliers, F.col("supplier_no").eqNullSafe(F.col("s_suppkey"))).select(
        "s_suppkey", "s_name", "s_address", "s_phone", "total_revenue"
    )
    return out.orderBy("s_suppkey")


def part_supplier_counts(
    t: Tables,
    brand: str = "Brand#45",
    type_prefix: str = "MEDIUM POLISHED",
    sizes: Sequence[int] = (49, 14, 23, 45, 19, 3, 36, 9),
    limit: int | None = None,
) -> DataFrame:
    """Distinct acceptable suppliers per brand, type and size, leaving out
    suppliers with customer complaints."""
    parts = t.part.filter(
        (F.col("p_brand") != brand)
        & ~F.col("p_type").startswith(type_prefix)
        & F.col("p_size").isin(*sizes)
    ).select("p_partkey", "p_brand", "p_type", "p_size")
    complained = t.supplier.filter(contains_in_order("s_comment", "Customer", "Complaints")).select(
        "s_suppkey"
    )
    supply = (
        t.partsupp.select("ps_partkey", "ps_suppkey")
        .join(complained, F.col("ps_suppkey") == F.col("s_suppkey"), "left_anti")
        .join(parts, F.col("ps_partkey") == F.col("p_partkey"))
    )
    out = supply.groupBy("p_brand", "p_type", "p_size").agg(
        F.count_distinct("ps_suppkey").alias("supplier_cnt")
    )
    return top_k(
        out, [F.col("supplier_cnt").desc(), "p_brand", "p_type", "p_size"], limit
    )


def small_quantity_revenue(
    t: Tables, brand: str = "Brand#23", container: str = "MED BOX"
) -> DataFrame:
    """Average yearly revenue lost if lines below a fifth of their part's
    average quantity were dropped, for one brand and container."""
    parts = t.part.filter(
        (F.col("p_brand") == brand) & (F.col("p_container") == container)
    ).select("p_partkey")
    lines = t.distinct(
        LINES,
        ["l_partkey", "l_quantity", "l_extendedprice"],
        among=(parts, F.col("l_partkey") == F.col("p_partkey")),
    )
    # Lines are first summed up by part and quantity, so a window over a part holds few rows.
    part = Window.partitionBy("l_partkey")
    by_quantity = lines.groupBy("l_partkey", "l_quantity").agg(
        F.sum("l_extendedprice").alias("price"), F.count(F.lit(1)).alias("cnt")
    )
    small = by_quantity.select(
        "l_quantity",
        "price",
        F.sum(F.col("l_quantity") * F.col("cnt")).over(part).alias("qty_sum"),
        F.sum("cnt").over(part).alias("qty_cnt"),
    ).filter(F.col("l_quantity") * F.col("qty_cnt") * F.lit(5) < F.col("qty_sum"))
    return small.agg(exact_ratio(F.sum("price"), F.lit(7)).alias("avg_yearly"))


def large_volume_customer(
    t: Tables, quantity: int = 300, limit: int | None = 100
) -> DataFrame:
    """Orders whose total quantity exceeds ``quantity``, with their customers."""
    per_order = (
        t.distinct(LINES, ["l_quantity"])
        .groupBy("l_orderkey")
        .agg(F.sum("l_quantity").alias("sum_qty"))
        .filter(F.col("sum_qty") > quantity)
    )
    orders = t.distinct(ORDERS, ["o_custkey", "o_orderdate", "o_totalprice"])
    rows = (
        per_order.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(t.customer.select("c_custkey", "c_name"), F.col("o_custkey") == F.col("c_custkey"))
    )
    out = rows.select("c_name", "c_custkey", "o_orderkey", "o_orderdate", "o_totalprice", "sum_qty")
    return top_k(out, [F.col("o_totalprice").desc(), "o_orderdate", "o_orderkey"], limit)


Q19_BRANCHES = (
    ("SM CASE", "SM BOX", "SM PACK", "SM PKG"),
    ("MED BAG", "MED BOX", "MED PKG", "MED PACK"),
    ("LG CASE", "LG BOX", "LG PACK", "LG PKG"),
)
"""Containers of the three discounted-revenue profiles; their sizes run from
1 to 5, 10 and 15."""
Q19_MAX_SIZES = (5, 10, 15)
Q19_MODES = ("AIR", "AIR REG")


def discounted_revenue(
    t: Tables,
    brands: Sequence[str] = ("Brand#12", "Brand#23", "Brand#34"),
    quantities: Sequence[int] = (1, 10, 20),
) -> DataFrame:
    """Revenue of air-shipped, hand-delivered lines matching one of three
    brand, container, size and quantity profiles."""
    lines = t.distinct(
        LINES,
        ["l_partkey", "l_quantity", "l_extendedprice", "l_discount"],
        where=F.col("l_shipmode").isin(*Q19_MODES)
        & (F.col("l_shipinstruct") == "DELIVER IN PERSON")
        & (F.col("l_quantity") >= min(quantities))
        & (F.col("l_quantity") <= max(quantities) + 10),
    )
    parts = t.part.filter(
        F.col("p_brand").isin(*brands) & (F.col("p_size") >= 1) & (F.col("p_size") <= max(Q19_MAX_SIZES))
    ).select("p_partkey", "p_brand", "p_container", "p_size")
    branch = None
    for b, q, containers, max_size in zip(brands, quantities, Q19_BRANCHES, Q19_MAX_SIZES):
        cond = (
            (F.col("p_brand") == b)
            & F.col("p_container").isin(*containers)
            & F.col("l_quantity").between(q, q + 10)
            & F.col("p_size").between(1, max_size)
        )
        branch = cond if branch is None else branch | cond
    joined = lines.join(parts, F.col("l_partkey") == F.col("p_partkey")).filter(branch)
    return joined.agg(F.sum(net_price()).alias("revenue"))


def part_promotion(
    t: Tables,
    colour: str = "forest",
    date: str = "1994-01-01",
    nation: str = "DUNMARCH",
    limit: int | None = None,
) -> DataFrame:
    """A nation's suppliers holding more than half of one year's shipped
    quantity in stock, for parts named with a colour prefix."""
    parts = t.part.filter(F.col("p_name").startswith(colour)).select("p_partkey")
    shipped = (
        t.distinct(
            LINES,
            ["l_partkey", "l_suppkey", "l_quantity"],
            where=in_period("l_shipdate", date, 1, "year"),
            among=(parts, F.col("l_partkey") == F.col("p_partkey")),
        )
        .groupBy("l_partkey", "l_suppkey")
        .agg(F.sum("l_quantity").alias("shipped_qty"))
    )
    surplus = (
        t.partsupp.select("ps_partkey", "ps_suppkey", "ps_availqty")
        .join(
            shipped,
            (F.col("ps_partkey") == F.col("l_partkey")) & (F.col("ps_suppkey") == F.col("l_suppkey")),
        )
        .filter(F.col("ps_availqty") * F.lit(2) > F.col("shipped_qty"))
        .select("ps_suppkey")
    )
    suppliers = t.supplier.join(
        _nation_named(t, nation), F.col("s_nationkey") == F.col("n_nationkey"), "left_semi"
    )
    out = suppliers.join(surplus, F.col("s_suppkey") == F.col("ps_suppkey"), "left_semi").select(
        "s_name", "s_address"
    )
    return top_k(out, ["s_name"], limit)


def waiting_suppliers(t: Tables, nation: str = "ULDREN", limit: int | None = 100) -> DataFrame:
    """Suppliers of a nation whose late line alone kept a finished,
    multi-supplier order waiting; counts such lines per supplier."""
    late = F.col("l_receiptdate") > F.col("l_commitdate")
    # Per order: the smallest and largest supplier over all lines and over
    # late lines. min/max ignore repeated rows, so the raw table is used and
    # partially aggregated before the shuffle.
    per_order = t.lineitem.groupBy(F.col("l_orderkey").alias("g_orderkey")).agg(
        F.min("l_suppkey").alias("min_supp"),
        F.max("l_suppkey").alias("max_supp"),
        F.min(F.when(late, F.col("l_suppkey"))).alias("min_late"),
        F.max(F.when(late, F.col("l_suppkey"))).alias("max_late"),
    )
    suppliers = t.supplier.select("s_suppkey", "s_name", "s_nationkey").join(
        _nation_named(t, nation), F.col("s_nationkey") == F.col("n_nationkey"), "left_semi"
    )
    finished = t.orders.filter(F.col("o_orderstatus") == "F").select("o_orderkey")
    candidates = (
        t.distinct(LINES, ["l_suppkey"], where=late)
        .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(finished, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
    )
    waiting = candidates.join(per_order, F.col("l_orderkey") == F.col("g_orderkey")).filter(
        (F.col("min_supp") != F.col("max_supp"))
        & (F.col("min_late") == F.col("l_suppkey"))
        & (F.col("max_late") == F.col("l_suppkey"))
    )
    out = waiting.groupBy("s_name").agg(F.count(F.lit(1)).alias("numwait"))
    return top_k(out, [F.col("numwait").desc(), "s_name"], limit)


def sales_opportunity(
    t: Tables, codes: Sequence[str] = ("13", "31", "23", "29", "30", "18", "17")
) -> DataFrame:
    """Customers in chosen phone country codes with above-average positive
    balances and no orders, counted and summed per code."""
    cust = t.customer.select(
        F.substring("c_phone", 1, 2).alias("cntrycode"), "c_custkey", "c_acctbal"
    ).filter(F.col("cntrycode").isin(*codes))
    positive = cust.filter(F.col("c_acctbal") > F.lit(Decimal("0.00"))).agg(
        F.sum("c_acctbal").alias("s"), F.count(F.lit(1)).alias("n")
    )
    # c_acctbal > sum / n, compared exactly as c_acctbal × n > sum.
    above = cust.filter(
        F.col("c_acctbal") * positive.select("n").scalar() > positive.select("s").scalar()
    )
    buyers = t.orders.select("o_custkey").distinct()
    idle = above.join(buyers, F.col("c_custkey") == F.col("o_custkey"), "left_anti")
    out = idle.groupBy("cntrycode").agg(
        F.count(F.lit(1)).alias("numcust"), F.sum("c_acctbal").alias("totacctbal")
    )
    return out.orderBy("cntrycode")


QUERIES = {
    1: pricing_summary,
    2: min_cost_supplier,
    3: shipping_priority,
    4: order_priority,
    5: local_supplier_volume,
    6: forecast_revenue,
    7: volume_shipping,
    8: market_share,
    9: product_profit,
    10: returned_items,
    11: important_stock,
    12: shipping_modes,
    13: customer_distribution,
    14: promotion_effect,
    15: top_supplier,
    16: part_supplier_counts,
    17: small_quantity_revenue,
    18: large_volume_customer,
    19: discounted_revenue,
    20: part_promotion,
    21: waiting_suppliers,
    22: sales_opportunity,
}
"""The business queries by their standard number."""


def _on_folder(query):
    def job(spark, folder: str) -> DataFrame:
        return query(Tables.load(spark, folder))

    job.__name__ = f"{query.__name__}_job"
    job.__doc__ = f"Run ``{query.__name__}`` with its default parameters on the tables in ``folder``."
    return job


pricing_summary_job = _on_folder(pricing_summary)
min_cost_supplier_job = _on_folder(min_cost_supplier)
shipping_priority_job = _on_folder(shipping_priority)
order_priority_job = _on_folder(order_priority)
local_supplier_volume_job = _on_folder(local_supplier_volume)
forecast_revenue_job = _on_folder(forecast_revenue)
volume_shipping_job = _on_folder(volume_shipping)
market_share_job = _on_folder(market_share)
product_profit_job = _on_folder(product_profit)
returned_items_job = _on_folder(returned_items)
important_stock_job = _on_folder(important_stock)
shipping_modes_job = _on_folder(shipping_modes)
customer_distribution_job = _on_folder(customer_distribution)
promotion_effect_job = _on_folder(promotion_effect)
top_supplier_job = _on_folder(top_supplier)
part_supplier_counts_job = _on_folder(part_supplier_counts)
small_quantity_revenue_job = _on_folder(small_quantity_revenue)
large_volume_customer_job = _on_folder(large_volume_customer)
discounted_revenue_job = _on_folder(discounted_revenue)
part_promotion_job = _on_folder(part_promotion)
waiting_suppliers_job = _on_folder(waiting_suppliers)
sales_opportunity_job = _on_folder(sales_opportunity)
