"""The sales mart: one wide row per order line, so that analysts read one table.

Every distinct line stays; what a missing order, customer, part or supply row would have given
is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import replicated
from quarry.session import new_work_dir
from quarry.tables import Tables

LINE_COLUMNS = (
    "l_orderkey l_linenumber l_partkey l_suppkey l_quantity l_extendedprice l_discount l_tax l_returnflag "
    "l_linestatus l_shipdate l_commitdate l_receiptdate l_shipinstruct l_shipmode"
).split()


def sales_mart(t: Tables) -> DataFrame:
    """Lines with their order, market segment, part, supply cost, the nations and regions of both
    sides, revenue and profit. Revenue is the discounted price; profit is null without a supply row.

    Lines are shuffled twice: by order key, which brings copies together and meets the orders, and
    by part and supplier, which meets all that is known of the two."""
    places = t.nation.distinct().join(replicated(t.region.distinct()), F.col("n_regionkey") == F.col("r_regionkey"), "left")

    def place(side: str) -> DataFrame:
        return replicated(places.select(F.col("n_nationkey").alias(f"{side}_key"), F.col("n_name").alias(f"{side}_nation"), F.col("r_name").alias(f"{side}_region")))

    customers = t.customer.select("c_custkey", "c_mktsegment", "c_nationkey").distinct()
    orders = t.distinct("dss_orders", ["o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate", "o_orderpriority"])
    orders = orders.join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
    rows = t.lineitem.select(*LINE_COLUMNS).repartition("l_orderkey").distinct().join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
    supplied = F.col("l_partkey").eqNullSafe(F.col("partkey")) & F.col("l_suppkey").eqNullSafe(F.col("suppkey"))
    rows = rows.join(_supply(t), supplied, "left")
    rows = rows.join(place("cust"), F.col("c_nationkey") == F.col("cust_key"), "left").join(place("supp"), F.col("s_nationkey") == F.col("supp_key"), "left")
    revenue = F.col("l_extendedprice") * (F.lit(1).cast("decimal(15,2)") - F.col("l_discount"))
    profit = revenue - F.col("ps_supplycost") * F.col("l_quantity")
    return rows.select(
        *LINE_COLUMNS, "o_custkey", "o_orderstatus", "o_orderdate", "o_orderpriority", "c_mktsegment", "cust_nation", "cust_region",
        "supp_nation", "supp_region", "p_name", "p_brand", "p_type", "p_size", "p_container", "ps_supplycost",
        revenue.cast("decimal(38,4)").alias("revenue"), profit.cast("decimal(38,4)").alias("profit"),
    )


def _supply(t: Tables) -> DataFrame:
    """What the part, the supplier and the supply row know of each pair ``partkey, suppkey`` that a
    line names; each of the three may be missing."""
    pairs = t.lineitem.select(F.col("l_partkey").alias("partkey"), F.col("l_suppkey").alias("suppkey")).distinct()
    supply = t.partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost").distinct()
    suppliers = t.supplier.select("s_suppkey", "s_nationkey").distinct()
    parts = t.part.select("p_partkey", "p_name", "p_brand", "p_type", "p_size", "p_container").distinct()
    pairs = pairs.join(supply, (F.col("partkey") == F.col("ps_partkey")) & (F.col("suppkey") == F.col("ps_suppkey")), "left")
    return pairs.join(suppliers, F.col("suppkey") == F.col("s_suppkey"), "left").join(parts, F.col("partkey") == F.col("p_partkey"), "left")


def sales_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mart of the tables in ``folder``, written as a table and read back."""
    out = new_work_dir(spark, "sales-mart")
    sales_mart(Tables.load(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)
