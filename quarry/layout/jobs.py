"""Layout jobs over a folder of tables, writing under a fresh working folder."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import replicated, replicated_if_small
from quarry.session import new_work_dir
from quarry.sources.catalog import create_namespace
from quarry.tables import Tables
from quarry.layout.writers import write_bucketed, write_by_period, write_sorted, write_zordered

BUCKETS = 64
COLOCATED = {
    "dss_orders": "o_orderkey",
    "dss_lineitem": "l_orderkey",
    "dss_part": "p_partkey",
    "dss_partsupp": "ps_partkey",
}
"""Tables stored bucketed, with their bucketing key: orders with lines, and
parts with supply rows."""


def colocate(t: Tables, namespace: str, buckets: int = BUCKETS, sort_by: Mapping[str, str] = MappingProxyType({})) -> Tables:
    """``t`` with the four co-located tables written to ``namespace`` and read from there.

    Queries on the result join them, and count repeated rows once, without a shuffle. Buckets are
    sorted by their key, or by the column that ``sort_by`` names for the table: filters on that
    column then skip most pages of each file.
    """
    stored = {n: write_bucketed(t[n], f"{namespace}.{n}", k, buckets, sort_by.get(n)) for n, k in COLOCATED.items()}
    return t.with_tables(**stored)


def orders_with_lines(t: Tables) -> DataFrame:
    """Every line as stored with its order's date, priority and customer."""
    orders = t.distinct("dss_orders", ["o_orderkey", "o_custkey", "o_orderdate", "o_orderpriority"])
    return t.lineitem.join(orders.hint("merge"), F.col("l_orderkey") == F.col("o_orderkey"))


def parts_with_supply(t: Tables) -> DataFrame:
    """Every supply row with its part's name, brand and type."""
    parts = t.part.select("p_partkey", "p_name", "p_brand", "p_type")
    return t.partsupp.join(parts.hint("merge"), F.col("ps_partkey") == F.col("p_partkey"))


def colocate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, parts and supply rows stored bucketed by their join keys, and both
    pairs joined from there; returns the stored line table."""
    namespace, root = f"layout_{uuid.uuid4().hex[:10]}", new_work_dir(spark, "bucketed")
    create_namespace(spark, namespace, root)
    t = colocate(Tables.load(spark, folder), namespace)
    orders_with_lines(t).write.parquet(f"{root}-orders-with-lines")
    parts_with_supply(t).write.parquet(f"{root}-parts-with-supply")
    return t.lineitem


REPLICATED_BYTES = 10 * 1024 * 1024


def with_replicated_dimensions(t: Tables, max_bytes: int = REPLICATED_BYTES) -> Tables:
    """``t`` with its dimensions marked to be copied to every worker in joins: nation and
    region always, supplier and customer only up to ``max_bytes`` each."""
    small = {n: replicated_if_small(t[n], max_bytes)[0] for n in ("dss_supplier", "dss_customer")}
    return t.with_tables(dss_nation=replicated(t.nation), dss_region=replicated(t.region), **small)


def lines_per_region(t: Tables, max_bytes: int = REPLICATED_BYTES) -> DataFrame:
    """Lines as stored per supplier region, joined with replicated dimensions."""
    t = with_replicated_dimensions(t, max_bytes)
    suppliers = t.supplier.select("s_suppkey", "s_nationkey")
    nation, region = t.nation.select("n_nationkey", "n_regionkey"), t.region.select("r_regionkey", "r_name")
    joined = (
        t.lineitem.select("l_suppkey")
        .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(nation, F.col("s_nationkey") == F.col("n_nationkey"))
        .join(region, F.col("n_regionkey") == F.col("r_regionkey"))
    )
    return joined.groupBy("r_name").agg(F.count(F.lit(1)).alias("lines"))


def replicate_job(spark: SparkSession, folder: str) -> DataFrame:
    return lines_per_region(Tables.load(spark, folder))


def compound_sort_job(spark: SparkSession, folder: str) -> DataFrame:
    """The line table clustered by ship date, order key and line number."""
    lines = Tables.load(spark, folder).lineitem
    return write_sorted(lines, new_work_dir(spark, "sorted"), ["l_shipdate", "l_orderkey", "l_linenumber"])


def interleaved_sort_job(spark: SparkSession, folder: str) -> DataFrame:
    """The line table Z-ordered on ship date, part, supplier and order key."""
    lines = Tables.load(spark, folder).lineitem
    return write_zordered(lines, new_work_dir(spark, "zorder"), ["l_shipdate", "l_partkey", "l_suppkey", "l_orderkey"], 16)


def date_partition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines stored per ship year and orders per order year; returns the
    stored lines with ``ship_year``."""
    t = Tables.load(spark, folder)
    root = new_work_dir(spark, "by-year")
    lines = write_by_period(t.lineitem, f"{root}/lineitem", "l_shipdate", ["l_shipdate", "l_orderkey"], "ship_year")
    write_by_period(t.orders, f"{root}/orders", "o_orderdate", ["o_orderdate", "o_orderkey"], "order_year")
    return lines
