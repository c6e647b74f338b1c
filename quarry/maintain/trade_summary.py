"""A summary of trade between nations, kept current while refresh sets are applied.

Only the orders that a set touches are looked at again: what they gave before the set is taken
off the stored summary and what they give after it is added. All sums are exact, so the result
equals the summary computed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.maintain.refresh import OrderTables, refresh_sets
from quarry.operators import replicated, union_all
from quarry.session import new_work_dir
from quarry.tables import Tables

GROUP = ["supp_nation", "cust_nation", "l_year"]
MEASURES = {"line_count": "bigint", "quantity": "decimal(25,2)", "revenue": "decimal(38,4)"}


def trade_between_nations(t: Tables, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, quantity and revenue by the nations of supplier and customer and the year shipped,
    over lines whose order, supplier, customer and nations exist."""
    nations = t.nation.select("n_nationkey", "n_name").distinct()
    suppliers = t.supplier.select("s_suppkey", "s_nationkey").distinct().join(replicated(nations), F.col("s_nationkey") == F.col("n_nationkey"))
    customers = t.customer.select("c_custkey", "c_nationkey").distinct().join(replicated(nations), F.col("c_nationkey") == F.col("n_nationkey"))
    revenue = F.col("l_extendedprice") * (F.lit(1).cast("decimal(15,2)") - F.col("l_discount"))
    rows = lines.select("l_orderkey", "l_suppkey", "l_quantity", revenue.alias("revenue"), F.year("l_shipdate").alias("l_year"))
    rows = rows.join(orders.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"))
    rows = rows.join(suppliers.select("s_suppkey", F.col("n_name").alias("supp_nation")), F.col("l_suppkey") == F.col("s_suppkey"))
    rows = rows.join(customers.select("c_custkey", F.col("n_name").alias("cust_nation")), F.col("o_custkey") == F.col("c_custkey"))
    return _summed(rows.groupBy(*GROUP), F.count("*"), F.sum("l_quantity"), F.sum("revenue"))


def _summed(groups, *sums) -> DataFrame:
    return groups.agg(*[s.cast(kind).alias(name) for s, (name, kind) in zip(sums, MEASURES.items())])


def _touched(t: Tables, tables: OrderTables, seen: int, keys: DataFrame, sign: int) -> DataFrame:
    """What the orders in ``keys`` give after ``seen`` sets, added or taken off."""
    parts = [tables.read(name, seen).join(keys, F.col(column) == F.col("key"), "left_semi") for name, column in (("orders", "o_orderkey"), ("lineitem", "l_orderkey"))]
    given = trade_between_nations(t, *parts)
    return given.select(*GROUP, *[(F.col(m) * sign).cast(kind).alias(m) for m, kind in MEASURES.items()])


def refresh_trade_summary(t: Tables, tables: OrderTables, folder: str) -> DataFrame:
    """Apply all refresh sets to ``tables`` and keep the summary current.

    The summary after ``k`` sets is written to ``folder/sets_seen=<k>``; all are returned, with
    ``sets_seen``.
    """
    tables.start(t)
    states = [trade_between_nations(t, tables.read("orders", 0), tables.read("lineitem", 0))]
    for n in [0, *refresh_sets(t)]:
        if n:
            tables.apply(t, n)
            seen = len(tables.applied())
            keys = tables.changed_keys(seen)
            rows = union_all([states[-1], _touched(t, tables, seen - 1, keys, -1), _touched(t, tables, seen, keys, 1)])
            states.append(_summed(rows.groupBy(*GROUP), *[F.sum(m) for m in MEASURES]).filter("line_count > 0"))
        path = f"{folder}/sets_seen={len(states) - 1}"
        states[-1].write.parquet(path)
        states[-1] = t.spark.read.schema(states[-1].schema).parquet(path)
    return union_all([s.select(F.lit(k).alias("sets_seen"), *GROUP, *MEASURES) for k, s in enumerate(states)])


def trade_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The summary of the tables in ``folder`` before and after each refresh set."""
    out = new_work_dir(spark, "trade-summary")
    return refresh_trade_summary(Tables.load(spark, folder), OrderTables(spark, f"{out}/orders"), f"{out}/summary")
