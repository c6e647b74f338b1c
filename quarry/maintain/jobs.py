"""Refresh jobs over a folder of tables, each keeping the order tables in a fresh folder under
the working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.maintain.refresh import OrderTables, apply_all
from quarry.session import new_work_dir
from quarry.tables import Tables


def apply_inserts_job(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """Orders after adding refresh set ``n``'s new orders and lines."""
    t, tables = Tables.load(spark, folder), OrderTables(spark, new_work_dir(spark, "refresh-inserts"))
    tables.start(t)
    tables.apply(t, n, deletes=False)
    return tables.read("orders")


def apply_deletes_job(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """Orders after removing refresh set ``n``'s listed orders and their lines."""
    t, tables = Tables.load(spark, folder), OrderTables(spark, new_work_dir(spark, "refresh-deletes"))
    tables.start(t)
    tables.apply(t, n, inserts=False)
    return tables.read("orders")


def refresh_cycle_job(spark: SparkSession, folder: str) -> DataFrame:
    """All refresh sets applied in order, with table sizes after each."""
    tables = OrderTables(spark, new_work_dir(spark, "refresh-cycle"))
    return apply_all(Tables.load(spark, folder), tables).sizes()


def merge_on_read_job(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines after all refresh sets, compacted after every second one."""
    tables = OrderTables(spark, new_work_dir(spark, "refresh-merge"))
    return apply_all(Tables.load(spark, folder), tables, compact_every=2).read("lineitem")
