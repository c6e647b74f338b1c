"""Generation jobs sized from the tables in a folder.

The scale factor of a folder is read from its customer table (48,000 rows at
scale 1 in these tables), so the generated data grows with the data it sits
beside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.generate import tables as g
from quarry.generate.columns import gen_calendar, with_weighted
from quarry.generate.dataset import generate_dataset
from quarry.generate.text import with_text
from quarry.session import new_work_dir
from quarry.tables import Tables

CUSTOMERS_AT_SCALE_ONE = 48_000
WEIGHTED_MODES = (("AIR", 3), ("RAIL", 2), ("SHIP", 1))
WEIGHTED_SEED = 675466456


def scale_of(spark: SparkSession, folder: str) -> float:
    """The folder's scale factor, from its customer count."""
    n = Tables.load(spark, folder, ["dss_customer"])["dss_customer"].count()
    if not n:
        raise ValueError(f"{folder} has no customers to take a scale factor from")
    return n / CUSTOMERS_AT_SCALE_ONE


def geography_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regions and nations, written as their two tables and listed."""
    out = new_work_dir(spark, "geography")
    g.gen_region(spark).write.parquet(f"{out}/dss_region")
    g.gen_nation(spark).write.parquet(f"{out}/dss_nation")
    return g.geography(spark)


def calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every day of the whole years the folder's orders and lines span, from
    the first order date to the last receipt date."""
    t = Tables.load(spark, folder)
    lo = t.orders.agg(F.min("o_orderdate")).first()[0]
    hi = t.lineitem.agg(F.max("l_receiptdate")).first()[0]
    start, end = lo.replace(month=1, day=1), hi.replace(month=12, day=31)
    return gen_calendar(spark, start, (end - start).days + 1, 0)


def customer_job(spark: SparkSession, folder: str) -> DataFrame:
    return g.gen_customer(spark, scale_of(spark, folder))


def supplier_job(spark: SparkSession, folder: str) -> DataFrame:
    return g.gen_supplier(spark, scale_of(spark, folder))


def part_job(spark: SparkSession, folder: str) -> DataFrame:
    return g.gen_part(spark, scale_of(spark, folder))


def partsupp_job(spark: SparkSession, folder: str) -> DataFrame:
    return g.gen_partsupp(spark, scale_of(spark, folder))


def orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return g.gen_orders(spark, scale_of(spark, folder))


def lineitem_job(spark: SparkSession, folder: str) -> DataFrame:
    return g.gen_lineitem(spark, scale_of(spark, folder))


def chunk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk 4999 of 15,000 of the orders at scale 1, generated directly."""
    return g.gen_table(spark, "orders", 1.0, 15000, 4999)


def refresh_inserts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh set 1 at the folder's scale: orders and lines written per set,
    the orders returned."""
    sf = scale_of(spark, folder)
    orders, lines = g.gen_inserts(spark, sf, 1)
    out = new_work_dir(spark, "inserts")
    orders.write.parquet(f"{out}/set=1/orders")
    lines.write.parquet(f"{out}/set=1/lineitem")
    return spark.read.parquet(f"{out}/set=1/orders")


def refresh_deletes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete keys of refresh set 1 in four segments, one folder each."""
    sf = scale_of(spark, folder)
    out = new_work_dir(spark, "deletes")
    g.gen_deletes(spark, sf, 1, 4).write.partitionBy("segment").parquet(out)
    return spark.read.parquet(out).select("d_orderkey", F.col("segment").cast("int"))


def weighted_column_job(spark: SparkSession, folder: str) -> DataFrame:
    """A weighted ship-mode category for every distinct customer."""
    customers = Tables.load(spark, folder).customer.dropDuplicates(["c_custkey"])
    return with_weighted(customers, "c_custkey", WEIGHTED_MODES, WEIGHTED_SEED).select("c_custkey", "category")


def text_column_job(spark: SparkSession, folder: str) -> DataFrame:
    """Filler text of average length 60 for every distinct part."""
    parts = Tables.load(spark, folder).part.dropDuplicates(["p_partkey"])
    return with_text(parts, "p_partkey", 60, 1).select("p_partkey", "filler")


def dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    """The eight tables at the folder's scale, written once."""
    return generate_dataset(spark, scale_of(spark, folder), new_work_dir(spark, "dataset"))
