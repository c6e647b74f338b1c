"""One query answered for many parameter batches in a single job.

A benchmark run binds each query to a batch of parameters. Instead of running
the forecast revenue query once per batch, the sweep scans the line table
once and joins it to the parameter table, tagging each contribution with its
batch. The parameter table is expanded to one row per (batch, ship day,
discount in hundredths) it covers, so the join is an equi-join on
``(l_shipdate, l_discount)``: each line meets exactly the batches whose
window contains it. That table has at most 366 × 3 rows per batch, so it is
broadcast unless there are very many batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import as_date
from quarry.operators import replicated
from quarry.tables import Tables

PARAMETER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("discount", T.DecimalType(15, 2), False),
        T.StructField("quantity", T.IntegerType(), False),
    ]
)

VALIDATION_BATCHES = (
    (1, "1994-01-01", "0.06", 24),
    (2, "1995-01-01", "0.02", 25),
    (3, "1997-01-01", "0.09", 24),
    (4, "1994-01-01", "0.06", 24),
)
"""Example batches; the first and last are equal and must agree."""


def parameter_table(spark: SparkSession, batches: Sequence[tuple]) -> DataFrame:
    rows = [
        (int(b), as_date(d), Decimal(str(disc)), int(q)) for b, d, disc, q in batches
    ]
    return spark.createDataFrame(rows, PARAMETER_SCHEMA)


#: Up to so many batches, about 1,100 rows each, are copied to every worker.
REPLICATED_BATCHES = 500


def forecast_revenue_sweep(
    t: Tables, batches: DataFrame | Sequence[tuple] = VALIDATION_BATCHES, max_replicated: int = REPLICATED_BATCHES
) -> DataFrame:
    """Forecast revenue for every batch of ``batches``: ``batch_id, revenue``.

    ``batches`` holds ``(batch_id, date, discount, quantity)``; revenue is
    null for a batch no line qualifies for. More than ``max_replicated`` batches
    are joined by a shuffle instead of being copied to every worker.
    """
    params = batches if isinstance(batches, DataFrame) else parameter_table(t.spark, batches)
    expanded = (
        params.withColumn(
            "ship_day",
            F.explode(F.sequence(F.col("date"), F.date_sub(F.add_months("date", 12), 1))),
        )
        .withColumn(
            "disc",
            F.explode(
                F.array(
                    (F.col("discount") - F.lit(Decimal("0.01"))).cast("decimal(15,2)"),
                    F.col("discount").cast("decimal(15,2)"),
                    (F.col("discount") + F.lit(Decimal("0.01"))).cast("decimal(15,2)"),
                )
            ),
        )
        .select("batch_id", "ship_day", "disc", "quantity")
    )
    bounds = params.agg(
        F.min("date").alias("lo"), F.max(F.add_months("date", 12)).alias("hi")
    )
    lines = t.distinct(
        "dss_lineitem",
        ["l_shipdate", "l_discount", "l_quantity", "l_extendedprice"],
        where=(F.col("l_shipdate") >= bounds.select("lo").scalar())
        & (F.col("l_shipdate") < bounds.select("hi").scalar()),
    )
    few = params.count() <= max_replicated
    hits = lines.join(
        replicated(expanded) if few else expanded.hint("merge"),
        (F.col("l_shipdate") == F.col("ship_day")) & (F.col("l_discount") == F.col("disc")),
    ).filter(F.col("l_quantity") < F.col("quantity"))
    revenue = hits.groupBy(F.col("batch_id").alias("hit_batch")).agg(
        F.sum(F.col("l_extendedprice") * F.col("l_discount")).alias("revenue")
    )
    ids = params.select("batch_id").distinct()
    return (
        ids.join(revenue, F.col("batch_id") == F.col("hit_batch"), "left")
        .select("batch_id", "revenue")
        .orderBy("batch_id")
    )


def forecast_revenue_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sweep over the example batches, on the tables in ``folder``."""
    return forecast_revenue_sweep(Tables.load(spark, folder))
