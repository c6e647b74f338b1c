"""Generated columns added to any table, and the date dimension."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.draws import keyed_value, pick



def with_weighted(
    df: DataFrame, key: str, weights: Sequence[tuple[str, int]], seed: int, name: str = "category"
) -> DataFrame:
    """``df`` with a category drawn from the row's key:
    ``x = seed × 16807^key mod (2^31 − 1)``, ``d = 1 + floor(x ÷ M × W)``, and
    the first category whose running weight reaches ``d``."""
    values = [v for v, _ in weights]
    w = [int(x) for _, x in weights]
    return df.withColumn(name, pick(keyed_value(F.col(key), seed), values, w))


def gen_calendar(spark: SparkSession, start: str | dt.date = "1992-01-01", days: int = 2557, week_offset: int = 0) -> DataFrame:
    """One row per day: ``time_key`` (days since 1970-01-01, plus 1),
    ``date_text``, ``year``, ``month`` (January 1970 is 1), ``week`` of the
    year and ``day`` of the month."""
    first = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    days_df = spark.range(days).select(d.alias("d"))
    return days_df.select(
        (F.unix_date("d").cast("long") + F.lit(1)).alias("time_key"),
        F.date_format("d", "yyyy-MM-dd").alias("date_text"),
        F.year("d").alias("year"),
        ((F.year("d") - F.lit(1970)) * F.lit(12) + F.month("d")).cast("int").alias("month"),
        (F.floor((F.dayofyear("d") + F.lit(week_offset) - F.lit(1)) / F.lit(7)) + F.lit(1)).cast("int").alias("week"),
        F.dayofmonth("d").alias("day"),
    )



