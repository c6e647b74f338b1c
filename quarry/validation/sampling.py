"""Audit samples: the first rows of each segment of a key list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def segment_heads(df: DataFrame, segment: str, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` distinct rows of each segment, by ``order`` ascending,
    with their 1-based ``position``.

    ``row_number() <= n`` lets Spark insert a per-partition group limit
    before the shuffle, so at most ``n`` rows per segment leave each map task
    however large a segment is.
    """
    distinct = df.select(segment, *order).distinct()
    w = Window.partitionBy(segment).orderBy(*[F.col(c).asc() for c in order])
    return (
        distinct.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select(segment, *order, F.col("position").cast("int").alias("position"))
    )
