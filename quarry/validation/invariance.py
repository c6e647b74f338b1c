"""Evidence that a producer gives the same table at any parallelism.

A table is summarised by its row count, its largest key and an
order-independent checksum: the exact decimal sum of a 64-bit hash of every
row. The summaries of the table produced at several partition counts are
compared with the one produced on the fewest partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import parts_by_size, union_all
from quarry.operators.relational import PART_BYTES
from quarry.validation.checks import key_text


def row_hash(df: DataFrame):
    """A fixed 64-bit hash over all columns of a row, in column order."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def summarise(df: DataFrame, key: Sequence[str], partitions: int) -> DataFrame:
    """``partitions, cnt, last_key, checksum`` of one produced table."""
    return df.agg(
        F.count(F.lit(1)).alias("cnt"),
        F.max(F.struct(*[F.col(k) for k in key])).alias("_last"),
        F.sum(row_hash(df).cast("decimal(20,0)")).alias("_sum"),
    ).select(
        F.lit(partitions).cast("int").alias("partitions"),
        "cnt",
        key_text([F.col(f"_last.{k}") for k in key]).alias("last_key"),
        F.coalesce(F.col("_sum").cast("string"), F.lit("0")).alias("checksum"),
    )


def check_invariance(
    make: Callable[[int], DataFrame], key: Sequence[str], partitions: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Summaries of ``make(n)`` for each ``n``, with ``same`` = true when a
    summary equals the one at the first partition count."""
    summaries = union_all([summarise(make(n), key, n) for n in partitions])
    base = summaries.filter(F.col("partitions") == partitions[0])
    same = (
        (F.col("cnt") == base.select("cnt").scalar())
        & (F.col("last_key") == base.select("last_key").scalar())
        & (F.col("checksum") == base.select("checksum").scalar())
    )
    return summaries.select("partitions", "cnt", "last_key", "checksum", F.coalesce(same, F.lit(False)).alias("same"))


def rewritten_at(df: DataFrame, folder: str, part_bytes: int = PART_BYTES) -> Callable[[int], DataFrame]:
    """A producer that rewrites ``df`` on ``n`` partitions under ``folder/p<n>``
    (a fresh folder per count) and reads it back.

    A table of more than ``part_bytes`` is rewritten on ``n`` partitions for each
    ``part_bytes``, so that no task has to write all of it.
    """
    parts = parts_by_size(df, part_bytes=part_bytes)

    def make(n: int) -> DataFrame:
        path = f"{folder.rstrip('/')}/p{n}"
        df.repartition(n * parts).write.parquet(path)
        return df.sparkSession.read.parquet(path)

    return make
