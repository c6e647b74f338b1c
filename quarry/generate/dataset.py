"""Generating a whole data set and checking that generation is invariant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from quarry.generate.tables import TABLE_ORDER, gen_table
from quarry.sources.staging import stage

#: Below this scale there are too few suppliers for each part to have four different ones.
SMALLEST_SCALE = 0.01


def dataset_frames(spark: SparkSession, sf: float, partitions: int | None = None) -> dict[str, DataFrame]:
    """The eight generated tables at scale ``sf``, named ``dss_<table>``."""
    return {f"dss_{name}": gen_table(spark, name, sf, partitions=partitions) for name in TABLE_ORDER}


def generate_dataset(spark: SparkSession, sf: float, output: str, partitions: int | None = None) -> DataFrame:
    """Write the eight tables at scale ``sf`` under ``output`` as Parquet,
    each committed with a completion marker; tables already complete are
    skipped, so a stopped run resumes. Returns ``table_name, cnt``.

    A scale under ``SMALLEST_SCALE`` is an error, as keys would not hold."""
    if sf < SMALLEST_SCALE:
        raise ValueError(f"the smallest scale with valid keys is {SMALLEST_SCALE}, not {sf}")
    report = stage(dataset_frames(spark, sf, partitions), output, "parquet")
    return report.select("table_name", "cnt")


def order_chunk(spark: SparkSession, sf: float, chunks: int, step: int) -> DataFrame:
    """Chunk ``step`` of ``chunks`` of the generated orders."""
    return gen_table(spark, "orders", sf, chunks, step)





def staged_tables(spark: SparkSession, output: str):
    """The eight tables of a generated data set at ``output``, as a
    :class:`~quarry.tables.Tables` bundle of their committed versions."""
    from quarry.sources.staging import read_staged
    from quarry.tables import TABLE_NAMES, Tables

    return Tables(spark, {n: read_staged(spark, f"{output.rstrip('/')}/{n}") for n in TABLE_NAMES})
