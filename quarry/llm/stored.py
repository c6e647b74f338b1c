"""Intermediate tables cut from their lineage by writing them once.

They go to the shared folder named by ``spark.checkpoint.dir``, so they outlive a
lost executor and expensive Python stages are never computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder of its own and read back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
