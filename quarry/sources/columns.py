"""Column-wise split of a table: one dataset per column, keyed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.text import field_text


def column_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``<keys>, column_name, value``: one row per (row, non-key column), the
    value as text (money with two decimals, ISO dates, plain integers), null
    kept as null."""
    keys = list(keys)
    values = [f for f in df.schema.fields if f.name not in keys]
    as_text = df.select(
        *keys,
        *[
            F.when(F.col(f.name).isNull(), F.lit(None).cast("string"))
            .otherwise(field_text(f.name, f.dataType))
            .alias(f.name)
            for f in values
        ],
    )
    return as_text.unpivot(keys, [f.name for f in values], "column_name", "value")


def split_columns(df: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    """Write one folder per column (``column_name=<name>``) under ``folder``
    and return the stored rows."""
    column_values(df, keys).write.partitionBy("column_name").parquet(folder)
    stored = df.sparkSession.read.parquet(folder)
    return stored.select(*keys, "column_name", "value")
