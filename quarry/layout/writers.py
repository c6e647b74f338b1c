"""Physical table layouts that let Spark skip work at read time.

* Co-location: tables bucketed alike on their join key, sorted in each
  bucket, so their join needs no shuffle.
* Replication: small dimensions broadcast to every task, within a size limit.
* Compound sort: rows range-partitioned and sorted by a key list, so file
  statistics on the leading column prune files for range filters.
* Interleaved sort: rows ordered by a Z-order key interleaving the bits of
  several scaled columns, so a filter on any of them prunes files.
* Period folders: one folder per year of a date, sorted inside, so a date
  range reads only matching folders.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import estimated_bytes

TARGET_FILE_BYTES = 128 * 1024 * 1024


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, sort_by: str | None = None) -> DataFrame:
    """Save ``df`` as catalog table ``table`` (``namespace.name``) in
    ``buckets`` buckets on ``key``, each sorted by ``sort_by`` (default:
    ``key``); returns the table.

    Rows are dealt by bucket before they are written, so each bucket is one file."""
    df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(sort_by or key).saveAsTable(table)
    return df.sparkSession.table(table)


def file_count(df: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Files of about ``target_bytes``; one per shuffle partition if the size is unknown."""
    size = estimated_bytes(df)
    if size is None:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, math.ceil(size / target_bytes))


def write_sorted(df: DataFrame, path: str, cols: Sequence[str], files: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``cols`` into about 128 MB files, each sorted
    by ``cols``: file ranges of the leading column do not overlap except at
    their ends. Returns the written table."""
    n = files or file_count(df)
    df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _as_number(col: str, dtype: T.DataType) -> Column:
    c = F.col(col)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return c.cast("double")


def zorder_key(df: DataFrame, cols: Sequence[str], bits: int = 16) -> list[Column]:
    """The Z-order key of each row as a list of long words (compare them in
    order): each column is scaled to ``[0, 2^bits)`` by its minimum and
    maximum, and the bits are interleaved from the most significant down."""
    types = {f.name: f.dataType for f in df.schema.fields}
    bounds = df.agg(
        *[F.min(_as_number(c, types[c])).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(_as_number(c, types[c])).alias(f"hi{i}") for i, c in enumerate(cols)],
    )
    top = float((1 << bits) - 1)
    scaled = []
    for i, c in enumerate(cols):
        lo = bounds.select(f"lo{i}").scalar()
        hi = bounds.select(f"hi{i}").scalar()
        span = F.when(hi > lo, hi - lo).otherwise(F.lit(1.0))
        v = F.floor((_as_number(c, types[c]) - lo) / span * F.lit(top))
        scaled.append(F.coalesce(F.least(F.greatest(v, F.lit(0)), F.lit(int(top))), F.lit(0)).cast("long"))
    sequence = [(i, b) for b in range(bits - 1, -1, -1) for i in range(len(cols))]
    words = []
    for start in range(0, len(sequence), 62):
        chunk = sequence[start : start + 62]
        word = F.lit(0).cast("long")
        for pos, (i, b) in enumerate(chunk):
            bit = F.shiftright(scaled[i], b).bitwiseAND(F.lit(1))
            word = word.bitwiseOR(F.shiftleft(bit, len(chunk) - 1 - pos))
        words.append(word)
    return words


def write_zordered(
    df: DataFrame, path: str, cols: Sequence[str], bits: int = 16, files: int | None = None
) -> DataFrame:
    """Write ``df`` ordered by the Z-order key of ``cols``, range-partitioned
    on that key into about 128 MB files. Returns the written table."""
    words = zorder_key(df, cols, bits)
    names = [f"_z{i}" for i in range(len(words))]
    keyed = df.select("*", *[w.alias(n) for w, n in zip(words, names)])
    n = files or file_count(df)
    keyed.repartitionByRange(n, *names).sortWithinPartitions(*names).drop(*names).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_by_period(
    df: DataFrame, path: str, date_col: str, sort_cols: Sequence[str], period_col: str
) -> DataFrame:
    """Write ``df`` with one folder per year of ``date_col`` (column
    ``period_col``), rows sorted by ``sort_cols`` inside; returns the table."""
    dated = df.withColumn(period_col, F.year(date_col))
    order = [period_col, *sort_cols]
    n = file_count(df)
    dated.repartitionByRange(max(n, 1), *order).sortWithinPartitions(*order).write.partitionBy(period_col).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_period_range(
    spark: SparkSession, path: str, date_col: str, period_col: str, lo, hi
) -> DataFrame:
    """Rows of a period-folder table with ``lo <= date_col <= hi``; the year
    condition on the folder column lets Spark read only matching folders."""
    lo_d, hi_d = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    df = spark.read.parquet(path)
    return df.filter(
        F.col(period_col).between(F.year(lo_d), F.year(hi_d)) & F.col(date_col).between(lo_d, hi_d)
    )
