"""Type conversion and size limits applied to changes before they reach the
replica.

Text fields of the feed are converted to the replica's integer types; a
value converts only when it is null or an optional minus sign followed by
ASCII digits within the type's range. Rows that fail are separated with the
names of the failing columns, and a table is suspended once its failures
pass an error limit. Large text and binary values are cut to the replica's
size limit, text only at a character boundary, and each cut is logged with
the original size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_CONVERSIONS = {"subscribe_time": T.LongType(), "sex": T.ShortType(), "is_member": T.ShortType()}
"""Replica types of the profile feed's numeric text columns, in check order."""

INTEGER_TEXT = r"\A-?[0-9]+\z"


def converted(col: str, dtype: T.DataType) -> Column:
    """The value as ``dtype``, or null when null or not convertible."""
    c = F.col(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(dtype)).otherwise(F.lit(None).cast(dtype))


def failed(col: str, dtype: T.DataType) -> Column:
    return F.col(col).isNotNull() & converted(col, dtype).isNull()


def _failing(conversions: Mapping[str, T.DataType]) -> Column:
    """The names of the failing columns joined by ``,``, or null when none fails."""
    return F.nullif(F.concat_ws(",", *[F.when(failed(c, t), F.lit(c)) for c, t in conversions.items()]), F.lit(""))


def convert_changes(
    changes: DataFrame, conversions: Mapping[str, T.DataType] = PROFILE_CONVERSIONS, seq: str = "seq"
) -> DataFrame:
    """``seq, <converted columns>, error`` per distinct change; ``error``
    names the failing columns joined by ``,`` (null when none fails)."""
    distinct = changes.select(seq, *conversions).distinct()
    return distinct.select(
        seq,
        *[converted(c, t).alias(c) for c, t in conversions.items()],
        _failing(conversions).alias("error"),
    )


MAX_ERRORS = 1000


@dataclass(frozen=True)
class Quarantine:
    """A converted feed as written: ``changes`` holds every distinct change with its converted
    columns, ``error`` and, where a column fails, the values ``received``."""

    changes: DataFrame
    errors: int
    suspended: bool

    @property
    def good(self) -> DataFrame:
        """The changes to apply: none while the table is suspended."""
        good = self.changes.filter("not rejected").drop("rejected", "received", "error")
        return good.limit(0) if self.suspended else good

    @property
    def rejected(self) -> DataFrame:
        return self.changes.filter("rejected").drop("rejected")


def quarantine(
    changes: DataFrame,
    folder: str,
    max_errors: int | None = MAX_ERRORS,
    conversions: Mapping[str, T.DataType] = PROFILE_CONVERSIONS,
) -> Quarantine:
    """Convert the feed and write it to ``folder/changes``, failing changes in a subfolder of
    their own, counting them on the way.

    More than ``max_errors`` of them suspend the table, which ``folder/suspended`` then
    records; None sets no limit.
    """
    distinct, error = changes.distinct(), _failing(conversions)
    shown = [converted(c, conversions[c]).alias(c) if c in conversions else F.col(c) for c in distinct.columns]
    received = F.when(error.isNotNull(), F.struct(*conversions)).alias("received")
    rows = distinct.select(*shown, received, error.alias("error"), error.isNotNull().alias("rejected"))
    counts = Observation("conversion")
    rows.observe(counts, F.count("error").alias("errors")).write.partitionBy("rejected").parquet(f"{folder}/changes")
    errors = counts.get["errors"]
    suspended = max_errors is not None and errors > max_errors
    spark = changes.sparkSession
    if suspended:
        limits = spark.range(1).select(F.lit(errors).alias("errors"), F.lit(max_errors).alias("max_errors"))
        limits.write.parquet(f"{folder}/suspended")
    return Quarantine(spark.read.schema(rows.schema).parquet(f"{folder}/changes"), errors, suspended)


LOB_LIMIT = 32768


def _byte_at(b: Column, pos: int) -> Column:
    """Unsigned value of byte ``pos`` (1-based) of a binary, or -1 past the end."""
    one = F.substring(b, pos, 1)
    return F.when(F.octet_length(b) >= pos, F.conv(F.hex(one), 16, 10).cast("int")).otherwise(F.lit(-1))


def cut_text(col: str, limit: int = LOB_LIMIT) -> Column:
    """The longest prefix of whole characters within ``limit`` UTF-8 bytes.

    A prefix of ``k`` bytes ends on a character boundary when byte ``k + 1``
    is not a continuation byte (``10xxxxxx``); at most three continuation
    bytes can follow a boundary, so ``k`` is one of ``limit … limit − 3``.
    """
    b = F.encode(F.col(col), "UTF-8")
    k = None
    for back in range(3, -1, -1):
        cand = limit - back
        nxt = _byte_at(b, cand + 1)
        boundary = (nxt < 0) | (F.shiftright(nxt, 6) != 2)
        k = F.when(boundary, F.lit(cand)) if k is None else F.when(boundary, F.lit(cand)).otherwise(k)
    prefix = F.decode(F.substring(b, 1, k), "UTF-8")
    return F.when(F.octet_length(F.col(col)) > limit, prefix).otherwise(F.col(col))


def cut_binary(col: str, limit: int = LOB_LIMIT) -> Column:
    c = F.col(col)
    return F.when(F.octet_length(c) > limit, F.substring(c, 1, limit)).otherwise(c)


def limit_lobs(
    changes: DataFrame,
    text_columns: Sequence[str] = ("description",),
    binary_columns: Sequence[str] = ("nickname",),
    limit: int = LOB_LIMIT,
    seq: str = "seq",
) -> DataFrame:
    """``seq, <text columns>, <binary columns>, cut`` per distinct change,
    values cut to ``limit`` bytes; ``cut`` tells whether any was cut. Values are
    cut before they are shuffled."""
    columns = [*text_columns, *binary_columns]
    return changes.select(
        seq,
        *[cut_text(c, limit).alias(c) for c in text_columns],
        *[cut_binary(c, limit).alias(c) for c in binary_columns],
        (F.coalesce(F.greatest(F.lit(0), *[F.octet_length(c) for c in columns]), F.lit(0)) > limit).alias("cut"),
    ).distinct()


def lob_cut_log(
    changes: DataFrame,
    columns: Sequence[str] = ("description", "nickname"),
    limit: int = LOB_LIMIT,
    seq: str = "seq",
) -> DataFrame:
    """One row per cut value: ``seq, column_name, original_bytes``."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.octet_length(F.col(c)).cast("bigint").alias("original_bytes")) for c in columns]
    )
    return changes.select(seq, F.inline(entries)).filter(F.col("original_bytes") > limit).distinct()
