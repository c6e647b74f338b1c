"""Joins, aggregations and result operators used by the queries.

Each helper is a thin composition of DataFrame operators that names a
recurring query shape, so the physical choices (broadcast, semi/anti join,
top-k) are made in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replicated(df: DataFrame) -> DataFrame:
    """Broadcast a dimension whose size is fixed by the data model (nation,
    region, a one-row aggregate). Never use it for tables that grow."""
    return F.broadcast(df)


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` in bytes, or None when unknown."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


PART_BYTES = 128 * 1024 * 1024


def parts_by_size(df: DataFrame, least: int = 1, part_bytes: int = PART_BYTES) -> int:
    """Into how many parts to write ``df`` so that none holds much more than
    ``part_bytes`` of its estimated size; ``least`` for small tables."""
    return max(least, -(-(estimated_bytes(df) or 0) // part_bytes))


def replicated_if_small(df: DataFrame, max_bytes: int) -> tuple[DataFrame, bool]:
    """Broadcast ``df`` only when its estimated size is at most ``max_bytes``.

    Returns the frame to join and whether it was marked for broadcast. Above
    the limit the join is left to the planner (shuffle join, or a broadcast
    chosen at run time by adaptive execution from measured sizes).
    """
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df), True
    return df, False


def top_k(df: DataFrame, order: Sequence[Column | str], k: int | None) -> DataFrame:
    """ORDER BY with an optional LIMIT; planned as a per-partition top-k
    followed by a single merge (TakeOrderedAndProject)."""
    ordered = df.orderBy(*order)
    return ordered.limit(k) if k is not None else ordered


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_in(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """SQL ``left_key NOT IN (SELECT right_key FROM right)``.

    Unlike a plain anti join, one null on the right rejects every row, and a
    null left key is kept only when the right side is empty. The right side's
    row and null counts form one small global aggregate, evaluated once as
    scalar subqueries.
    """
    right_keys = right.select(F.col(right_key).alias("__k"))
    stats = right_keys.agg(F.count(F.lit(1)).alias("__n"), F.count_if(F.col("__k").isNull()).alias("__nulls"))
    rows, nulls = stats.select("__n").scalar(), stats.select("__nulls").scalar()
    kept = left.join(right_keys, left[left_key] == right_keys["__k"], "left_anti")
    return kept.filter((nulls == 0) & (F.col(left_key).isNotNull() | (rows == 0)))


def histogram_of_counts(
    counts: DataFrame, count_col: str, out_count: str = "custdist"
) -> DataFrame:
    """Second level of a two-level aggregate: how many keys share each count."""
    return counts.groupBy(count_col).agg(F.count(F.lit(1)).alias(out_count))
