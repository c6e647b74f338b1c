"""Filters of keys that fit on every executor, whatever the number of keys.

A filter is a table of 64-bit words with a bit for every value that a key's hash can take
after it is cut to ``bits`` bits. Broadcast, it tells rows whose key is surely not among the
keys from those that have to be looked at, without moving a row. Its size depends on
``bits`` alone: with more keys than bits it lets more rows through, never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 24


def _slot(key: Column, bits: int) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit((1 << bits) - 1).cast("bigint"))


def key_filter(keys: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """The filter of the first column of ``keys``: at most 2^(bits - 6) rows (word, mask)."""
    slots = keys.select(_slot(F.col(keys.columns[0]), bits).alias("slot"))
    mask = F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))")
    return F.broadcast(slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(mask.alias("mask")))


def maybe_among(key: Column, known: DataFrame, bits: int = FILTER_BITS) -> Column:
    """Condition for a ``left_semi`` or ``left_anti`` join with a filter: false only for keys
    that are not among those of the filter."""
    slot = _slot(key, bits)
    return (F.shiftright(slot, 6) == known["word"]) & (F.getbit(known["mask"], slot.bitwiseAND(F.lit(63)).cast("int")) == 1)
