"""Classifying changes against the replica's state.

Replaying distinct changes in ``seq`` order from an empty table, a key is
live before a change when its previous change was an insert or update. An
insert on a live key is a duplicate insert, an update on a key that is not
live a missing update, and a delete of a key that is not live a missing
delete (ignored). Outcomes are reported only; they never change the applied
result, since inserts and updates apply as upserts.

The previous change of each key is found with a two-level ``lag`` so no
task ever holds all changes of one key: changes are cut into blocks of
consecutive ``seq`` values, ``lag`` runs within (key, block), and the first
change of a block takes the last operation of the key's latest earlier block
from a per-block summary. With unique ``seq`` values a block holds at most
``block_size`` changes, and a key has at most ``total ÷ block_size`` blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.streaming.cdc import distinct_changes

BLOCK_SIZE = 1 << 16


def previous_in_key(
    df: DataFrame, key: str, order: str, value: str, out: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """``df`` with ``out`` = the ``value`` of the row before it in its key,
    by ``order`` (unique within a key); null for a key's first row."""
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))
    local = blocked.withColumn(
        "_local_prev", F.lag(value).over(Window.partitionBy(key, "_blk").orderBy(order))
    ).withColumn("_first", F.row_number().over(Window.partitionBy(key, "_blk").orderBy(order)) == 1)
    summary = blocked.groupBy(F.col(key).alias("_k"), F.col("_blk").alias("_b")).agg(
        F.max_by(F.col(value), F.col(order)).alias("_block_last")
    )
    carried = summary.withColumn("_carry", F.lag("_block_last").over(Window.partitionBy("_k").orderBy("_b"))).select(
        "_k", "_b", "_carry"
    )
    joined = local.join(carried, (F.col(key) == F.col("_k")) & (F.col("_blk") == F.col("_b")), "left")
    return joined.withColumn(
        out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_local_prev"))
    ).drop("_blk", "_local_prev", "_first", "_k", "_b", "_carry")


def classify_changes(
    changes: DataFrame, key: str = "id", seq: str = "seq", op: str = "op", block_size: int = BLOCK_SIZE
) -> DataFrame:
    """``seq, <key>, op, outcome`` for every distinct change."""
    ops = distinct_changes(changes.select(seq, key, op), seq)
    with_prev = previous_in_key(ops, key, seq, op, "_prev_op", block_size)
    live = F.coalesce(F.col("_prev_op").isin("I", "U"), F.lit(False))
    return with_prev.select(seq, key, op, _outcome(F.col(op), live).alias("outcome"))


def _outcome(op: Column, live: Column) -> Column:
    return (
        F.when((op == "I") & live, F.lit("duplicate_insert"))
        .when((op == "U") & ~live, F.lit("missing_update"))
        .when((op == "D") & ~live, F.lit("missing_delete"))
        .otherwise(F.lit("applied"))
    )


def classify_arrivals(arrived: DataFrame, newest: DataFrame, removals: Sequence[int] = ()) -> DataFrame:
    """``seq, id, op, outcome`` of changes that arrive at a replica.

    ``newest`` holds the newest change of every key before them. Changes that are not newer
    than that do nothing and are left out. ``removals`` are the numbers of the changes after
    which the whole table was emptied.
    """
    ops = arrived.select("seq", "id", "op").distinct()
    before = newest.select("id", "seq", "op").join(ops.select("id"), "id", "left_semi")
    new = ops.join(before.select("id", F.col("seq").alias("_seen")), "id", "left").filter("_seen is null or seq > _seen")
    both = new.select("id", "seq", "op", F.lit(True).alias("_new")).union(before.withColumn("_new", F.lit(False)))
    both = previous_in_key(both.withColumn("_change", F.struct("seq", "op")), "id", "seq", "_change", "_before").filter("_new")
    live = F.col("_before.op").isin("I", "U")
    for seq in removals:
        live = live & ~((F.col("_before.seq") <= seq) & (F.col("seq") > seq))
    return both.select("seq", "id", "op", _outcome(F.col("op"), F.coalesce(live, F.lit(False))).alias("outcome"))


LOGGED_OUTCOMES = ("duplicate_insert", "missing_update")


def log_exceptions(classified: DataFrame, folder: str) -> DataFrame:
    """Write duplicate inserts and missing updates to an exceptions table at
    ``folder`` (deletes of missing rows are ignored without logging) and
    return the logged rows."""
    exceptions = classified.filter(F.col("outcome").isin(*LOGGED_OUTCOMES))
    exceptions.write.parquet(folder)
    return classified.sparkSession.read.parquet(folder)
