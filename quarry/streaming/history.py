"""Past versions of replicated rows, and differences between full copies of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.streaming.cdc import distinct_changes, payload_columns
from quarry.streaming.conflicts import BLOCK_SIZE


def row_versions(changes: DataFrame, key: str = "id", block_size: int = BLOCK_SIZE) -> DataFrame:
    """Every version that a row has had: ``id, version, from_seq, to_seq, changed_at`` and its
    columns.

    Each insert or update makes a version; ``to_seq`` is the key's next change of any kind. The
    table as it was after change ``s`` has the versions with ``from_seq <= s`` and ``to_seq``
    above ``s`` or null. Changes of a key are numbered in blocks of neighbouring ``seq`` and the
    blocks then put together, so no task holds all changes of a key that changes very often.
    """
    payload = payload_columns(changes, key, "seq", "op")
    rows = distinct_changes(changes).withColumns({"_block": F.floor(F.col("seq") / block_size), "_makes": (F.col("op") != "D").cast("bigint")})
    inside = Window.partitionBy(key, "_block").orderBy("seq")
    rows = rows.withColumns({"_number": F.sum("_makes").over(inside.rowsBetween(Window.unboundedPreceding, 0)), "_next": F.lead("seq").over(inside)})
    blocks = rows.groupBy(key, "_block").agg(F.sum("_makes").alias("_made"), F.min("seq").alias("_first"))
    order = Window.partitionBy(key).orderBy("_block")
    earlier = F.coalesce(F.sum("_made").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select(key, "_block", earlier.alias("_before"), F.lead("_first").over(order).alias("_after"))
    rows = rows.filter("op <> 'D'").join(blocks, [key, "_block"])
    version, until = F.col("_before") + F.col("_number"), F.coalesce("_next", "_after")
    return rows.select(key, version.alias("version"), F.col("seq").alias("from_seq"), until.alias("to_seq"), F.col("change_ts").alias("changed_at"), *payload)


def copy_changes(earlier: DataFrame, later: DataFrame, key: str = "id") -> DataFrame:
    """What happened between two full copies of a table with one row per key: ``id, op,
    changed_columns`` and the later copy's values.

    ``op`` is ``I``, ``U`` or ``D``; rows that are equal are left out. ``changed_columns`` names
    the differing columns of an update in the table's order. Nulls equal each other only.
    """
    columns = [c for c in later.columns if c != key]
    old = earlier.select(F.col(key).alias("_key"), F.struct(*columns).alias("_old"))
    new = later.select(key, F.struct(*columns).alias("_new"))
    differing = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]
    both = new.join(old, F.col(key) == F.col("_key"), "full")
    op = F.when(F.col("_key").isNull(), "I").when(F.col(key).isNull(), "D").otherwise("U")
    found = both.select(F.coalesce(key, "_key").alias(key), op.alias("op"), F.when(op == "U", F.concat_ws(",", *differing)).alias("changed_columns"), "_new")
    return found.filter("op <> 'U' or changed_columns <> ''").select(key, "op", "changed_columns", *[F.col(f"_new.{c}").alias(c) for c in columns])
