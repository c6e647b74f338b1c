"""Following source schema events in a replica while changes keep flowing.

Events are rows ``(seq, event, column_name)``; each acts right after the
change with its ``seq``:

* ``truncate`` and ``drop_table`` remove all rows; later changes fill the
  table again, with the same columns;
* ``add_column``: rows last changed at or before the event hold null there;
* ``drop_column``: all rows hold null there until the column is added again.

Only the last removal and each column's last event matter, and both act on a
row by the ``seq`` of its newest change alone. So the replica is the newest
change per key (:func:`~quarry.streaming.cdc.latest_per_key`) with a filter and
one condition for each column, whatever the order in which changes and events
arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.streaming.cdc import latest_per_key, payload_columns

REMOVALS = ("truncate", "drop_table")
COLUMN_EVENTS = ("add_column", "drop_column")


def rows_after_events(newest: DataFrame, events: DataFrame, key: str = "id", seq: str = "seq", op: str = "op") -> DataFrame:
    """The present rows, given each key's newest change and all events.

    An event without a ``seq`` does nothing, nor does a column event that names no
    column of the table.
    """
    payload = payload_columns(newest, key, seq, op)
    removed = events.filter(F.col("event").isin(*REMOVALS)).agg(F.max("seq")).first()[0]
    last = events.filter(F.col("event").isin(*COLUMN_EVENTS) & F.col("column_name").isin(*payload) & F.col("seq").isNotNull())
    last = last.groupBy("column_name").agg(F.max_by("event", "seq").alias("event"), F.max("seq").alias("seq"))
    changed = {r["column_name"]: r for r in last.collect()}  # at most one row for each column

    def shown(name: str):
        if name not in changed:
            return F.col(name)
        if changed[name]["event"] == "drop_column":
            return F.lit(None).cast(newest.schema[name].dataType).alias(name)
        return F.when(F.col(seq) > changed[name]["seq"], F.col(name)).alias(name)

    present = newest.filter(F.col(op) != "D")
    if removed is not None:
        present = present.filter(F.col(seq) > removed)
    return present.select(key, *[shown(c) for c in payload])


def apply_with_schema_events(
    changes: DataFrame, events: DataFrame, key: str = "id", seq: str = "seq", op: str = "op"
) -> DataFrame:
    """The replica after all changes and schema events, from an empty table."""
    newest = latest_per_key(changes, key, seq, [op, *payload_columns(changes, key, seq, op)])
    return rows_after_events(newest, events, key, seq, op)


def publish_with_schema_events(changes: DataFrame, events: DataFrame, folder: str, key: str = "id", seq: str = "seq", op: str = "op") -> DataFrame:
    """Write the replica as a new table version to ``folder/current`` and read it back.

    For every ``drop_table`` event the replica as it was just before goes to
    ``folder/retired-<seq>``, so a dropped table can still be looked up.
    """
    for row in events.filter("event = 'drop_table' and seq is not null").select("seq").distinct().collect():
        before = apply_with_schema_events(changes.filter(F.col(seq) <= row["seq"]), events.filter(F.col("seq") < row["seq"]), key, seq, op)
        before.write.parquet(f"{folder}/retired-{row['seq']}")
    apply_with_schema_events(changes, events, key, seq, op).write.parquet(f"{folder}/current")
    return changes.sparkSession.read.parquet(f"{folder}/current")
