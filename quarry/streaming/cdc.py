"""Change replication: applying a change feed to a keyed replica.

A change is ``(seq, op, <key>, <row image>)`` with ``op`` one of ``I``
(insert), ``U`` (update) and ``D`` (delete). Changes are ordered by ``seq``
only; a change delivered twice has the same ``seq`` and counts once. An
insert or update carries the whole row and makes it the key's row (an
upsert); a delete removes the key. The replica keeps, per key, the last
applied ``seq`` and a delete marker, so a stale, repeated or re-delivered
change does nothing.

The batch form reduces the feed to the newest change per key with
``max_by``, which Spark aggregates partially before the shuffle, so a key
that changes very often costs no more than any other. The streaming form
publishes each micro-batch's newest changes as plain Parquet
(:mod:`quarry.maintain.published`) under the batch's id, so a replayed batch
is skipped, and reduces them again when the replica is read. Now and then the
newest change of every key is published as a new base.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.maintain.published import Published, publish, published


def payload_columns(changes: DataFrame, key: str, seq: str, op: str, extra: Sequence[str] = ("change_ts",)) -> list[str]:
    return [c for c in changes.columns if c not in (key, seq, op, *extra)]


def distinct_changes(changes: DataFrame, seq: str = "seq") -> DataFrame:
    """The feed with re-delivered changes counted once. A re-delivered change
    is an exact copy with the same ``seq`` (it is in every projection), so an
    exact-row distinct removes it; it runs as a hash aggregate combined
    map-side."""
    return changes.distinct()


def latest_per_key(changes: DataFrame, key: str, seq: str, columns: Sequence[str]) -> DataFrame:
    """The highest-``seq`` change of each key: ``key, seq, <columns>``."""
    return changes.groupBy(key).agg(
        F.max_by(F.struct(F.col(seq), *[F.col(c) for c in columns]), F.col(seq)).alias("_last")
    ).select(key, "_last.*")


def apply_changes(
    base: DataFrame | None,
    changes: DataFrame,
    key: str = "id",
    seq: str = "seq",
    op: str = "op",
) -> DataFrame:
    """The replica after applying ``changes`` to ``base`` (rows of ``key`` and
    the payload columns; ``base`` may be None for an empty table)."""
    payload = payload_columns(changes, key, seq, op)
    last = latest_per_key(distinct_changes(changes, seq), key, seq, [op, *payload])
    live = last.filter(F.col(op) != "D").select(key, *payload)
    if base is None:
        return live
    kept = base.join(last.select(F.col(key).alias("_k")), F.col(key) == F.col("_k"), "left_anti")
    return kept.select(key, *payload).unionByName(live)


# -- streaming ---------------------------------------------------------------

CHANGES = "changes"
BASE = "base"
COMPACT_EVERY = 100
"""Micro-batches between two bases."""


def state_schema(changes_schema: T.StructType, key: str, seq: str, op: str, drop: Sequence[str] = ("change_ts",)) -> T.StructType:
    """``key, seq, op`` and the payload."""
    kept = [n for n in changes_schema.fieldNames() if n not in (key, seq, op, *drop)]
    return T.StructType([T.StructField(n, changes_schema[n].dataType, True) for n in (key, seq, op, *kept)])


def newest_changes(spark: SparkSession, target: str, schema: T.StructType, key: str, seq: str) -> DataFrame:
    """The newest change of every key seen so far, deletes included; ``schema`` is that of
    :func:`state_schema`."""
    parts: list[Published] = []
    for p in published(spark, target):
        parts = [p] if p.name == BASE else [*parts, p]
    if not parts:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[f"{p.folder}/{CHANGES}" for p in parts])
    return latest_per_key(rows, key, seq, [n for n in schema.fieldNames() if n not in (key, seq)]).select(*schema.fieldNames())


def compact(spark: SparkSession, target: str, schema: T.StructType, key: str, seq: str) -> None:
    """Publish the newest changes as a base, so that earlier batches need not be read again."""
    publish(spark, target, BASE, {CHANGES: newest_changes(spark, target, schema, key, seq)})


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", str(max_files)) if max_files else reader).parquet(source)


def replicate(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    key: str = "id",
    seq: str = "seq",
    op: str = "op",
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
):
    """Start replicating the Parquet change files arriving in ``source`` into
    the replica at ``target``; progress is kept in ``checkpoint``.

    ``trigger`` is a ``DataStreamWriter.trigger`` argument, for example
    ``{"availableNow": True}`` to catch up and stop, or
    ``{"processingTime": "1 minute"}``. Returns the started query.
    """
    state = state_schema(schema, key, seq, op)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if f"batch{batch_id}" in {p.name for p in published(spark, target)}:
            return
        payload = [n for n in state.fieldNames() if n not in (key, seq)]
        newest = latest_per_key(batch, key, seq, payload).select(*state.fieldNames())
        publish(spark, target, f"batch{batch_id}", {CHANGES: newest})
        if (batch_id + 1) % compact_every == 0:
            compact(spark, target, state, key, seq)

    writer = file_stream(spark, source, schema, max_files_per_trigger).writeStream.foreachBatch(apply)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def replica(spark: SparkSession, target: str, schema: T.StructType, key: str = "id", seq: str = "seq", op: str = "op") -> DataFrame:
    """The present rows of the replica at ``target``: keys whose newest change is no delete."""
    newest = newest_changes(spark, target, state_schema(schema, key, seq, op), key, seq)
    return newest.filter(F.col(op) != "D").drop(seq, op)
