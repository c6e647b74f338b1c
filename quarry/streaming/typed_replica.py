"""A typed replica kept current from a change feed, with errors handled as they arrive.

Changes and the source's schema events are read as two file streams in one query, so each
micro-batch publishes its share of both together (:mod:`quarry.maintain.published`), as tables:

* ``changes``: changes whose values convert to the replica's types, large values cut to size;
* ``quarantine``: the others as they came, with the names of the failing columns;
* ``cuts``: each cut value's change, column and original size;
* ``exceptions``: inserts of live rows and updates of missing ones, which apply all the same;
* ``events``: schema events.

Reading the replica takes the newest change of each key and then the events, both by ``seq``
alone. So the result is the same whatever the batches held, however often the stream was
stopped, and in whatever order changes and events arrived.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.maintain.published import announce, new_folder, published
from quarry.streaming.cdc import file_stream, latest_per_key
from quarry.streaming.conflicts import LOGGED_OUTCOMES, classify_arrivals
from quarry.streaming.conversion import LOB_LIMIT, PROFILE_CONVERSIONS, converted, cut_binary, cut_text, failed
from quarry.streaming.schema_events import REMOVALS, rows_after_events

EVENT_SCHEMA = "seq bigint, event string, column_name string"
LOGS = {
    "cuts": "seq bigint, column_name string, original_bytes bigint",
    "exceptions": "seq bigint, id bigint, op string, outcome string",
    "events": EVENT_SCHEMA,
}
SUSPENDED, RESUMED = "suspended", "resumed"


class TableSuspended(RuntimeError):
    """More changes failed than the table's error limit allows."""


@dataclass(frozen=True)
class TypedReplica:
    """A replica under ``target`` of a feed of ``seq, op, change_ts, id`` and a row's columns.

    ``max_errors`` is the number of quarantined changes beyond which the table is suspended:
    the batch that passes it is not applied and the stream fails until :meth:`resume`. Without
    it there is no limit.
    """

    spark: SparkSession
    target: str
    feed: T.StructType
    conversions: Mapping[str, T.DataType] = field(default_factory=lambda: dict(PROFILE_CONVERSIONS))
    text_columns: tuple[str, ...] = ("description",)
    binary_columns: tuple[str, ...] = ("nickname",)
    limit: int = LOB_LIMIT
    max_errors: int | None = None

    @property
    def schema(self) -> T.StructType:
        """The feed's schema in the replica's types."""
        return T.StructType([T.StructField(f.name, self.conversions.get(f.name, f.dataType)) for f in self.feed.fields])

    def run(self, changes: str, events: str, checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None):
        """Start following the Parquet files in the folders ``changes`` and ``events``."""
        rows = file_stream(self.spark, changes, self.feed, max_files_per_trigger)
        told = file_stream(self.spark, events, T.StructType.fromDDL(EVENT_SCHEMA), max_files_per_trigger)
        none = F.lit(None)
        event = F.struct(*[F.col(n) for n in told.columns])
        change = F.struct(*[F.col(n) for n in self.feed.fieldNames()])
        both = rows.select(change.alias("change"), none.cast(T.StructType.fromDDL(EVENT_SCHEMA)).alias("event"))
        both = both.union(told.select(none.cast(self.feed).alias("change"), event.alias("event")))
        writer = both.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of (change, event) rows; a batch already applied is skipped."""
        names = [p.name for p in published(self.spark, self.target)]
        if f"batch{batch_id}" in names:
            return
        if [n for n in names if n in (SUSPENDED, RESUMED)][-1:] == [SUSPENDED]:
            raise TableSuspended(f"{self.target} is suspended")
        folder = new_folder(f"batch{batch_id}")
        batch = batch.persist()
        try:
            self._write(batch, f"{self.target}/{folder}")
        finally:
            batch.unpersist()
        announce(self.spark, self.target, folder)

    def _write(self, batch: DataFrame, folder: str) -> None:
        changes = batch.filter("change is not null").select("change.*").distinct()
        wrong = F.concat_ws(",", *[F.when(failed(c, t), F.lit(c)) for c, t in self.conversions.items()])
        errors = Observation("errors")
        bad = changes.withColumn("reason", wrong).filter("reason <> ''").observe(errors, F.count(F.lit(1)).alias("rows"))
        bad.write.parquet(f"{folder}/quarantine")
        if self.max_errors is not None and errors.get["rows"] + self._quarantine().count() > self.max_errors:
            suspended = new_folder(SUSPENDED)
            bad.write.parquet(f"{self.target}/{suspended}/quarantine")
            announce(self.spark, self.target, suspended)
            raise TableSuspended(f"{self.target}: more than {self.max_errors} changes failed")
        good = changes.filter(wrong == "")
        shown = {c: converted(c, t).alias(c) for c, t in self.conversions.items()}
        shown |= {c: cut_text(c, self.limit).alias(c) for c in self.text_columns}
        shown |= {c: cut_binary(c, self.limit).alias(c) for c in self.binary_columns}
        good.select(*[shown.get(n, F.col(n)) for n in self.feed.fieldNames()]).write.parquet(f"{folder}/changes")
        sizes = [F.struct(F.lit(c).alias("column_name"), F.octet_length(c).cast("bigint").alias("original_bytes")) for c in (*self.text_columns, *self.binary_columns)]
        good.select("seq", F.inline(F.array(*sizes))).filter(F.col("original_bytes") > self.limit).write.parquet(f"{folder}/cuts")
        events = batch.filter("event is not null").select("event.*")
        events.write.parquet(f"{folder}/events")
        removals = self.events().union(events).filter(F.col("event").isin(*REMOVALS)).select("seq").distinct()
        outcomes = classify_arrivals(good, self._newest(["op"]), [r.seq for r in removals.collect() if r.seq is not None])
        outcomes.filter(F.col("outcome").isin(*LOGGED_OUTCOMES)).write.parquet(f"{folder}/exceptions")

    def _read(self, table: str, schema: T.StructType | str, also: tuple[str, ...] = ()) -> DataFrame:
        parts = [p for p in published(self.spark, self.target) if p.name.startswith("batch") or p.name in also]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{p.folder}/{table}" for p in parts])

    def _newest(self, columns: list[str]) -> DataFrame:
        return latest_per_key(self._read("changes", self.schema), "id", "seq", columns)

    def rows(self) -> DataFrame:
        """The replica: ``id`` and the row's columns."""
        payload = [n for n in self.feed.fieldNames() if n not in ("seq", "op", "change_ts", "id")]
        return rows_after_events(self._newest(["op", *payload]), self.events())

    def events(self) -> DataFrame:
        return self.log("events")

    def log(self, name: str) -> DataFrame:
        """One of the logs ``cuts``, ``exceptions`` and ``events``, each entry once."""
        return self._read(name, LOGS[name]).distinct()

    def quarantined(self) -> DataFrame:
        """Every change that failed, as it came, with the failing columns as ``reason``."""
        return self._quarantine((SUSPENDED,)).distinct()

    def _quarantine(self, also: tuple[str, ...] = ()) -> DataFrame:
        schema = T.StructType([*self.feed.fields, T.StructField("reason", T.StringType())])
        return self._read("quarantine", schema, also)

    def resume(self) -> None:
        """Let a suspended table go on, after the source or the limit was changed."""
        announce(self.spark, self.target, new_folder(RESUMED))
