"""Replication jobs over the profile change feed in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_work_dir
from quarry.streaming.cdc import apply_changes
from quarry.streaming.conflicts import classify_changes, log_exceptions
from quarry.streaming.conversion import MAX_ERRORS, PROFILE_CONVERSIONS, limit_lobs, lob_cut_log, quarantine
from quarry.streaming.history import row_versions
from quarry.streaming.schema_events import publish_with_schema_events
from quarry.tables import Tables

FEED = "profile_changes"
SCHEMA_EVENTS = "profile_schema_events"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return Tables.load(spark, folder, [FEED])[FEED]


def cdc_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """The replica after applying the whole feed to an empty table, written
    as a new table version and read back."""
    result = apply_changes(None, _feed(spark, folder))
    out = new_work_dir(spark, "replica-batch")
    result.write.parquet(out)
    return spark.read.parquet(out)


def conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every distinct change against the replica's state; duplicate inserts and
    missing updates also go to an exceptions table beside the outcomes."""
    out = new_work_dir(spark, "change-outcomes")
    classify_changes(_feed(spark, folder)).write.parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    log_exceptions(outcomes, f"{out}/exceptions")
    return outcomes


def data_errors_job(spark: SparkSession, folder: str, max_errors: int | None = MAX_ERRORS) -> DataFrame:
    """Typed conversion of every distinct change, with failing columns. Failing changes are
    quarantined, and more than ``max_errors`` suspend the table."""
    found = quarantine(_feed(spark, folder), new_work_dir(spark, "converted"), max_errors)
    return found.changes.select("seq", *PROFILE_CONVERSIONS, "error")


def lob_limit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Large text and binary values cut to 32 KB, per distinct change, with a log of the cut
    values' original sizes beside them."""
    feed, out = _feed(spark, folder), new_work_dir(spark, "limited")
    lob_cut_log(feed).write.parquet(f"{out}/cuts")
    limit_lobs(feed).write.parquet(f"{out}/values")
    return spark.read.parquet(f"{out}/values")


def schema_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """The replica after the whole feed and the source's schema events, written as a
    new table version; the replicas of dropped tables are kept beside it."""
    events = Tables.load(spark, folder, [SCHEMA_EVENTS])[SCHEMA_EVENTS]
    return publish_with_schema_events(_feed(spark, folder), events, new_work_dir(spark, "replica-events"))


def history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every past version of each profile, written as a table and read back."""
    out = new_work_dir(spark, "profile-history")
    row_versions(_feed(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)
