"""Validation jobs over a folder of tables, with their standard settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_work_dir
from quarry.tables import Tables
from quarry.validation import checks
from quarry.validation.invariance import check_invariance, rewritten_at
from quarry.validation.sampling import segment_heads


def row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the eight tables."""
    return checks.row_counts(Tables.load(spark, folder))


def primary_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated primary keys of the eight tables."""
    return checks.check_primary_keys(Tables.load(spark, folder))


def foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orphaned child keys of the eight declared references."""
    return checks.check_foreign_keys(Tables.load(spark, folder))


def schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null, length and money-range violations of the eight tables."""
    return checks.check_schema(Tables.load(spark, folder))


def validate_dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    """All checks, findings written under a fresh working folder, one summary
    row per table."""
    return checks.validate_dataset(Tables.load(spark, folder), new_work_dir(spark, "findings"))


def partition_invariance_job(spark: SparkSession, folder: str) -> DataFrame:
    """The line table rewritten on 1, 8 and 64 partitions, summarised and
    compared."""
    lines = Tables.load(spark, folder).lineitem
    make = rewritten_at(lines, new_work_dir(spark, "invariance"))
    return check_invariance(make, ["l_orderkey", "l_linenumber"], (1, 8, 64))


def delete_key_heads_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 delete keys of each refresh set."""
    keys = Tables.load(spark, folder)["dss_delete_keys"]
    return segment_heads(keys, "refresh_set", ["d_orderkey"], 100)
