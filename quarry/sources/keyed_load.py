"""Loading tables so that all their declared keys hold.

Tables are loaded parents first. Copies of a row are dropped; a row is quarantined with the
names of the keys that fail when it refers to a row that was not published, or when its
primary key has a null part or belongs to several different rows, of which none can be told to
be right. As later tables are checked against what was published, quarantine passes down: an
order without a customer takes its lines along.

Rows are moved once, to the task of their primary key, where copies and keys that several rows
share lie side by side. References are checked by their distinct values, which Spark combines
before the shuffle, so a parent that very many rows refer to is looked up once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.schema import BENCHMARK_TABLES, TableSpec
from quarry.session import new_work_dir
from quarry.tables import Tables
from quarry.validation.checks import check_foreign_keys, check_primary_keys

PRIMARY_KEY = "primary key"
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
COUNTS = "table_name string, rows_in bigint, copies bigint, quarantined bigint, published bigint"


class KeysBroken(RuntimeError):
    """A published table fails one of its keys."""


def _failing(rows: DataFrame, spec: TableSpec, published: Tables, folder: str) -> list[tuple[str, list[str], DataFrame]]:
    """For each reference of a table its name, its columns and the values without a parent.

    The values are written below ``folder`` first. Spark then knows how many there are when it
    plans to mark rows with them, and only moves the rows if there are too many to broadcast."""
    failing = []
    for name, columns, parent, parent_keys in spec.foreign_keys:
        known = published[parent].select(*[F.col(p).alias(c) for p, c in zip(parent_keys, columns)])
        values = rows.select(*columns).dropna().distinct().join(known, list(columns), "left_anti")
        values.write.parquet(f"{folder}/{name}")
        failing.append((name, list(columns), rows.sparkSession.read.schema(values.schema).parquet(f"{folder}/{name}")))
    return failing


def _distinct_by_key(rows: DataFrame, spec: TableSpec) -> tuple[DataFrame, Column]:
    """A table's distinct rows, dealt by primary key, and whether a row's key is null in part or
    belongs to other rows too. One shuffle serves both."""
    same_key = Window.partitionBy(*spec.primary_key)
    in_order = same_key.orderBy(*spec.column_names)
    # Copies share a rank, and the first of them has it as its row number.
    ranked = rows.withColumns({"_rank": F.rank().over(in_order), "_number": F.row_number().over(in_order)})
    ranked = ranked.withColumn("_last_rank", F.max("_rank").over(same_key)).filter("_rank = _number")
    null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.primary_key])
    return ranked, null | (F.col("_last_rank") > 1)


@contextmanager
def _two_files_at_once(spark: SparkSession) -> Iterator[None]:
    """Lets a task write published and quarantined rows side by side, instead of sorting them first."""
    before = spark.conf.get(WRITERS)
    spark.conf.set(WRITERS, "2")
    try:
        yield
    finally:
        spark.conf.set(WRITERS, before)


def load_table(rows: DataFrame, spec: TableSpec, published: Tables, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write a table's distinct rows to ``folder`` and return those published and those
    quarantined, the latter with ``failed_keys``. Values without a parent are written beside it."""
    rows = rows.select(*spec.column_names)
    marked, key_fails = _distinct_by_key(rows, spec)
    names = [F.when(key_fails, PRIMARY_KEY)]
    for i, (name, columns, values) in enumerate(_failing(rows, spec, published, f"{folder}-without-parent")):
        values = values.select(*[F.col(c).alias(f"_{i}_{c}") for c in columns], F.lit(name).alias(f"_failed_{i}"))
        same = [F.col(c) == F.col(f"_{i}_{c}") for c in columns]
        marked = marked.join(values, reduce(lambda a, b: a & b, same), "left")
        names.append(F.col(f"_failed_{i}"))
    failed = F.concat_ws(",", *names)
    marked = marked.select(*spec.column_names, failed.alias("failed_keys"), (failed == "").alias("published"))
    with _two_files_at_once(rows.sparkSession):
        marked.write.partitionBy("published").parquet(folder)
    schema = spec.struct().add("failed_keys", "string").add("published", "boolean")
    stored = rows.sparkSession.read.schema(schema).parquet(folder)
    return stored.filter("published").drop("failed_keys", "published"), stored.filter("not published").drop("published")


def load_with_keys(t: Tables, folder: str, specs: Iterable[TableSpec] = BENCHMARK_TABLES) -> tuple[Tables, Tables, DataFrame]:
    """Load the tables of ``specs``, which lists parents first, into ``folder``.

    Returns the published tables, the quarantined rows by table, and one row of counts per
    table. Fails if a key does not hold in the published tables.
    """
    specs = list(specs)
    published, quarantined, counts = Tables.of(t.spark), Tables.of(t.spark), []
    for spec in specs:
        good, bad = load_table(t[spec.name], spec, published, f"{folder}/{spec.name}")
        published, quarantined = published.with_tables(**{spec.name: good}), quarantined.with_tables(**{spec.name: bad})
        rows_in, n_good, n_bad = t[spec.name].count(), good.count(), bad.count()
        counts.append((spec.name, rows_in, rows_in - n_good - n_bad, n_bad, n_good))
    broken = check_primary_keys(published, specs).select("table_name").first()
    if broken or (any(s.foreign_keys for s in specs) and (broken := check_foreign_keys(published, specs).select("fk_name").first())):
        raise KeysBroken(f"{broken[0]} in {folder}")
    return published, quarantined, t.spark.createDataFrame(counts, COUNTS)


def load_with_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """The eight tables loaded with their keys into a fresh folder; counts per table."""
    return load_with_keys(Tables.load(spark, folder), new_work_dir(spark, "keyed"))[2]
