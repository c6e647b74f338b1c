"""Checks on loaded tables: row counts, primary keys, references and the
declared schemas.

Every check returns a DataFrame of findings rather than raising, so a load can
be judged as a whole. Each is one Spark job over its tables: keys are counted
with partial aggregation before the shuffle, so a key repeated on a third of
all rows is collapsed map-side, and no result row ever carries a group of
input rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import union_all
from quarry.schema import BENCHMARK_TABLES, MONEY, SPECS, TableSpec
from quarry.tables import Tables

MONEY_LIMIT = 10**13
"""Money values must stay below this absolute value (15 digits, 2 after the point)."""


def key_text(cols: Sequence[str | Column], null_as: str = "") -> Column:
    """Key values as plain text joined by ``|``; null parts become ``null_as``."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_as)) for c in cols]
    return F.concat_ws("|", *parts)


def row_counts(t: Tables, names: Iterable[str] | None = None) -> DataFrame:
    """``table_name, cnt`` for every table, counted as stored, in one job."""
    names = list(names) if names is not None else [s.name for s in BENCHMARK_TABLES]
    return union_all(
        [t[n].agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(n).alias("table_name"), "cnt") for n in names]
    )


def check_pk(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Null or repeated primary keys of one table:
    ``table_name, key_value, cnt, problem``."""
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else any_null | cond
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
    found = counted.filter(any_null | (F.col("cnt") > 1))
    return found.select(
        F.lit(table_name).alias("table_name"),
        key_text(keys).alias("key_value"),
        "cnt",
        F.when(any_null, F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
    )


def check_primary_keys(t: Tables, specs: Iterable[TableSpec] = BENCHMARK_TABLES) -> DataFrame:
    return union_all([check_pk(t[s.name], s.name, s.primary_key) for s in specs])


def check_fk(
    child: DataFrame,
    child_keys: Sequence[str],
    parent: DataFrame,
    parent_keys: Sequence[str],
    fk_name: str,
) -> DataFrame:
    """Child key values without a parent row: ``fk_name, child_key, cnt``.

    The child side is first counted per key value (partially aggregated
    before its shuffle), then anti-joined with the parent's keys.
    """
    not_null = None
    for k in child_keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    counted = child.filter(not_null).groupBy(*child_keys).agg(F.count(F.lit(1)).alias("cnt"))
    parents = parent.select(*[F.col(p).alias(f"__p{i}") for i, p in enumerate(parent_keys)])
    cond = None
    for i, c in enumerate(child_keys):
        eq = F.col(c) == F.col(f"__p{i}")
        cond = eq if cond is None else cond & eq
    orphans = counted.join(parents, cond, "left_anti")
    return orphans.select(F.lit(fk_name).alias("fk_name"), key_text(child_keys).alias("child_key"), "cnt")


def check_foreign_keys(t: Tables, specs: Iterable[TableSpec] = BENCHMARK_TABLES) -> DataFrame:
    found = []
    for spec in specs:
        for fk_name, child_keys, parent_name, parent_keys in spec.foreign_keys:
            found.append(check_fk(t[spec.name], child_keys, t[parent_name], parent_keys, fk_name))
    return union_all(found)


def foreign_key_children() -> dict[str, str]:
    """Reference name → child table name."""
    return {fk[0]: s.name for s in BENCHMARK_TABLES for fk in s.foreign_keys}


def check_table_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Not-null, length and money-range violations of one table in one pass:
    ``table_name, column_name, rule, violations`` (only rules broken)."""
    measures = []
    for c in spec.columns:
        col = F.col(c.name)
        if not c.nullable:
            measures.append((c.name, "not_null", F.count_if(col.isNull())))
        if c.max_length is not None:
            measures.append((c.name, "max_length", F.count_if(F.char_length(col) > c.max_length)))
        if c.dtype == MONEY:
            measures.append((c.name, "decimal_range", F.count_if(F.abs(col) >= F.lit(MONEY_LIMIT))))
    aggs = [m.alias(f"m{i}") for i, (_, _, m) in enumerate(measures)]
    counted = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"m{i}").alias("violations"))
            for i, (name, rule, _) in enumerate(measures)
        ]
    )
    return (
        counted.select(F.inline(entries))
        .filter(F.col("violations") > 0)
        .select(F.lit(spec.name).alias("table_name"), "column_name", "rule", "violations")
    )


def check_schema(t: Tables, specs: Iterable[TableSpec] = BENCHMARK_TABLES) -> DataFrame:
    return union_all([check_table_schema(t[s.name], s) for s in specs])


def validate_summary(
    counts: DataFrame, pk: DataFrame, fk: DataFrame, schema: DataFrame
) -> DataFrame:
    """One row per table from the findings of the four checks:
    ``table_name, cnt, pk_problems, fk_orphans, schema_violations``."""
    spark = counts.sparkSession
    children = spark.createDataFrame(
        list(foreign_key_children().items()), "fk_name string, child_table string"
    )
    pk_n = pk.groupBy(F.col("table_name").alias("pk_t")).agg(F.count(F.lit(1)).alias("pk_problems"))
    fk_n = (
        fk.join(F.broadcast(children), "fk_name")
        .groupBy(F.col("child_table").alias("fk_t"))
        .agg(F.sum("cnt").alias("fk_orphans"))
    )
    sc_n = schema.groupBy(F.col("table_name").alias("sc_t")).agg(
        F.sum("violations").alias("schema_violations")
    )
    out = (
        counts.join(pk_n, F.col("table_name") == F.col("pk_t"), "left")
        .join(fk_n, F.col("table_name") == F.col("fk_t"), "left")
        .join(sc_n, F.col("table_name") == F.col("sc_t"), "left")
    )
    return out.select(
        "table_name",
        "cnt",
        F.coalesce("pk_problems", F.lit(0)).cast("bigint").alias("pk_problems"),
        F.coalesce("fk_orphans", F.lit(0)).cast("bigint").alias("fk_orphans"),
        F.coalesce("schema_violations", F.lit(0)).cast("bigint").alias("schema_violations"),
    )


def validate_dataset(t: Tables, findings_folder: str) -> DataFrame:
    """Run all four checks, write each check's detailed findings as Parquet
    under ``findings_folder`` (which must not exist yet), and summarise them
    per table from the written findings."""
    folder = findings_folder.rstrip("/")
    checks = {
        "row_counts": row_counts(t),
        "primary_keys": check_primary_keys(t),
        "foreign_keys": check_foreign_keys(t),
        "schema": check_schema(t),
    }
    spark = t.spark
    stored = {}
    for name, df in checks.items():
        path = f"{folder}/{name}"
        df.write.parquet(path)
        stored[name] = spark.read.parquet(path)
    return validate_summary(stored["row_counts"], stored["primary_keys"], stored["foreign_keys"], stored["schema"])


def spec_of(name: str) -> TableSpec:
    return SPECS[name]
