"""Stored query answers and their verification.

An answer file has one header line with the column names and one line per
answer row, cells separated by ``|`` and padded with spaces. Each query's
answer is compared with its stored answer row by key and cell by cell under
per-column tolerance classes (:mod:`quarry.validation.answers`).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import union_all
from quarry.plans.business import QUERIES
from quarry.session import new_work_dir
from quarry.tables import Tables
from quarry.validation.answers import diff

ANSWER_KEYS: dict[int, tuple[str, ...]] = {
    1: ("l_returnflag", "l_linestatus"), 2: ("p_partkey", "s_name"), 3: ("l_orderkey",),
    4: ("o_orderpriority",), 5: ("n_name",), 6: (), 7: ("supp_nation", "cust_nation", "l_year"),
    8: ("o_year",), 9: ("nation", "o_year"), 10: ("c_custkey",), 11: ("ps_partkey",),
    12: ("l_shipmode",), 13: ("c_count",), 14: (), 15: ("s_suppkey",),
    16: ("p_brand", "p_type", "p_size"), 17: (), 18: ("o_orderkey",), 19: (), 20: ("s_name",),
    21: ("s_name",), 22: ("cntrycode",),
}
"""Columns that identify an answer row, per query; () for one-row answers."""

COUNT_COLUMNS = frozenset({
    "count_order", "order_count", "custdist", "c_count", "supplier_cnt", "numwait", "numcust",
    "high_line_count", "low_line_count", "ordercount",
})
SUM_COLUMNS = frozenset({
    "sum_qty", "sum_base_price", "sum_disc_price", "sum_charge", "revenue", "value", "sum_profit",
    "total_revenue", "totacctbal",
})
AVG_COLUMNS = frozenset({"avg_qty", "avg_price", "avg_disc"})
RATIO_COLUMNS = frozenset({"mkt_share", "promo_revenue"})


def tolerance_classes(schema: T.StructType) -> dict[str, str]:
    """The tolerance class of each answer column, from its name and type."""
    out = {}
    for f in schema.fields:
        if f.name in COUNT_COLUMNS:
            out[f.name] = "cnt"
        elif f.name in SUM_COLUMNS:
            out[f.name] = "sum"
        elif f.name in AVG_COLUMNS:
            out[f.name] = "avg"
        elif f.name in RATIO_COLUMNS:
            out[f.name] = "rat"
        elif isinstance(f.dataType, T.IntegralType):
            out[f.name] = "int"
        elif isinstance(f.dataType, T.DecimalType | T.DoubleType | T.FloatType):
            out[f.name] = "num"
        else:
            out[f.name] = "str"
    return out


def write_answer(df: DataFrame, path: str) -> None:
    """Write one answer as a folder of text files, each a header and then rows
    with cells separated by ``|``. Read by name, the files keep the answer's order."""
    (
        df.write.option("header", "true")
        .option("sep", "|")
        .option("quote", "\u0000")
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_answer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an answer file with the answer's schema; cells are trimmed."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("sep", "|")
        .option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def _keyed(df: DataFrame, keys: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn("_answer_row", F.lit(1)), ["_answer_row"]


def verify_answers(
    t: Tables,
    expected_folder: str,
    params: Mapping[int, Mapping[str, object]] | None = None,
    numbers: Iterable[int] | None = None,
) -> DataFrame:
    """Run the business queries (all, or those ``numbers``) and compare each
    with its stored answer ``<expected_folder>/q<nn>``: ``query_id,
    expected_rows, actual_rows, mismatches, verdict``.

    Each answer is written to a fresh working folder first, so its query runs once."""
    params = params or {}
    reports = []
    work = new_work_dir(t.spark, "answers")
    chosen = sorted(QUERIES) if numbers is None else sorted(numbers)
    for n in chosen:
        QUERIES[n](t, **dict(params.get(n, {}))).write.parquet(f"{work}/q{n:02d}")
        actual = t.spark.read.parquet(f"{work}/q{n:02d}")
        expected = read_answer(t.spark, f"{expected_folder.rstrip('/')}/q{n:02d}", actual.schema)
        classes = tolerance_classes(actual.schema)
        a, keys = _keyed(actual, ANSWER_KEYS[n])
        e, _ = _keyed(expected, ANSWER_KEYS[n])
        found = diff(e, a, keys, classes).agg(F.count(F.lit(1)).alias("mismatches"))
        exp_n = e.agg(F.count(F.lit(1)).alias("expected_rows"))
        act_n = a.agg(F.count(F.lit(1)).alias("actual_rows"))
        reports.append(
            found.select(
                F.lit(n).alias("query_id"),
                exp_n.scalar().alias("expected_rows"),
                act_n.scalar().alias("actual_rows"),
                "mismatches",
                F.when(F.col("mismatches") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("verdict"),
            )
        )
    return union_all(reports)


def store_answers(t: Tables, folder: str, params: Mapping[int, Mapping[str, object]] | None = None) -> None:
    """Write every business query's answer as ``<folder>/q<nn>``."""
    params = params or {}
    for n, query in QUERIES.items():
        write_answer(query(t, **dict(params.get(n, {}))), f"{folder.rstrip('/')}/q{n:02d}")
