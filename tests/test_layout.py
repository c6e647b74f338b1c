import re
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.layout import jobs
from quarry.layout.writers import read_period_range, write_by_period, write_sorted, write_zordered, zorder_key
from quarry.plans.business import forecast_revenue, large_volume_customer, pricing_summary, waiting_suppliers
from quarry.session import new_work_dir
from quarry.tables import Tables
from tests.oracle import assert_same, duck


def same_multiset(a, b):
    cols = a.columns
    assert a.count() == b.count()
    assert a.exceptAll(b.select(*cols)).count() == 0


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("max_bytes", [0, 10**9])
def test_replication_gives_same_answer(spark, sf001, max_bytes):
    t = Tables.load(spark, sf001)
    got = jobs.lines_per_region(t, max_bytes).collect()
    want = duck(sf001).execute(
        "SELECT r_name, count(*) FROM dss_lineitem JOIN dss_supplier ON l_suppkey = s_suppkey "
        "JOIN dss_nation ON s_nationkey = n_nationkey JOIN dss_region ON n_regionkey = r_regionkey GROUP BY r_name"
    ).fetchall()
    assert_same(got, want, ordered=False)
    p = jobs.lines_per_region(t, max_bytes)._jdf.queryExecution().optimizedPlan().toString()
    assert p.count("strategy=broadcast") == (3 if max_bytes else 2)
    customers = jobs.with_replicated_dimensions(t, max_bytes).customer
    p = t.orders.join(customers, F.col("o_custkey") == F.col("c_custkey"))._jdf.queryExecution().optimizedPlan().toString()
    assert ("strategy=broadcast" in p) == bool(max_bytes)


def _file_ranges(df, col):
    return (
        df.groupBy(F.input_file_name().alias("f"))
        .agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
        .orderBy("lo")
        .collect()
    )


def test_compound_sort_files_do_not_overlap(spark, odd):
    lines = Tables.load(spark, odd).lineitem
    out = write_sorted(lines, new_work_dir(spark, "s"), ["l_shipdate", "l_orderkey", "l_linenumber"], files=5)
    same_multiset(lines, out)
    ranges = _file_ranges(out, "l_shipdate")
    assert len(ranges) == 5
    assert all(a.hi <= b.lo for a, b in zip(ranges, ranges[1:]))
    rows = spark.read.parquet(ranges[0].f).collect()
    keys = [(r.l_shipdate, r.l_orderkey, r.l_linenumber) for r in rows]
    assert keys == sorted(keys)
    flt = F.col("l_shipdate").between("1995-01-01", "1995-03-31")
    same_multiset(lines.filter(flt), out.filter(flt))
    assert "PushedFilters: [IsNotNull(l_shipdate), GreaterThanOrEqual(l_shipdate" in out.filter(flt)._jdf.queryExecution().executedPlan().toString()


def test_zorder_key_interleaves_bits(spark):
    df = spark.createDataFrame([(0, 0), (3, 0), (0, 3), (3, 3), (1, 2)], "a long, b long")
    words = zorder_key(df, ["a", "b"], bits=2)
    got = {(r.a, r.b): r.z for r in df.select("a", "b", words[0].alias("z")).collect()}
    # a=1 (01), b=2 (10) interleave (a1 b1 a0 b0) to 0b0110.
    assert got[(0, 0)] == 0 and got[(3, 3)] == 15 and got[(1, 2)] == 0b0110 and got[(3, 0)] == 0b1010


def test_zordered_table_keeps_rows_and_prunes(spark, odd):
    lines = Tables.load(spark, odd).lineitem
    cols = ["l_shipdate", "l_partkey", "l_suppkey", "l_orderkey"]
    out = write_zordered(lines, new_work_dir(spark, "z"), cols, bits=16, files=8)
    same_multiset(lines, out)
    for c, v in (("l_partkey", 7), ("l_suppkey", 3), ("l_orderkey", 100)):
        same_multiset(lines.filter(F.col(c) == v), out.filter(F.col(c) == v))
    full = len(_file_ranges(out, "l_partkey"))
    hit = out.filter(F.col("l_partkey") <= 20).select(F.input_file_name()).distinct().count()
    assert hit < full


def test_period_folders(spark, odd):
    t = Tables.load(spark, odd)
    root = new_work_dir(spark, "p")
    stored = write_by_period(t.lineitem, f"{root}/l", "l_shipdate", ["l_shipdate", "l_orderkey"], "ship_year")
    assert stored.count() == t.lineitem.count()
    assert stored.filter(F.col("ship_year") != F.year("l_shipdate")).count() == 0
    picked = read_period_range(spark, f"{root}/l", "l_shipdate", "ship_year", "1994-01-01", "1994-12-31")
    same_multiset(t.lineitem.filter(F.col("l_shipdate").between("1994-01-01", "1994-12-31")), picked.drop("ship_year"))
    p = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ship_year" in p
    lay = t.with_tables(dss_lineitem=stored.drop("ship_year"))
    assert_same(forecast_revenue(lay).collect(), forecast_revenue(t).collect())
