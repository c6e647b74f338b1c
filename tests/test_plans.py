"""Physical plan properties of the business queries and jobs."""

import re

import pytest

from quarry.plans import business, streams
from quarry.tables import Tables
from quarry.validation.sampling import segment_heads

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def executed(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def windows_without_partition(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if re.search(r"Window \[.*\], \[\], \[", line)]


@pytest.mark.parametrize("n", sorted(business.QUERIES))
def test_business_plan_is_distributed(spark, sf001, n):
    plan = executed(business.QUERIES[n](Tables.load(spark, sf001)))
    for bad in FORBIDDEN:
        assert bad not in plan
    assert not windows_without_partition(plan)


@pytest.mark.parametrize(
    "n,pushed",
    [
        (1, "LessThanOrEqual(l_shipdate,1998-09-02)"),
        (6, "GreaterThanOrEqual(l_shipdate,1994-01-01)"),
        (14, "LessThan(l_shipdate,1995-10-01)"),
        (3, "EqualTo(c_mktsegment,BUILDING)"),
        (19, "EqualTo(l_shipinstruct,DELIVER IN PERSON)"),
    ],
)
def test_filters_reach_the_scan(spark, sf001, n, pushed):
    plan = executed(business.QUERIES[n](Tables.load(spark, sf001)))
    assert pushed in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = executed(business.forecast_revenue(Tables.load(spark, sf001)))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "l_comment" not in schema and "l_shipmode" not in schema


def test_copies_are_combined_before_the_shuffle(spark, sf001):
    plan = executed(business.pricing_summary(Tables.load(spark, sf001)))
    assert "SortAggregate" not in plan
    final = plan.split("== Initial Plan ==")[0]
    dedup = re.findall(r"HashAggregate\(keys=\[[^\]]*l_orderkey[^\]]*\], functions=\[\]", final)
    assert len(dedup) == 2  # a map-side partial distinct, then the final one after the exchange


def test_lines_are_scanned_once_to_compare_them_with_their_total(spark, sf001):
    t = Tables.load(spark, sf001).free_of_copies("dss_lineitem")
    assert executed(business.small_quantity_revenue(t)).split("== Initial Plan ==")[1].count("FileScan parquet [l_") == 1
    # The largest revenue is found in a subquery, which takes over the sums of the main query.
    assert "ReusedExchange" in executed(business.top_supplier(t))


def test_segment_heads_limit_before_shuffle(spark, sf001):
    keys = Tables.load(spark, sf001)["dss_delete_keys"]
    plan = executed(segment_heads(keys, "refresh_set", ["d_orderkey"], 100))
    assert "WindowGroupLimit" in plan


def test_streams_look_for_repeated_rows_only_where_there_can_be_some(spark):
    def new(orders, lines):
        frames = {"dss_new_orders": spark.createDataFrame(orders, "o_orderkey long")}
        return Tables.of(spark, **frames, dss_new_lineitem=spark.createDataFrame(lines, "l_orderkey long, l_linenumber int"))

    assert streams.copy_free_tables(new([(1,)], [(1, 1)])) == ["dss_orders", "dss_lineitem"]
    assert streams.copy_free_tables(new([(None,)], [(1, 1)])) == ["dss_lineitem"]
    assert streams.copy_free_tables(new([(1,)], [(1, None)])) == ["dss_orders"]


def test_tables_free_of_copies_are_not_shuffled_to_remove_them(spark):
    rows = spark.range(5).selectExpr("id AS o_orderkey", "id % 2 AS o_custkey")
    t = Tables.of(spark, dss_orders=rows.union(rows))
    assert t.distinct("dss_orders", ["o_custkey"]).count() == 5
    stored = t.with_tables(dss_orders=rows).free_of_copies("dss_orders")
    found = stored.distinct("dss_orders", ["o_custkey"])
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(found.collect()) == [(i, i % 2) for i in range(5)]
    assert stored.with_tables(dss_orders=rows.union(rows)).distinct("dss_orders").count() == 5
