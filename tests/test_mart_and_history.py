"""The sales mart against SQL, versions against replayed tables, and copies against rows."""

import re

import pytest
from pyspark.sql import functions as F

from quarry.plans.mart import sales_mart, sales_mart_job
from quarry.plans.reference_sql import reference_sql
from quarry.schema import PROFILE_CHANGES
from quarry.streaming.cdc import apply_changes
from quarry.streaming.history import copy_changes, row_versions
from quarry.tables import Tables
from tests.oracle import assert_same, duck

PAYLOAD = [c.name for c in PROFILE_CHANGES.columns[4:]]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_sales_mart(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(sales_mart_job(spark, folder).collect(), duck(folder).execute(reference_sql("sales_mart")).fetchall(), ordered=False)


def test_sales_mart_shuffles_lines_twice(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sales_mart(Tables.load(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"Exchange hashpartitioning\((?:coalesce\()?l_", plan)) == 2


@pytest.mark.parametrize("block_size", [7, 1 << 16])
def test_versions_give_every_past_table(spark, odd, block_size):
    feed = spark.read.parquet(f"{odd}/profile_changes.parquet")
    versions = row_versions(feed, block_size=block_size).cache()
    by_id = {}
    for r in versions.select("id", "version", "from_seq").collect():
        by_id.setdefault(r.id, []).append((r.from_seq, r.version))
    assert all([v for _, v in sorted(found)] == list(range(1, len(found) + 1)) for found in by_id.values())
    assert versions.count() == feed.filter("op <> 'D'").select("seq").distinct().count()
    last = feed.agg(F.max("seq")).first()[0]
    for s in (last // 3, last // 2, last):
        then = versions.filter(f"from_seq <= {s} and (to_seq is null or to_seq > {s})").select("id", *PAYLOAD)
        assert_same(then.collect(), apply_changes(None, feed.filter(f"seq <= {s}")).collect(), ordered=False)


def test_changes_between_copies(spark):
    schema = "id long, a string, b binary, c double"
    old = spark.createDataFrame([(1, "x", b"1", 1.0), (2, None, None, None), (3, "x", b"1", 1.0), (4, "same", None, 2.0)], schema)
    new = spark.createDataFrame([(1, "X", b"2", 1.0), (2, "", None, None), (4, "same", None, 2.0), (5, None, None, None)], schema)
    found = {(r.id, r.op, r.changed_columns, r.a) for r in copy_changes(old, new).collect()}
    assert found == {(1, "U", "a,b", "X"), (2, "U", "a", ""), (3, "D", None, None), (5, "I", None, None)}
    assert {(r.id, r.op) for r in copy_changes(new, old).collect()} == {(1, "U"), (2, "U"), (3, "I"), (5, "D")}
    assert copy_changes(old, old).count() == 0
