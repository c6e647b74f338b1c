from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.plans.business import pricing_summary
from quarry.tables import Tables
from quarry.validation import checks
from quarry.validation.answers import PRICING_SUMMARY_CLASSES, diff, diff_all
from quarry.operators import parts_by_size
from quarry.validation.invariance import check_invariance, rewritten_at
from quarry.validation.reference_sql import reference_sql
from quarry.validation.sampling import segment_heads
from quarry.session import new_work_dir
from tests.oracle import assert_same, duck

JOBS = [
    ("row_counts", checks.row_counts),
    ("primary_keys", checks.check_primary_keys),
    ("foreign_keys", checks.check_foreign_keys),
    ("schema", checks.check_schema),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,check", JOBS)
def test_check_matches_reference_sql(spark, request, folder_name, name, check):
    folder = request.getfixturevalue(folder_name)
    got = check(Tables.load(spark, folder)).collect()
    want = duck(folder).execute(reference_sql(name)).fetchall()
    assert_same(got, want, ordered=False)


def test_planted_key_faults_are_found(spark, sf001):
    t = Tables.load(spark, sf001)
    bad_orders = t.orders.limit(3).withColumn("o_orderkey", F.lit(None).cast("bigint")).unionByName(t.orders)
    found = checks.check_pk(bad_orders, "dss_orders", ["o_orderkey"]).collect()
    nulls = [r for r in found if r["problem"] == "null"]
    assert len(nulls) == 1 and nulls[0]["cnt"] == 3 and nulls[0]["key_value"] == ""
    orphan = t.lineitem.limit(2).withColumn("l_orderkey", F.lit(-5).cast("bigint"))
    fk = checks.check_fk(orphan, ["l_orderkey"], t.orders, ["o_orderkey"], "lineitem_orders").collect()
    assert [tuple(r) for r in fk] == [("lineitem_orders", "-5", 2)]


def test_schema_finds_planted_violations(spark, sf001):
    from quarry.schema import NATION

    t = Tables.load(spark, sf001)
    bad = t.nation.withColumn(
        "n_name", F.when(F.col("n_nationkey") == 1, F.lit("x" * 26)).when(F.col("n_nationkey") == 2, F.lit(None)).otherwise(F.col("n_name"))
    )
    got = {(r["column_name"], r["rule"]): r["violations"] for r in checks.check_table_schema(bad, NATION).collect()}
    assert got == {("n_name", "max_length"): 1, ("n_name", "not_null"): 1}


def test_validate_dataset_summarises_checks(spark, odd):
    t = Tables.load(spark, odd)
    got = {r["table_name"]: r for r in checks.validate_dataset(t, new_work_dir(spark, "findings")).collect()}
    pk = checks.check_primary_keys(t).groupBy("table_name").count().collect()
    assert len(got) == 8
    for r in pk:
        assert got[r["table_name"]]["pk_problems"] == r["count"]
    assert got["dss_region"]["fk_orphans"] == 0
    fk_lines = checks.check_foreign_keys(t).filter(F.col("fk_name").startswith("lineitem")).agg(F.sum("cnt")).collect()[0][0]
    assert got["dss_lineitem"]["fk_orphans"] == fk_lines


def _planted(spark, answer):
    rows = [r.asDict() for r in answer.collect()]
    # Made-up faults for the test: one sum off by 150, one average off by 0.5%,
    # one row removed and one invented row added.
    rows[0]["sum_qty"] = rows[0]["sum_qty"] + Decimal(150)
    rows[1]["avg_price"] = rows[1]["avg_price"] * 1.005
    dropped = rows.pop(2)
    extra = dict(rows[0], l_returnflag="Z")
    return spark.createDataFrame(rows + [extra], answer.schema), dropped


def test_result_diff_reports_faults(spark, sf001):
    expected = pricing_summary(Tables.load(spark, sf001))
    actual, dropped = _planted(spark, expected)
    found = diff(expected, actual, ["l_returnflag", "l_linestatus"], PRICING_SUMMARY_CLASSES).collect()
    verdicts = sorted((r["verdict"], r["column_name"] or "") for r in found)
    assert verdicts == [("extra", ""), ("mismatch", "sum_qty"), ("missing", "")]
    missing = [r for r in found if r["verdict"] == "missing"][0]
    assert missing["key_text"] == f"{dropped['l_returnflag']}|{dropped['l_linestatus']}"
    assert diff(expected, expected, ["l_returnflag", "l_linestatus"], PRICING_SUMMARY_CLASSES).count() == 0


@pytest.mark.parametrize(
    "cls,e,a,ok",
    [
        ("num", 1.004, 1.001, True), ("num", 1.0, 1.01, False),
        ("sum", 100.0, 200.0, True), ("sum", 100.0, 200.01, False),
        ("avg", 100.0, 101.0, True), ("avg", 100.0, 101.01, False), ("avg", -100.0, -101.0, True),
        ("avg", 0.0, 0.0, True), ("rat", 5.0, 6.0, True), ("rat", 5.0, 6.01, False),
        ("str", "abc  ", "abc", True), ("int", 3, 4, False), ("cnt", None, None, True), ("num", None, 1.0, False),
    ],
)
def test_tolerance_classes(spark, cls, e, a, ok):
    ty = "string" if cls == "str" else ("bigint" if cls in ("int", "cnt") else "double")
    ex = spark.createDataFrame([(1, e)], f"k int, v {ty}")
    ac = spark.createDataFrame([(1, a)], f"k int, v {ty}")
    assert (diff(ex, ac, ["k"], {"k": "int", "v": cls}).count() == 0) == ok


def test_result_pairs(spark, sf001):
    a = pricing_summary(Tables.load(spark, sf001))
    b, _ = _planted(spark, a)
    got = {(r["result_a"], r["result_b"]): r["mismatches"] for r in diff_all({"a": a, "b": b, "c": a}, ["l_returnflag", "l_linestatus"], PRICING_SUMMARY_CLASSES).collect()}
    assert got == {("a", "b"): 3, ("a", "c"): 0, ("b", "c"): 3}


def test_partition_invariance(spark, sf001):
    lines = Tables.load(spark, sf001).lineitem
    got = check_invariance(rewritten_at(lines, new_work_dir(spark, "inv")), ["l_orderkey", "l_linenumber"], (1, 3, 8)).collect()
    assert [r["partitions"] for r in sorted(got, key=lambda r: r["partitions"])] == [1, 3, 8]
    assert all(r["same"] for r in got) and got[0]["cnt"] == lines.count()
    many = new_work_dir(spark, "inv-parts")
    assert all(r["same"] for r in check_invariance(rewritten_at(lines, many, part_bytes=1 << 20), ["l_orderkey", "l_linenumber"], (1, 3)).collect())
    parts = parts_by_size(lines, part_bytes=1 << 18)
    assert parts > 1 and parts_by_size(lines) == 1 and parts_by_size(lines, 4) == 4
    # A producer that loses a row is caught.
    shrinking = lambda n: lines if n == 1 else lines.filter(F.col("l_linenumber") != 7)
    assert not all(r["same"] for r in check_invariance(shrinking, ["l_orderkey", "l_linenumber"], (1, 2)).collect())


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_segment_heads(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    keys = Tables.load(spark, folder)["dss_delete_keys"]
    got = segment_heads(keys, "refresh_set", ["d_orderkey"], 100).collect()
    assert_same(got, duck(folder).execute(reference_sql("delete_key_heads")).fetchall(), ordered=False)
    small = segment_heads(keys, "refresh_set", ["d_orderkey"], 2).collect()
    assert max(r["position"] for r in small) == 2


def test_answer_files_round_trip_and_verify(spark, sf001):
    from quarry.plans.business import pricing_summary, top_supplier
    from quarry.validation.answer_files import read_answer, store_answers, verify_answers, write_answer

    t = Tables.load(spark, sf001)
    q1 = pricing_summary(t)
    path = new_work_dir(spark, "ans")
    write_answer(q1, path)
    back = read_answer(spark, path, q1.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, q1.collect()))
    folder = new_work_dir(spark, "stored")
    store_answers(t, folder)
    got = verify_answers(t, folder).collect()
    assert len(got) == 22 and all(r.verdict == "pass" and r.mismatches == 0 for r in got)
    # A stored answer with a planted fault is caught: a made-up extra supplier row.
    bad = new_work_dir(spark, "bad")
    fake = top_supplier(t).limit(1).withColumn("s_suppkey", F.lit(-1).cast("bigint"))
    write_answer(top_supplier(t).unionByName(fake), f"{bad}/q15")
    q15 = verify_answers(t, bad, numbers=[15]).first()
    assert q15.verdict == "fail" and q15.mismatches == 1 and q15.expected_rows == q15.actual_rows + 1
