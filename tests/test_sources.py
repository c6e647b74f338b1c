import os
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.schema import LINEITEM, ORDERS, PARTSUPP
from quarry.session import new_work_dir
from quarry.sources import fs
from quarry.sources.columns import split_columns
from quarry.sources.staging import read_staged, stage
from quarry.sources.text import (
    export_compressed,
    files_for_text,
    read_compressed,
    read_delimited,
    read_tbl,
    tbl_to_csv,
    write_delimited,
    write_tbl,
)
from quarry.tables import TABLE_NAMES, Tables


def same_multiset(a, b):
    cols = a.columns
    assert a.count() == b.count()
    assert a.exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a).count() == 0


def local(path):
    return path.removeprefix("file:")


def test_text_files_are_sized_by_their_text(spark):
    stored = new_work_dir(spark, "repeated")
    spark.range(1000).selectExpr("repeat('x', 99) AS c").coalesce(1).write.parquet(stored)
    lines = spark.read.parquet(stored)  # a few hundred bytes, but 101 for each line as text
    assert files_for_text(lines, file_bytes=10_100) == 10
    assert files_for_text(lines, 4) == 4 and files_for_text(lines.limit(0)) == 1


def test_tbl_round_trip_keeps_rows_and_chunk_names(spark, odd):
    lines = Tables.load(spark, odd).lineitem
    out = new_work_dir(spark, "t")
    write_tbl(lines, out, "lineitem", chunks=4)
    assert fs.list_files(spark, out) == [f"lineitem.tbl.{i}" for i in range(1, 5)]
    back = read_tbl(spark, out, LINEITEM.struct())
    same_multiset(lines, back)
    text = spark.read.text(out).collect()
    assert all(r.value.endswith("|") for r in text)
    first = [r.value for r in text if r.value.startswith("1|")][0]
    assert first.split("|")[4] == str(int(first.split("|")[4]))


def test_tbl_reader_on_hand_written_edge_cases(spark):
    folder = local(new_work_dir(spark, "edge"))
    os.makedirs(folder)
    schema = "k bigint, amount decimal(15,2), d date, note string"
    from pyspark.sql.types import _parse_datatype_string

    st = _parse_datatype_string(schema)
    with open(f"{folder}/t.tbl.1", "w") as f:
        f.write("1|-0.05|1995-06-17|  spaced  |\n2|17.00|1996-01-01||\n")
    with open(f"{folder}/t.tbl.2", "w") as f:
        f.write("3|0.00|1992-01-01|x|\n")
    rows = sorted(read_tbl(spark, folder, st).collect())
    assert [tuple(r) for r in rows][0][1:] == (__import__("decimal").Decimal("-0.05"), __import__("datetime").date(1995, 6, 17), "  spaced  ")
    assert rows[1]["note"] is None and len(rows) == 3


@pytest.mark.parametrize("bad", ["4|1.00|1995-01-01|x\n", "4|abc|1995-01-01|x|\n", "4|1.00|1995-13-45|x|\n", "4|1.00|1995-01-01|x|y|\n"])
def test_tbl_reader_fails_on_malformed_line(spark, bad):
    from pyspark.sql.types import _parse_datatype_string

    folder = local(new_work_dir(spark, "bad"))
    os.makedirs(folder)
    with open(f"{folder}/t.tbl.1", "w") as f:
        f.write("1|1.00|1995-01-01|ok|\n" + bad)
    with pytest.raises(Exception):
        read_tbl(spark, folder, _parse_datatype_string("k bigint, amount decimal(15,2), d date, note string")).collect()


def test_delimited_round_trip_and_failure(spark, odd):
    orders = Tables.load(spark, odd).orders
    out = new_work_dir(spark, "d")
    write_delimited(orders, out, ";", files=2)
    same_multiset(orders, read_delimited(spark, out, ORDERS.struct(), ";"))
    with pytest.raises(Exception):
        read_delimited(spark, out, ORDERS.struct(), "|").collect()


def test_tbl_to_csv_removes_one_delimiter(spark, odd):
    orders = Tables.load(spark, odd).orders
    src, dst = new_work_dir(spark, "s"), new_work_dir(spark, "c")
    write_tbl(orders, src, "orders", chunks=3)
    tbl_to_csv(spark, src, dst)
    assert fs.list_files(spark, dst) == fs.list_files(spark, src)
    before = spark.read.text(src)
    after = spark.read.text(dst)
    assert before.count() == after.count()
    expected = before.select(F.expr("substring(value, 1, length(value) - 1)").alias("value"))
    same_multiset(expected, after)
    assert after.filter(F.col("value").endswith("|")).count() == orders.filter(F.col("o_comment").isNull()).count()
    same_multiset(orders, read_delimited(spark, dst, ORDERS.struct()))


@pytest.mark.parametrize("codec", ["gzip", "bzip2", "lzo"])
def test_compressed_round_trip(spark, odd, codec):
    ps = Tables.load(spark, odd).partsupp
    out = new_work_dir(spark, codec)
    export_compressed(ps, out, codec)
    names = fs.list_files(spark, out)
    assert names and all(n.endswith({"gzip": ".gz", "bzip2": ".bz2", "lzo": ".lzo"}[codec]) for n in names)
    same_multiset(ps, read_compressed(spark, out, PARTSUPP.struct(), codec))


def test_stage_skips_complete_tables(spark, odd):
    t = Tables.load(spark, odd)
    dest = new_work_dir(spark, "stage")
    first = {r["table_name"]: (r["action"], r["cnt"]) for r in stage({n: t[n] for n in TABLE_NAMES}, dest).collect()}
    assert all(a == "written" for a, _ in first.values())
    assert {n: c for n, (_, c) in first.items()} == {n: t[n].count() for n in TABLE_NAMES}
    second = stage({n: t[n] for n in TABLE_NAMES}, dest).collect()
    assert all(r["action"] == "skipped" for r in second)
    # An interrupted write (data without a marker) is not complete and is replaced.
    half = f"{dest}/dss_extra/v000-partial"
    t.region.write.parquet(half)
    redo = stage({"dss_extra": t.nation}, dest).collect()
    assert [tuple(r) for r in redo] == [("dss_extra", "written", 25)]
    same_multiset(t.nation, read_staged(spark, f"{dest}/dss_extra"))
    replaced = stage({"dss_region": t.nation}, dest, replace=True).collect()
    assert replaced[0]["cnt"] == 25


def test_column_split(spark, odd):
    orders = Tables.load(spark, odd).distinct("dss_orders").select(*ORDERS.column_names)
    out = new_work_dir(spark, "cols")
    got = split_columns(orders, ["o_orderkey"], out)
    assert sorted(fs.list_dirs(spark, out)) == sorted(f"column_name={c}" for c in ORDERS.column_names[1:])
    assert got.count() == 8 * orders.count()
    price = got.filter((F.col("column_name") == "o_totalprice")).limit(1).collect()[0]["value"]
    assert len(price.split(".")[1]) == 2
    nulls = got.filter((F.col("column_name") == "o_comment") & F.col("value").isNull()).count()
    assert nulls == orders.filter(F.col("o_comment").isNull()).count()
