"""Inputs that once lost or changed rows without an error."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.draws import MODULUS, MULTIPLIER, jump
from quarry.session import new_work_dir
from quarry.sources import fs
from quarry.sources.text import parse_lines, read_tbl, tbl_to_csv, write_tbl
from quarry.streaming.conversion import converted


def test_a_record_limit_per_file_loses_no_lines(spark):
    out, rows = new_work_dir(spark, "limit"), spark.range(1000)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 100)
    try:
        write_tbl(rows, out, "numbers", chunks=2)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert read_tbl(spark, out, rows.schema).distinct().count() == 1000


def test_file_names_with_blanks_and_empty_files_are_converted(spark):
    src, dst = new_work_dir(spark, "src"), new_work_dir(spark, "dst")
    for name, text in (("a b.tbl", "1|\n2|\n"), ("ok.tbl", "3||\n"), ("none.tbl", "")):
        fs.write_small_text(spark, f"{src}/{name}", text)
    assert len(tbl_to_csv(spark, src, dst)) == 3
    assert {n: fs.read_small_text(spark, f"{dst}/{n}") for n in fs.list_files(spark, dst)} == {"a b.tbl": "1\n2", "ok.tbl": "3|", "none.tbl": ""}


@pytest.mark.parametrize("kind,good,bad", [(T.DecimalType(15, 2), "12.3", "12.345"), (T.DateType(), "1995-01-01", "1995"), (T.DateType(), "1995-01-01", "1995-01-01Tjunk"), (T.LongType(), "-7", "7.0")])
def test_values_in_another_form_fail(spark, kind, good, bad):
    schema = T.StructType([T.StructField("x", kind)])
    expected = {"12.3": Decimal("12.30"), "1995-01-01": datetime.date(1995, 1, 1), "-7": -7}[good]
    assert parse_lines(spark.createDataFrame([(good,)], "value string"), schema).first().x == expected
    with pytest.raises(Exception, match="does not parse"):
        parse_lines(spark.createDataFrame([(bad,)], "value string"), schema).collect()


def test_draws_of_wide_keys(spark):
    keys = [0, 1, MODULUS - 1, MODULUS, (1 << 48) + 5, (1 << 63) - 1]
    found = spark.createDataFrame([(k,) for k in keys], "k long").select("k", jump(F.col("k")).alias("x")).collect()
    assert {r.k: r.x for r in found} == {k: pow(MULTIPLIER, k, MODULUS) for k in keys}


def test_a_trailing_line_end_is_no_number(spark):
    rows = spark.createDataFrame([("123\n",), ("123",)], "x string").select(converted("x", T.LongType()).alias("x")).collect()
    assert [r.x for r in rows] == [None, 123]
