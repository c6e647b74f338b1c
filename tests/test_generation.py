import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions.draws import MODULUS, jump, uniform
from quarry.generate import tables as g
from quarry.generate.columns import gen_calendar, with_weighted
from quarry.generate.dataset import dataset_frames, generate_dataset
from quarry.generate.text import NOUNS, SENTENCE, with_text
from quarry.schema import SPECS
from quarry.session import new_work_dir
from quarry.tables import Tables
from quarry.validation import checks
from quarry.validation.invariance import check_invariance


def test_jump_matches_python(spark):
    ns = [0, 1, 2, 255, 256, 65537, 10_500_007, 2**40 + 12345]
    got = spark.createDataFrame([(n,) for n in ns], "n long").select("n", jump(F.col("n")).alias("p")).collect()
    assert {r.n: r.p for r in got} == {n: pow(16807, n, MODULUS) for n in ns}


def test_uniform_matches_reference_formula(spark):
    seeds = [(1, 1), (709314158, 3), (2095021727, 9)]
    df = spark.createDataFrame([(z, n) for z, n in seeds], "z long, n long")
    for z, n in seeds:
        x = (z * pow(16807, n, MODULUS)) % MODULUS
        want = 5 + int(x / 2147483647.0 * (50 - 5 + 1))
        got = df.filter(F.col("z") == z).select(uniform((F.col("z") * jump(F.col("n"))) % F.lit(MODULUS), 5, 50)).first()[0]
        assert got == want


def test_golden_orders_and_lines(spark):
    o = g.gen_orders(spark, 1, lo=1, hi=2).orderBy("o_orderkey").collect()
    assert (o[0].o_custkey, o[0].o_orderstatus, o[0].o_totalprice, o[0].o_orderdate, o[0].o_orderpriority, o[0].o_clerk) == (
        36901, "O", Decimal("173665.47"), dt.date(1996, 1, 2), "5-LOW", "Clerk#000000951")
    assert (o[1].o_custkey, o[1].o_totalprice, o[1].o_orderdate, o[1].o_orderpriority) == (
        78002, Decimal("46929.18"), dt.date(1996, 12, 1), "1-URGENT")
    line = g.gen_lineitem(spark, 1, lo=1, hi=1).filter("l_linenumber = 1").first()
    assert (line.l_partkey, line.l_suppkey, line.l_quantity, line.l_extendedprice, line.l_discount, line.l_tax,
            line.l_returnflag, line.l_linestatus, line.l_shipdate, line.l_commitdate, line.l_receiptdate, line.l_shipmode) == (
        155190, 7706, Decimal(17), Decimal("21168.23"), Decimal("0.04"), Decimal("0.02"), "N", "O",
        dt.date(1996, 3, 13), dt.date(1996, 2, 12), dt.date(1996, 3, 22), "TRUCK")


def test_golden_chunk_part_and_refresh(spark):
    first = g.gen_table(spark, "orders", 1, 15000, 4999).orderBy("o_orderkey").first()
    assert (first.o_orderkey, first.o_custkey, first.o_totalprice, first.o_orderdate) == (
        1999201, 50099, Decimal("56653.09"), dt.date(1998, 1, 16))
    assert g.gen_table(spark, "orders", 1, 15000, 4999).count() == 100
    p = g.gen_part(spark, 0.01).filter("p_partkey = 1").first()
    assert (p.p_brand, p.p_type, p.p_size, p.p_container, p.p_retailprice) == (
        "Brand#13", "PROMO BURNISHED COPPER", 7, "JUMBO PKG", Decimal("901.00"))
    assert p.p_name == "goldenrod lavender spring chocolate lace"
    orders, lines = g.gen_inserts(spark, 1, 1)
    assert orders.count() == 1500 and lines.count() == 5822
    nine = orders.filter("o_orderkey = 9").first()
    assert (nine.o_custkey, nine.o_totalprice, nine.o_orderdate) == (12658, Decimal("129872.68"), dt.date(1998, 7, 6))
    keys = orders.agg(F.min("o_orderkey"), F.max("o_orderkey")).first()
    assert tuple(keys) == (9, 5996)
    base = g.gen_orders(spark, 1, lo=1, hi=1500).select("o_orderkey")
    assert orders.join(base, "o_orderkey").count() == 0
    d = g.gen_deletes(spark, 1, 1, 4)
    assert tuple(d.agg(F.count("*"), F.min("d_orderkey"), F.max("d_orderkey")).first()) == (1500, 1, 5988)
    sizes = [r["count"] for r in d.groupBy("segment").count().orderBy("segment").collect()]
    assert sizes == [376, 376, 376, 372]


def test_generated_rules(spark):
    sf = 0.01
    orders = g.gen_orders(spark, sf)
    lines = g.gen_lineitem(spark, sf)
    assert orders.count() == 15000
    assert orders.filter(F.col("o_custkey") % 3 == 0).count() == 0
    keys = [r[0] for r in orders.select("o_orderkey").orderBy("o_orderkey").limit(10).collect()]
    assert keys == [1, 2, 3, 4, 5, 6, 7, 32, 33, 34]
    per_order = lines.groupBy("l_orderkey").agg(
        F.count("*").alias("n"), F.max("l_linenumber").alias("m"),
        F.sum(F.when(F.col("l_linestatus") == "F", 1).otherwise(0)).alias("f"))
    joined = orders.join(per_order, F.col("o_orderkey") == F.col("l_orderkey"))
    assert joined.count() == 15000
    assert joined.filter((F.col("n") < 1) | (F.col("n") > 7) | (F.col("n") != F.col("m"))).count() == 0
    bad_status = joined.filter(
        ~(((F.col("f") == F.col("n")) & (F.col("o_orderstatus") == "F")) | ((F.col("f") == 0) & (F.col("o_orderstatus") == "O"))
          | ((F.col("f") > 0) & (F.col("f") < F.col("n")) & (F.col("o_orderstatus") == "P"))))
    assert bad_status.count() == 0
    cutoff = F.lit(dt.date(1995, 6, 17))
    assert lines.filter((F.col("l_receiptdate") <= cutoff) != F.col("l_returnflag").isin("R", "A")).count() == 0
    ranges = lines.agg(F.min("l_quantity"), F.max("l_quantity"), F.min("l_discount"), F.max("l_discount"), F.max("l_tax")).first()
    assert tuple(ranges) == (Decimal(1), Decimal(50), Decimal("0.00"), Decimal("0.10"), Decimal("0.08"))
    dated = lines.join(orders.select("o_orderkey", "o_orderdate"), F.col("l_orderkey") == F.col("o_orderkey"))
    off = dated.select(
        F.datediff("l_shipdate", "o_orderdate").alias("s"), F.datediff("l_commitdate", "o_orderdate").alias("c"),
        F.datediff("l_receiptdate", "l_shipdate").alias("r")).agg(
        F.min("s"), F.max("s"), F.min("c"), F.max("c"), F.min("r"), F.max("r")).first()
    assert tuple(off) == (1, 121, 30, 90, 1, 30)
    od = orders.agg(F.min("o_orderdate"), F.max("o_orderdate")).first()
    assert od[0] >= dt.date(1992, 1, 1) and od[1] <= dt.date(1998, 8, 2)


def test_generated_dataset_keys_hold(spark):
    from quarry.generate.dataset import staged_tables

    out = new_work_dir(spark, "gen")
    generate_dataset(spark, 0.01, out)
    t = staged_tables(spark, out)
    frames = {n: t[n] for n in SPECS}
    counts = {r.table_name: r.cnt for r in checks.row_counts(t).collect()}
    assert counts["dss_supplier"] == 100 and counts["dss_customer"] == 1500 and counts["dss_part"] == 2000
    assert counts["dss_partsupp"] == 8000 and counts["dss_orders"] == 15000
    assert checks.check_primary_keys(t).count() == 0
    assert checks.check_foreign_keys(t).count() == 0
    assert checks.check_schema(t).count() == 0
    for name, df in frames.items():
        assert df.columns == SPECS[name].column_names
    marked = frames["dss_supplier"].filter(F.col("s_comment").rlike("Customer.*(Complaints|Recommends)"))
    assert marked.count() <= counts["dss_supplier"]


def test_generation_is_partition_invariant(spark):
    make = lambda n: g.gen_lineitem(spark, 0.01, partitions=n)
    got = check_invariance(make, ["l_orderkey", "l_linenumber"], (1, 3, 8)).collect()
    assert all(r.same for r in got)
    parts = check_invariance(lambda n: g.gen_part(spark, 0.01, partitions=n), ["p_partkey"], (1, 5)).collect()
    assert all(r.same for r in parts)


def test_chunks_cover_the_table(spark):
    whole = g.gen_orders(spark, 0.001)
    pieces = None
    for step in range(1, 8):
        c = g.gen_table(spark, "orders", 0.001, 7, step)
        pieces = c if pieces is None else pieces.unionByName(c)
    assert pieces.count() == whole.count()
    assert pieces.exceptAll(whole).count() == 0


def test_dataset_skips_complete_tables(spark):
    out = new_work_dir(spark, "ds")
    first = {r.table_name: r.cnt for r in generate_dataset(spark, 0.01, out).collect()}
    assert first["dss_lineitem"] == g.gen_lineitem(spark, 0.01).count()
    from quarry.sources.staging import stage

    again = stage(dataset_frames(spark, 0.01), out).collect()
    assert all(r.action == "skipped" for r in again)


def test_text_bounds_and_determinism(spark, sf001):
    parts = Tables.load(spark, sf001).part
    a = with_text(parts, "p_partkey", 60, 1).select("p_partkey", "filler")
    b = with_text(parts.repartition(7), "p_partkey", 60, 1).select("p_partkey", "filler")
    assert a.exceptAll(b).count() == 0
    lengths = a.agg(F.min(F.length("filler")), F.max(F.length("filler"))).first()
    assert lengths[0] >= 24 and lengths[1] <= 96
    vocab = {w for part in SENTENCE for w in part}
    rows = a.collect()
    assert all(set(r.filler.split(" ")) <= vocab and r.filler == r.filler.strip() for r in rows)
    assert len({r.filler for r in rows}) > 0.9 * len(rows)
    assert "orders" in NOUNS


def test_weighted_column(spark, sf001):
    customers = Tables.load(spark, sf001).customer
    w = with_weighted(customers, "c_custkey", [("AIR", 3), ("RAIL", 2), ("SHIP", 1)], 675466456)
    rows = w.select("c_custkey", "category").collect()
    for r in rows[:50]:
        x = (675466456 * pow(16807, r.c_custkey, MODULUS)) % MODULUS
        d = 1 + int(x / 2147483647.0 * 6)
        assert r.category == ("AIR" if d <= 3 else "RAIL" if d <= 5 else "SHIP")
    share = sum(r.category == "AIR" for r in rows) / len(rows)
    assert 0.35 < share < 0.65


def test_calendar(spark):
    cal = gen_calendar(spark, "1992-01-01", 2557, 0).collect()
    assert len(cal) == 2557
    first, last = cal[0], cal[-1]
    assert (first.time_key, first.date_text, first.year, first.month, first.week, first.day) == (8036, "1992-01-01", 1992, 265, 1, 1)
    assert last.date_text == "1998-12-31" and last.week == 53
    leap = [r for r in cal if r.date_text == "1992-02-29"]
    assert leap and leap[0].day == 29


def test_scales_without_valid_keys_are_refused(spark):
    with pytest.raises(ValueError, match="smallest scale"):
        generate_dataset(spark, 0.005, new_work_dir(spark, "too-small"))
