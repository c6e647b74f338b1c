"""Hand-built edge cases: boundaries, ties, missing rows and hot copies."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.operators import not_in
from quarry.plans import business
from quarry.schema import CUSTOMER, LINEITEM, NATION, ORDERS, SUPPLIER
from quarry.tables import Tables

D = dt.date
M = Decimal


def line(ok, ln, supp=1, qty="10", price="100.00", disc="0.06", tax="0.01", ship=D(1994, 3, 1),
         commit=D(1994, 3, 5), receipt=D(1994, 3, 10), part=1):
    return (ok, part, supp, ln, M(qty), M(price), M(disc), M(tax), "N", "O", ship, commit, receipt,
            "NONE", "MAIL", None)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINEITEM.struct())


def test_row_copied_thousands_of_times_counts_once(spark):
    # Made-up lines: one row repeated 5,000 times among a few ordinary rows.
    hot = line(1, 1, qty="3")
    rows = [hot] * 5000 + [line(2, 1), line(2, 2, qty="7"), line(3, 1, ship=D(1998, 11, 30))]
    t = Tables.of(spark, dss_lineitem=lines_df(spark, rows))
    got = business.pricing_summary(t).collect()
    assert len(got) == 1 and got[0].count_order == 3 and got[0].sum_qty == M("20.00")


def test_forecast_revenue_discount_bounds_are_inclusive(spark):
    # Made-up lines at and just past the discount bounds, and at the quantity bound.
    rows = [
        line(1, 1, disc="0.05"), line(1, 2, disc="0.07"), line(1, 3, disc="0.04"), line(1, 4, disc="0.08"),
        line(2, 1, qty="24"), line(2, 2, qty="23.99"), line(3, 1, ship=D(1995, 1, 1)), line(3, 2, ship=D(1994, 1, 1)),
    ]
    t = Tables.of(spark, dss_lineitem=lines_df(spark, rows))
    revenue = business.forecast_revenue(t).first().revenue
    # Qualifying: 0.05, 0.07, the 23.99-unit line (0.06) and the 1994-01-01 line (0.06).
    assert revenue == M("100.00") * (M("0.05") + M("0.07") + M("0.06") + M("0.06"))
    empty = Tables.of(spark, dss_lineitem=lines_df(spark, [line(9, 1, ship=D(2001, 1, 1))]))
    assert business.forecast_revenue(empty).first().revenue is None


def _suppliers(spark, n):
    rows = [(k, f"Supplier#{k:09d}", "addr", 20, "30-000-000-0000", M("1.00"), None) for k in range(1, n + 1)]
    return spark.createDataFrame(rows, SUPPLIER.struct())


def test_small_quantities_are_held_against_all_lines_of_their_part(spark):
    # Made-up lines of one part: two small ones (one of them stored twice), three large ones and one without a quantity.
    rows = [line(1, 1, qty="1", price="70.00")] * 2 + [line(1, 2, qty="1", price="7.00"), line(2, 9, qty="1", price="5.00")]
    rows += [line(3, n, qty="50") for n in (1, 2, 3)] + [line(4, 1, part=2, qty="1")]
    lines = lines_df(spark, rows).withColumn("l_quantity", F.when(F.col("l_linenumber") != 9, F.col("l_quantity")))
    parts = spark.createDataFrame([(1, "Brand#23", "MED BOX"), (2, "Brand#11", "MED BOX")], "p_partkey long, p_brand string, p_container string")
    t = Tables.of(spark, dss_lineitem=lines, dss_part=parts)
    assert business.small_quantity_revenue(t).first().avg_yearly == 11.0
    assert business.small_quantity_revenue(t, brand="Brand#99").first().avg_yearly is None


def test_top_supplier_with_ties_and_lines_without_a_supplier(spark):
    # Made-up lines: suppliers 1 and 2 share the largest revenue; later, lines without a supplier have more.
    ship = {"ship": D(1996, 2, 1)}
    lines = lines_df(spark, [line(1, 1, supp=1, **ship), line(1, 2, supp=2, **ship), line(1, 3, supp=3, price="99.00", **ship), line(2, 1, supp=9, price="500.00", **ship)])
    t = Tables.of(spark, dss_lineitem=lines.filter("l_suppkey <> 9"), dss_supplier=_suppliers(spark, 3))
    assert [r.s_suppkey for r in business.top_supplier(t).collect()] == [1, 2]
    unknown = lines.withColumn("l_suppkey", F.when(F.col("l_suppkey") != 9, F.col("l_suppkey")))
    nobody = _suppliers(spark, 3).union(_suppliers(spark, 1).withColumn("s_suppkey", F.lit(None).cast("long")))
    assert business.top_supplier(t.with_tables(dss_lineitem=unknown, dss_supplier=nobody)).collect() == []


def _nations(spark):
    return spark.createDataFrame([(20, "ULDREN", 4, None), (1, "OTHER", 1, None)], NATION.struct())


def _order(ok, status="F"):
    return (ok, 1, status, M("1.00"), D(1994, 1, 1), "1-URGENT", "Clerk#000000001", 0, None)


def test_waiting_suppliers_cases(spark):
    late = dict(commit=D(1994, 3, 5), receipt=D(1994, 3, 10))
    ontime = dict(commit=D(1994, 3, 10), receipt=D(1994, 3, 5))
    # Made-up orders:
    # 1: supplier 1 late alone with supplier 2 on time -> counts once for supplier 1;
    # 2: only supplier 1 -> no other supplier, not counted;
    # 3: suppliers 1 and 2 both late -> not counted;
    # 4: supplier 3 with two late lines, supplier 2 on time -> counts twice;
    # 5: like 1 but the order is not finished -> not counted.
    rows = [
        line(1, 1, supp=1, **late), line(1, 2, supp=2, **ontime),
        line(2, 1, supp=1, **late), line(2, 2, supp=1, **late),
        line(3, 1, supp=1, **late), line(3, 2, supp=2, **late),
        line(4, 1, supp=3, **late), line(4, 2, supp=3, **late), line(4, 3, supp=2, **ontime),
        line(5, 1, supp=1, **late), line(5, 2, supp=2, **ontime),
    ]
    orders = [_order(1), _order(2), _order(3), _order(4), _order(5, "O")]
    t = Tables.of(
        spark,
        dss_lineitem=lines_df(spark, rows + [rows[0]]),
        dss_orders=spark.createDataFrame(orders, ORDERS.struct()),
        dss_supplier=_suppliers(spark, 3),
        dss_nation=_nations(spark),
    )
    got = {r.s_name: r.numwait for r in business.waiting_suppliers(t).collect()}
    assert got == {"Supplier#000000001": 1, "Supplier#000000003": 2}


def test_top_supplier_keeps_ties(spark):
    rows = [line(1, 1, supp=1, ship=D(1996, 1, 5)), line(2, 1, supp=2, ship=D(1996, 2, 5)),
            line(3, 1, supp=3, price="50.00", ship=D(1996, 3, 5)), line(4, 1, supp=3, price="50.00", ship=D(1996, 4, 1))]
    t = Tables.of(spark, dss_lineitem=lines_df(spark, rows), dss_supplier=_suppliers(spark, 3))
    got = [r.s_suppkey for r in business.top_supplier(t).collect()]
    assert got == [1, 2]


def test_customer_without_orders_counts_as_zero(spark):
    # Made-up customers: one with two ordinary orders, one with only a
    # special-requests order, one with none.
    cust = [(k, f"Customer#{k:09d}", "a", 1, None, M("10.00"), "BUILDING", None) for k in (1, 2, 3)]
    orders = [
        (1, 1, "O", M("1.00"), D(1995, 1, 1), "5-LOW", "Clerk#000000001", 0, "fine"),
        (2, 1, "O", M("1.00"), D(1995, 1, 1), "5-LOW", "Clerk#000000001", 0, None),
        (3, 1, "O", M("1.00"), D(1995, 1, 1), "5-LOW", "Clerk#000000001", 0, "ok"),
        (4, 2, "O", M("1.00"), D(1995, 1, 1), "5-LOW", "Clerk#000000001", 0, "special packing requests"),
    ]
    t = Tables.of(spark, dss_customer=spark.createDataFrame(cust, CUSTOMER.struct()),
                  dss_orders=spark.createDataFrame(orders + orders[:1], ORDERS.struct()))
    got = {r.c_count: r.custdist for r in business.customer_distribution(t).collect()}
    assert got == {0: 2, 2: 1}


def test_not_in_with_a_null_rejects_everything(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    right = spark.createDataFrame([(2,)], "k bigint")
    assert sorted(r.k for r in not_in(left, "k", right, "k").collect()) == [1]
    with_null = spark.createDataFrame([(2,), (None,)], "k bigint")
    assert not_in(left, "k", with_null, "k").count() == 0
    # NOT IN an empty set holds for every row, a null key included.
    assert not_in(left, "k", right.filter(F.lit(False)), "k").count() == 3


def test_large_volume_threshold_is_strict(spark):
    # Made-up orders: one summing to exactly 300 units (out), one to 301 (in).
    rows = [line(1, k, qty="50") for k in range(1, 7)] + [line(2, k, qty="50") for k in range(1, 7)] + [line(2, 7, qty="1")]
    cust = [(1, "Customer#000000001", "a", 1, None, M("1.00"), "BUILDING", None)]
    orders = [_order(1), _order(2)]
    t = Tables.of(spark, dss_lineitem=lines_df(spark, rows), dss_orders=spark.createDataFrame(orders, ORDERS.struct()),
                  dss_customer=spark.createDataFrame(cust, CUSTOMER.struct()))
    got = [(r.o_orderkey, r.sum_qty) for r in business.large_volume_customer(t).collect()]
    assert got == [(2, M("301.00"))]


def test_small_quantity_threshold_is_strict(spark):
    from quarry.schema import PART

    # Made-up part 1 lines: quantities 2, 10, 18 (average 10, a fifth is 2 -> the
    # 2-unit line is not below it); part 2: 1, 10, 19 (the 1-unit line counts).
    rows = [line(1, 1, qty="2", part=1), line(1, 2, qty="10", part=1), line(1, 3, qty="18", part=1),
            line(2, 1, qty="1", part=2, price="70.00"), line(2, 2, qty="10", part=2), line(2, 3, qty="19", part=2)]
    parts = [(p, "n", "Manufacturer#1", "Brand#23", "T", 1, "MED BOX", M("1.00"), None) for p in (1, 2)]
    t = Tables.of(spark, dss_lineitem=lines_df(spark, rows), dss_part=spark.createDataFrame(parts, PART.struct()))
    assert business.small_quantity_revenue(t).first().avg_yearly == 10.0


def _region_tables(spark):
    from quarry.schema import REGION

    region = spark.createDataFrame([(3, "OCCIDENS", None)], REGION.struct())
    nation = spark.createDataFrame([(6, "GALLOREN", 3, None), (7, "DUNMARCH", 3, None)], NATION.struct())
    return region, nation


def test_min_cost_supplier_keeps_ties(spark):
    from quarry.schema import PART, PARTSUPP

    region, nation = _region_tables(spark)
    supp = [(k, f"Supplier#{k:09d}", "a", 6, "16-000-000-0000", M(f"{k}.00"), None) for k in (1, 2, 3)]
    part = [(1, "n", "Manufacturer#1", "Brand#11", "SMALL PLATED BRASS", 15, "SM BOX", M("1.00"), None)]
    ps = [(1, 1, 5, M("10.00"), None), (1, 2, 5, M("10.00"), None), (1, 3, 5, M("11.00"), None)]
    t = Tables.of(spark, dss_region=region, dss_nation=nation, dss_supplier=spark.createDataFrame(supp, SUPPLIER.struct()),
                  dss_part=spark.createDataFrame(part, PART.struct()), dss_partsupp=spark.createDataFrame(ps, PARTSUPP.struct()))
    got = [r.s_name for r in business.min_cost_supplier(t).collect()]
    assert got == ["Supplier#000000002", "Supplier#000000001"]


def test_part_promotion_needs_shipments(spark):
    from quarry.schema import PART, PARTSUPP

    _, nation = _region_tables(spark)
    supp = [(k, f"Supplier#{k:09d}", "a", 7, "17-000-000-0000", M("1.00"), None) for k in (1, 2)]
    part = [(1, "forest green", "Manufacturer#1", "Brand#11", "T", 1, "SM BOX", M("1.00"), None)]
    # Made-up stock: supplier 1 holds 100 and shipped 150 in 1994 (100 > 75);
    # supplier 2 holds plenty but never shipped the part, so it does not qualify.
    ps = [(1, 1, 100, M("1.00"), None), (1, 2, 9999, M("1.00"), None)]
    rows = [line(1, 1, supp=1, part=1, qty="150", ship=D(1994, 5, 1)), line(2, 1, supp=1, part=1, qty="10", ship=D(1995, 5, 1))]
    t = Tables.of(spark, dss_nation=nation, dss_supplier=spark.createDataFrame(supp, SUPPLIER.struct()),
                  dss_part=spark.createDataFrame(part, PART.struct()), dss_partsupp=spark.createDataFrame(ps, PARTSUPP.struct()),
                  dss_lineitem=lines_df(spark, rows))
    assert [r.s_name for r in business.part_promotion(t).collect()] == ["Supplier#000000001"]
