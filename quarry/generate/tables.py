"""Distributed, reproducible generation of the eight benchmark tables.

Every table starts from ``spark.range`` over its row numbers and is built
only from column expressions: keyed draws (:mod:`quarry.functions.draws`),
list lookups and date arithmetic. An order's total and status are rolled
up in the order's own row from its lines' draws, and the line table
explodes each order into its line numbers, which index the line draws. Nothing shuffles, nothing depends on
partitioning, and any range of rows (a chunk) is produced without
generating the rows before it.

Sizes at scale factor ``sf``: 5 regions, 25 nations, ``10,000 × sf``
suppliers, ``150,000 × sf`` customers, ``200,000 × sf`` parts with four
supply rows each, ``1,500,000 × sf`` orders with one to seven lines each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.draws import pick, row_power, uniform, value, value_at
from quarry.generate import lists
from quarry.generate.text import filler_text

START_DATE = dt.date(1992, 1, 1)
CURRENT_DATE = dt.date(1995, 6, 17)
"""Lines received by this date carry a return flag, lines shipped by it are
finished."""
ORDER_DATE_SPAN = 2405
"""Order dates run from 1992-01-01 to 1998-08-02."""

SEEDS = {
    "c_nation": 1489529863, "c_phone": 1521138112, "c_acctbal": 298370230, "c_segment": 1140279430,
    "s_nation": 110356601, "s_phone": 884434366, "s_acctbal": 962338209,
    "s_mark_kind": 753643799, "s_mark_chance": 202794285,
    "p_mfgr": 1, "p_brand": 46831694, "p_type": 1841581359, "p_size": 1193163244,
    "p_container": 727633698, "p_name": 709314158,
    "ps_qty": 1671059989, "ps_cost": 1051288424,
    "o_clerk": 1171034773, "o_date": 1066728069, "o_priority": 591449447, "o_cust": 851767375,
    "o_lines": 1434868289,
    "l_qty": 209208115, "l_disc": 554590007, "l_tax": 721958466, "l_instr": 1371272478,
    "l_mode": 675466456, "l_part": 1808217256, "l_supp": 2095021727, "l_ship": 1769349045,
    "l_commit": 904914315, "l_receipt": 373135028, "l_flag": 717419739,
}
"""Stream seed of each drawn attribute."""

TEXT_SEEDS = {
    "r_comment": 11, "n_comment": 12, "s_address": 13, "s_comment": 14, "c_address": 15,
    "c_comment": 16, "p_comment": 17, "ps_comment": 18, "o_comment": 19, "l_comment": 20,
}
"""Seeds of the filler text columns."""

BASE_ROWS = {"supplier": 10_000, "customer": 150_000, "part": 200_000, "orders": 1_500_000}
SUPPLIERS_PER_PART = 4
LINES_PER_ORDER = 7
REFRESH_ORDERS = 1_500
"""Orders added, and orders deleted, per refresh set at scale 1."""


def rows_of(table: str, sf: float) -> int:
    return max(1, int(round(BASE_ROWS[table] * sf)))


def row_range(spark: SparkSession, lo: int, hi: int, partitions: int | None = None) -> DataFrame:
    """Row numbers ``lo..hi`` (inclusive) as column ``row``."""
    return spark.range(lo, hi + 1, 1, partitions).select(F.col("id").alias("row"))


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(15,0)") / F.lit(100)).cast("decimal(15,2)")


def _phone(nation: Column, power3: Column, seed: int) -> Column:
    a = uniform(value(power3, seed, 1), 100, 999)
    b = uniform(value(power3, seed, 2), 100, 999)
    c = uniform(value(power3, seed, 3), 1000, 9999)
    return F.format_string("%02d-%03d-%03d-%04d", nation + F.lit(10), a, b, c)


def _text(key: Column, column: str, lo: int, hi: int) -> Column:
    return filler_text(key, TEXT_SEEDS[column], lo, hi)


# -- geography -----------------------------------------------------------------


def gen_region(spark: SparkSession) -> DataFrame:
    k = F.col("id").cast("int")
    return spark.range(len(lists.REGIONS)).select(
        k.alias("r_regionkey"),
        F.element_at(F.array(*[F.lit(r) for r in lists.REGIONS]), k + 1).alias("r_name"),
        _text(F.col("id"), "r_comment", 38, 152).alias("r_comment"),
    )


def gen_nation(spark: SparkSession) -> DataFrame:
    k = F.col("id").cast("int")
    names = F.array(*[F.lit(n) for n, _ in lists.NATIONS])
    regions = F.array(*[F.lit(r) for _, r in lists.NATIONS])
    return spark.range(len(lists.NATIONS)).select(
        k.alias("n_nationkey"),
        F.element_at(names, k + 1).alias("n_name"),
        F.element_at(regions, k + 1).cast("int").alias("n_regionkey"),
        _text(F.col("id"), "n_comment", 38, 152).alias("n_comment"),
    )


def geography(spark: SparkSession) -> DataFrame:
    """Regions then nations as ``kind, key, name, parent``."""
    r = gen_region(spark).select(
        F.lit("region").alias("kind"), F.col("r_regionkey").alias("key"), F.col("r_name").alias("name"),
        F.lit(None).cast("int").alias("parent"),
    )
    n = gen_nation(spark).select(
        F.lit("nation").alias("kind"), F.col("n_nationkey").alias("key"), F.col("n_name").alias("name"),
        F.col("n_regionkey").alias("parent"),
    )
    return r.unionByName(n)


# -- customers and suppliers ------------------------------------------------------


def customers_from_rows(rows: DataFrame) -> DataFrame:
    i = F.col("row")
    p1, p3 = row_power(i, 1), row_power(i, 3)
    staged = rows.select(i, p1.alias("_p1"), p3.alias("_p3"))
    nation = uniform(value(F.col("_p1"), SEEDS["c_nation"], 1), 0, 24)
    return staged.select(
        i.alias("c_custkey"),
        F.format_string("Customer#%09d", i).alias("c_name"),
        _text(i, "c_address", 10, 40).alias("c_address"),
        nation.cast("int").alias("c_nationkey"),
        _phone(nation, F.col("_p3"), SEEDS["c_phone"]).alias("c_phone"),
        _money(uniform(value(F.col("_p1"), SEEDS["c_acctbal"], 1), -99999, 999999)).alias("c_acctbal"),
        pick(value(F.col("_p1"), SEEDS["c_segment"], 1), lists.SEGMENTS).alias("c_mktsegment"),
        _text(i, "c_comment", 29, 117).alias("c_comment"),
    )


def gen_customer(spark: SparkSession, sf: float, partitions: int | None = None) -> DataFrame:
    return customers_from_rows(row_range(spark, 1, rows_of("customer", sf), partitions))


MARK_CHANCE = 10
"""Suppliers in 10,000 whose comment carries a customer remark."""


def suppliers_from_rows(rows: DataFrame) -> DataFrame:
    i = F.col("row")
    staged = rows.select(i, row_power(i, 1).alias("_p1"), row_power(i, 3).alias("_p3"))
    p1 = F.col("_p1")
    nation = uniform(value(p1, SEEDS["s_nation"], 1), 0, 24)
    marked = uniform(value(p1, SEEDS["s_mark_chance"], 1), 1, 10000) <= MARK_CHANCE
    kind = F.when(uniform(value(p1, SEEDS["s_mark_kind"], 1), 0, 100) < 50, F.lit("Complaints")).otherwise(
        F.lit("Recommends")
    )
    remark = F.concat(F.lit("Customer "), _text(i, "s_comment", 5, 80), F.lit(" "), kind)
    return staged.select(
        i.alias("s_suppkey"),
        F.format_string("Supplier#%09d", i).alias("s_name"),
        _text(i, "s_address", 10, 40).alias("s_address"),
        nation.cast("int").alias("s_nationkey"),
        _phone(nation, F.col("_p3"), SEEDS["s_phone"]).alias("s_phone"),
        _money(uniform(value(p1, SEEDS["s_acctbal"], 1), -99999, 999999)).alias("s_acctbal"),
        F.when(marked, remark).otherwise(_text(i, "s_comment", 25, 100)).alias("s_comment"),
    )


def gen_supplier(spark: SparkSession, sf: float, partitions: int | None = None) -> DataFrame:
    return suppliers_from_rows(row_range(spark, 1, rows_of("supplier", sf), partitions))


# -- parts and supply -------------------------------------------------------------


def retail_cents(p: Column) -> Column:
    """Retail price of part ``p`` in cents, derived from its key."""
    return F.lit(90000) + F.pmod(F.floor(p / F.lit(10)).cast("long"), F.lit(20001)) + F.lit(100) * F.pmod(p, F.lit(1000))


NAME_WORDS = 5


def _part_name_steps(df: DataFrame, p92: str) -> DataFrame:
    """Adds ``_c0`` … ``_c4``: the colour indexes of a part's name.

    Step ``t`` (0..4) of a shuffle that starts from list order swaps position
    ``t`` with a drawn position ``s_t`` in ``t..91``, and the name is the
    first five positions afterwards. Since ``s_t >= t``, the value taken at
    step ``t`` is the one an earlier step ``j`` moved to ``s_t`` (the latest
    ``j`` with ``s_j = s_t``), or ``s_t`` itself; what step ``j`` moved there
    is the value then at position ``j``, found the same way from the latest
    earlier ``i`` with ``s_i = j``. Each step is a short chain of
    comparisons with earlier steps, one projection per step.
    """
    n = len(lists.COLOURS)
    out = df.select(
        "*",
        *[uniform(value(F.col(p92), SEEDS["p_name"], t + 1), t, n - 1).cast("int").alias(f"_s{t}") for t in range(NAME_WORDS)],
    )
    for t in range(NAME_WORDS):
        s_t = F.col(f"_s{t}")
        moved = F.lit(t)
        taken = s_t
        for j in range(t):
            moved = F.when(F.col(f"_s{j}") == F.lit(t), F.col(f"_a{j}")).otherwise(moved)
            taken = F.when(F.col(f"_s{j}") == s_t, F.col(f"_a{j}")).otherwise(taken)
        out = out.select("*", moved.alias(f"_a{t}"), taken.alias(f"_c{t}"))
    return out


def _part_name(df: DataFrame) -> Column:
    colours = F.array(*[F.lit(c) for c in lists.COLOURS])
    return F.concat_ws(" ", *[F.element_at(colours, F.col(f"_c{t}") + 1) for t in range(NAME_WORDS)])


def parts_from_rows(rows: DataFrame) -> DataFrame:
    p = F.col("row")
    staged = _part_name_steps(rows.select(p, row_power(p, 1).alias("_p1"), row_power(p, 92).alias("_p92")), "_p92")
    p1 = F.col("_p1")
    mfgr = uniform(value(p1, SEEDS["p_mfgr"], 1), 1, 5)
    brand = uniform(value(p1, SEEDS["p_brand"], 1), 1, 5)
    return staged.select(
        p.alias("p_partkey"),
        _part_name(staged).alias("p_name"),
        F.concat(F.lit("Manufacturer#"), mfgr.cast("string")).alias("p_mfgr"),
        F.concat(F.lit("Brand#"), (mfgr * 10 + brand).cast("string")).alias("p_brand"),
        pick(value(p1, SEEDS["p_type"], 1), lists.PART_TYPES).alias("p_type"),
        uniform(value(p1, SEEDS["p_size"], 1), 1, 50).cast("int").alias("p_size"),
        pick(value(p1, SEEDS["p_container"], 1), lists.CONTAINERS).alias("p_container"),
        _money(retail_cents(p)).alias("p_retailprice"),
        _text(p, "p_comment", 5, 22).alias("p_comment"),
    )


def gen_part(spark: SparkSession, sf: float, partitions: int | None = None) -> DataFrame:
    return parts_from_rows(row_range(spark, 1, rows_of("part", sf), partitions))


def supplier_of(part: Column, index: Column | int, suppliers: int) -> Column:
    """Supplier ``index`` (0–3) of a part: ``(p + i × (S div 4 + (p − 1) div S)) mod S + 1``."""
    s = F.lit(suppliers)
    idx = index if isinstance(index, Column) else F.lit(index)
    stride = F.lit(suppliers // SUPPLIERS_PER_PART) + F.floor((part - F.lit(1)) / s).cast("long")
    return F.pmod(part + idx * stride, s) + F.lit(1)


def partsupp_from_rows(rows: DataFrame, suppliers: int) -> DataFrame:
    p = F.col("row")
    staged = rows.select(p, row_power(p, SUPPLIERS_PER_PART).alias("_p4"))
    p4 = F.col("_p4")
    entries = F.array(
        *[
            F.struct(
                F.lit(s).alias("s"),
                uniform(value(p4, SEEDS["ps_qty"], s + 1), 1, 9999).cast("int").alias("qty"),
                uniform(value(p4, SEEDS["ps_cost"], s + 1), 100, 100000).alias("cost"),
            )
            for s in range(SUPPLIERS_PER_PART)
        ]
    )
    exploded = staged.select(p, F.inline(entries))
    return exploded.select(
        p.alias("ps_partkey"),
        supplier_of(p, F.col("s"), suppliers).alias("ps_suppkey"),
        F.col("qty").alias("ps_availqty"),
        _money(F.col("cost")).alias("ps_supplycost"),
        _text(p * F.lit(SUPPLIERS_PER_PART) + F.col("s"), "ps_comment", 49, 198).alias("ps_comment"),
    )


def gen_partsupp(spark: SparkSession, sf: float, partitions: int | None = None) -> DataFrame:
    return partsupp_from_rows(row_range(spark, 1, rows_of("part", sf), partitions), rows_of("supplier", sf))


# -- orders and lines --------------------------------------------------------------


def base_order_key(i: Column) -> Column:
    """Sparse key of base order ``i``: 1 to 7, then the first 8 of each 32 keys from 32 on."""
    return F.floor(i / F.lit(8)).cast("long") * F.lit(32) + F.pmod(i, F.lit(8))


def refresh_order_key(i: Column) -> Column:
    """Key of new order ``i``: 9 to 16 in each 32 keys, which base orders leave free."""
    return base_order_key(i - F.lit(1)) + F.lit(9)


def _mortality(drawn: Column, customers: int) -> Column:
    """Customers whose key is a multiple of 3 never order: such a draw
    moves up by one, or down by one at the maximum."""
    return (
        F.when(F.pmod(drawn, F.lit(3)) != 0, drawn)
        .when(drawn < F.lit(customers), drawn + F.lit(1))
        .otherwise(drawn - F.lit(1))
    )


def _floor_div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("long")


def order_rows(rows: DataFrame, sf: float) -> DataFrame:
    """Order attributes from rows ``(row, o_orderkey)``: the draws come from
    ``row``, the key is given. Also keeps the row's power for the line
    streams (``_p7``) and its line count (``_lines``)."""
    customers = rows_of("customer", sf)
    clerks = max(int(1000 * sf), 1000)
    i = F.col("row")
    staged = rows.select(i, "o_orderkey", row_power(i, 1).alias("_p1"), row_power(i, LINES_PER_ORDER).alias("_p7"))
    p1 = F.col("_p1")
    odate = F.date_add(F.lit(START_DATE), uniform(value(p1, SEEDS["o_date"], 1), 0, ORDER_DATE_SPAN).cast("int"))
    return staged.select(
        i,
        "o_orderkey",
        "_p7",
        _mortality(uniform(value(p1, SEEDS["o_cust"], 1), 1, customers), customers).alias("o_custkey"),
        odate.alias("o_orderdate"),
        pick(value(p1, SEEDS["o_priority"], 1), lists.PRIORITIES).alias("o_orderpriority"),
        F.format_string("Clerk#%09d", uniform(value(p1, SEEDS["o_clerk"], 1), 1, clerks)).alias("o_clerk"),
        uniform(value(p1, SEEDS["o_lines"], 1), 1, LINES_PER_ORDER).cast("int").alias("_lines"),
        _text(i, "o_comment", 19, 78).alias("o_comment"),
    )


class _LineDraws:
    """Draws of line ``k`` of an order, where ``k`` is a literal line number
    or a line-number column."""

    def __init__(self, p7: Column, k: int | Column, sf: float):
        self.p7, self.k, self.sf = p7, k, sf

    def x(self, stream: str) -> Column:
        seed = SEEDS[stream]
        if isinstance(self.k, int):
            return value(self.p7, seed, self.k)
        return value_at(self.p7, seed, self.k, LINES_PER_ORDER)

    def part(self) -> Column:
        return uniform(self.x("l_part"), 1, rows_of("part", self.sf))

    def supp(self, part: Column) -> Column:
        return supplier_of(part, uniform(self.x("l_supp"), 0, 3), rows_of("supplier", self.sf))

    def qty(self) -> Column:
        return uniform(self.x("l_qty"), 1, 50)

    def disc(self) -> Column:
        return uniform(self.x("l_disc"), 0, 10)

    def tax(self) -> Column:
        return uniform(self.x("l_tax"), 0, 8)

    def ship(self, odate: Column) -> Column:
        return F.date_add(odate, uniform(self.x("l_ship"), 1, 121).cast("int"))

    def commit(self, odate: Column) -> Column:
        return F.date_add(odate, uniform(self.x("l_commit"), 30, 90).cast("int"))

    def receipt(self, ship: Column) -> Column:
        return F.date_add(ship, uniform(self.x("l_receipt"), 1, 30).cast("int"))


def _charged(price: Column, disc: Column, tax: Column) -> Column:
    """A line's contribution to its order total, in cents, truncated twice:
    ``((price × (100 − disc)) div 100) × (100 + tax) div 100``."""
    return _floor_div(_floor_div(price * (F.lit(100) - disc), 100) * (F.lit(100) + tax), 100)


def _orders_out(orders: DataFrame, sf: float) -> DataFrame:
    """Orders with total and status rolled up from their lines, computed in
    the order's own row from its (at most seven) lines' draws."""
    p7, odate = F.col("_p7"), F.col("o_orderdate")
    cols = []
    for k in range(1, LINES_PER_ORDER + 1):
        d = _LineDraws(p7, k, sf)
        part = d.part()
        cols += [
            (d.qty() * retail_cents(part)).alias(f"_price{k}"),
            d.disc().alias(f"_disc{k}"),
            d.tax().alias(f"_tax{k}"),
            d.ship(odate).alias(f"_ship{k}"),
        ]
    drawn = orders.select("*", *cols)
    cutoff = F.lit(CURRENT_DATE)
    total = None
    finished = None
    for k in range(1, LINES_PER_ORDER + 1):
        present = F.lit(k) <= F.col("_lines")
        amount = F.when(present, _charged(F.col(f"_price{k}"), F.col(f"_disc{k}"), F.col(f"_tax{k}"))).otherwise(F.lit(0))
        done = F.when(present & (F.col(f"_ship{k}") <= cutoff), F.lit(1)).otherwise(F.lit(0))
        total = amount if total is None else total + amount
        finished = done if finished is None else finished + done
    rolled = drawn.select("*", total.alias("_total"), finished.alias("_finished"))
    status = (
        F.when(F.col("_finished") == F.col("_lines"), F.lit("F"))
        .when(F.col("_finished") == 0, F.lit("O"))
        .otherwise(F.lit("P"))
    )
    return rolled.select(
        "o_orderkey",
        "o_custkey",
        status.alias("o_orderstatus"),
        _money(F.col("_total")).alias("o_totalprice"),
        "o_orderdate",
        "o_orderpriority",
        "o_clerk",
        F.lit(0).alias("o_shippriority"),
        "o_comment",
    )


def _lines_out(orders: DataFrame, sf: float) -> DataFrame:
    """One row per line: the order row is exploded into line numbers
    ``1..lines`` and each line draws its values by its number."""
    per_line = orders.select(
        "o_orderkey", "o_orderdate", "_p7", F.explode(F.sequence(F.lit(1), F.col("_lines"))).alias("k")
    )
    p7, odate, k = F.col("_p7"), F.col("o_orderdate"), F.col("k")
    d = _LineDraws(p7, k, sf)
    cutoff = F.lit(CURRENT_DATE)
    # The flag stream advances only on received lines: its draw number is the
    # count of received lines up to this one.
    received_so_far = None
    for m in range(1, LINES_PER_ORDER + 1):
        dm = _LineDraws(p7, m, sf)
        got = F.when((F.lit(m) <= k) & (dm.receipt(dm.ship(odate)) <= cutoff), F.lit(1)).otherwise(F.lit(0))
        received_so_far = got if received_so_far is None else received_so_far + got
    part = d.part()
    drawn = per_line.select(
        "o_orderkey",
        k,
        part.alias("_part"),
        d.supp(part).alias("_supp"),
        d.qty().alias("_qty"),
        d.disc().alias("_disc"),
        d.tax().alias("_tax"),
        d.ship(odate).alias("_ship"),
        d.commit(odate).alias("_commit"),
        pick(d.x("l_instr"), lists.SHIP_INSTRUCTIONS).alias("_instr"),
        pick(d.x("l_mode"), lists.SHIP_MODES).alias("_mode"),
        received_so_far.alias("_nrecv"),
        p7,
    )
    receipt = _LineDraws(p7, k, sf).receipt(F.col("_ship"))
    flag = F.when(
        receipt <= cutoff, pick(value_at(p7, SEEDS["l_flag"], F.col("_nrecv"), LINES_PER_ORDER), lists.RETURN_FLAGS)
    ).otherwise(F.lit("N"))
    return drawn.select(
        F.col("o_orderkey").alias("l_orderkey"),
        F.col("_part").alias("l_partkey"),
        F.col("_supp").alias("l_suppkey"),
        k.cast("int").alias("l_linenumber"),
        F.col("_qty").cast("decimal(15,2)").alias("l_quantity"),
        _money(F.col("_qty") * retail_cents(F.col("_part"))).alias("l_extendedprice"),
        _money(F.col("_disc")).alias("l_discount"),
        _money(F.col("_tax")).alias("l_tax"),
        flag.alias("l_returnflag"),
        F.when(F.col("_ship") <= cutoff, F.lit("F")).otherwise(F.lit("O")).alias("l_linestatus"),
        F.col("_ship").alias("l_shipdate"),
        F.col("_commit").alias("l_commitdate"),
        receipt.alias("l_receiptdate"),
        F.col("_instr").alias("l_shipinstruct"),
        F.col("_mode").alias("l_shipmode"),
        _text(F.col("o_orderkey") * F.lit(8) + k, "l_comment", 10, 43).alias("l_comment"),
    )


def base_order_rows(spark: SparkSession, lo: int, hi: int, partitions: int | None = None) -> DataFrame:
    return row_range(spark, lo, hi, partitions).withColumn("o_orderkey", base_order_key(F.col("row")))


def gen_orders(spark: SparkSession, sf: float, partitions: int | None = None, lo: int = 1, hi: int | None = None) -> DataFrame:
    hi = rows_of("orders", sf) if hi is None else hi
    return _orders_out(order_rows(base_order_rows(spark, lo, hi, partitions), sf), sf)


def gen_lineitem(spark: SparkSession, sf: float, partitions: int | None = None, lo: int = 1, hi: int | None = None) -> DataFrame:
    hi = rows_of("orders", sf) if hi is None else hi
    return _lines_out(order_rows(base_order_rows(spark, lo, hi, partitions), sf), sf)


# -- refresh sets ----------------------------------------------------------------------


def refresh_count(sf: float) -> int:
    return max(1, int(round(REFRESH_ORDERS * sf)))


def _refresh_rows(spark: SparkSession, sf: float, n: int, partitions: int | None) -> DataFrame:
    c = refresh_count(sf)
    offset = rows_of("orders", sf)
    idx = spark.range((n - 1) * c + 1, n * c + 1, 1, partitions).select(F.col("id").alias("i"))
    return idx.select((F.col("i") + F.lit(offset)).alias("row"), refresh_order_key(F.col("i")).alias("o_orderkey"))


def gen_inserts(spark: SparkSession, sf: float, n: int, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """New orders and their lines of refresh set ``n``: keys in the slots the
    base orders leave free, values drawn as for the rows after the base."""
    rows = order_rows(_refresh_rows(spark, sf, n, partitions), sf)
    return _orders_out(rows, sf), _lines_out(rows, sf)


def gen_deletes(spark: SparkSession, sf: float, n: int, segments: int = 1) -> DataFrame:
    """Base order keys deleted by refresh set ``n``, with their segment."""
    c = refresh_count(sf)
    per_segment = c // segments + 1
    idx = spark.range((n - 1) * c + 1, n * c + 1).select(F.col("id").alias("i"))
    pos = F.col("i") - F.lit((n - 1) * c)
    return idx.select(
        base_order_key(F.col("i")).alias("d_orderkey"),
        (F.floor((pos - F.lit(1)) / F.lit(per_segment)) + F.lit(1)).cast("int").alias("segment"),
    )


# -- any table, whole or by chunk --------------------------------------------------------


TABLE_ROWS = {
    "supplier": "supplier",
    "customer": "customer",
    "part": "part",
    "partsupp": "part",
    "orders": "orders",
    "lineitem": "orders",
}


def chunk_bounds(total: int, chunks: int, step: int) -> tuple[int, int]:
    """Row range ``lo..hi`` of chunk ``step`` (1-based) of ``chunks``."""
    return (step - 1) * total // chunks + 1, step * total // chunks


def gen_table(
    spark: SparkSession, name: str, sf: float, chunks: int = 1, step: int = 1, partitions: int | None = None
) -> DataFrame:
    """Chunk ``step`` of ``chunks`` of a generated table, generated directly
    from its row range."""
    if name == "region":
        return gen_region(spark)
    if name == "nation":
        return gen_nation(spark)
    lo, hi = chunk_bounds(rows_of(TABLE_ROWS[name], sf), chunks, step)
    rows = row_range(spark, lo, hi, partitions)
    if name == "supplier":
        return suppliers_from_rows(rows)
    if name == "customer":
        return customers_from_rows(rows)
    if name == "part":
        return parts_from_rows(rows)
    if name == "partsupp":
        return partsupp_from_rows(rows, rows_of("supplier", sf))
    if name == "orders":
        return gen_orders(spark, sf, partitions, lo, hi)
    if name == "lineitem":
        return gen_lineitem(spark, sf, partitions, lo, hi)
    raise ValueError(f"unknown table {name!r}")


TABLE_ORDER = ("region", "nation", "supplier", "customer", "part", "partsupp", "orders", "lineitem")
