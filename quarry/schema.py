"""Declared schemas of the decision-support tables.

Every table has a fixed schema: names, Spark types, which columns may be
null, declared maximum text lengths, the primary key and the foreign keys.
Readers of delimited text use these schemas instead of inferring types, and
the validation jobs check stored data against them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
KEY = T.LongType()
SMALL_KEY = T.IntegerType()


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    nullable: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...]
    foreign_keys: tuple[tuple[str, tuple[str, ...], str, tuple[str, ...]], ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def struct(self, all_nullable: bool = True) -> T.StructType:
        """Spark schema; file sources make every column nullable anyway."""
        return T.StructType(
            [T.StructField(c.name, c.dtype, all_nullable or c.nullable) for c in self.columns]
        )

    def money_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.dtype == MONEY]


def _c(name, dtype, max_length=None, nullable=False):
    return ColumnSpec(name, dtype, nullable, max_length)


S = T.StringType()

REGION = TableSpec(
    "dss_region",
    (_c("r_regionkey", SMALL_KEY), _c("r_name", S, 25), _c("r_comment", S, 152, True)),
    ("r_regionkey",),
)

NATION = TableSpec(
    "dss_nation",
    (
        _c("n_nationkey", SMALL_KEY),
        _c("n_name", S, 25),
        _c("n_regionkey", SMALL_KEY),
        _c("n_comment", S, 152, True),
    ),
    ("n_nationkey",),
    (("nation_region", ("n_regionkey",), "dss_region", ("r_regionkey",)),),
)

SUPPLIER = TableSpec(
    "dss_supplier",
    (
        _c("s_suppkey", KEY),
        _c("s_name", S, 25),
        _c("s_address", S, 40),
        _c("s_nationkey", SMALL_KEY),
        _c("s_phone", S, 15),
        _c("s_acctbal", MONEY),
        _c("s_comment", S, 101),
    ),
    ("s_suppkey",),
    (("supplier_nation", ("s_nationkey",), "dss_nation", ("n_nationkey",)),),
)

CUSTOMER = TableSpec(
    "dss_customer",
    (
        _c("c_custkey", KEY),
        _c("c_name", S, 25),
        _c("c_address", S, 40),
        _c("c_nationkey", SMALL_KEY),
        _c("c_phone", S, 15),
        _c("c_acctbal", MONEY),
        _c("c_mktsegment", S, 10),
        _c("c_comment", S, 117),
    ),
    ("c_custkey",),
    (("customer_nation", ("c_nationkey",), "dss_nation", ("n_nationkey",)),),
)

PART = TableSpec(
    "dss_part",
    (
        _c("p_partkey", KEY),
        _c("p_name", S, 55),
        _c("p_mfgr", S, 25),
        _c("p_brand", S, 10),
        _c("p_type", S, 25),
        _c("p_size", T.IntegerType()),
        _c("p_container", S, 10),
        _c("p_retailprice", MONEY),
        _c("p_comment", S, 23),
    ),
    ("p_partkey",),
)

PARTSUPP = TableSpec(
    "dss_partsupp",
    (
        _c("ps_partkey", KEY),
        _c("ps_suppkey", KEY),
        _c("ps_availqty", T.IntegerType()),
        _c("ps_supplycost", MONEY),
        _c("ps_comment", S, 199),
    ),
    ("ps_partkey", "ps_suppkey"),
    (
        ("partsupp_part", ("ps_partkey",), "dss_part", ("p_partkey",)),
        ("partsupp_supplier", ("ps_suppkey",), "dss_supplier", ("s_suppkey",)),
    ),
)

ORDERS = TableSpec(
    "dss_orders",
    (
        _c("o_orderkey", KEY),
        _c("o_custkey", KEY),
        _c("o_orderstatus", S, 1),
        _c("o_totalprice", MONEY),
        _c("o_orderdate", T.DateType()),
        _c("o_orderpriority", S, 15),
        _c("o_clerk", S, 15),
        _c("o_shippriority", T.IntegerType()),
        _c("o_comment", S, 79),
    ),
    ("o_orderkey",),
    (("orders_customer", ("o_custkey",), "dss_customer", ("c_custkey",)),),
)

LINEITEM = TableSpec(
    "dss_lineitem",
    (
        _c("l_orderkey", KEY),
        _c("l_partkey", KEY),
        _c("l_suppkey", KEY),
        _c("l_linenumber", T.IntegerType()),
        _c("l_quantity", MONEY),
        _c("l_extendedprice", MONEY),
        _c("l_discount", MONEY),
        _c("l_tax", MONEY),
        _c("l_returnflag", S, 1),
        _c("l_linestatus", S, 1),
        _c("l_shipdate", T.DateType()),
        _c("l_commitdate", T.DateType()),
        _c("l_receiptdate", T.DateType()),
        _c("l_shipinstruct", S, 25),
        _c("l_shipmode", S, 10),
        _c("l_comment", S, 44),
    ),
    ("l_orderkey", "l_linenumber"),
    (
        ("lineitem_orders", ("l_orderkey",), "dss_orders", ("o_orderkey",)),
        (
            "lineitem_partsupp",
            ("l_partkey", "l_suppkey"),
            "dss_partsupp",
            ("ps_partkey", "ps_suppkey"),
        ),
    ),
)

BENCHMARK_TABLES: tuple[TableSpec, ...] = (
    REGION,
    NATION,
    SUPPLIER,
    CUSTOMER,
    PART,
    PARTSUPP,
    ORDERS,
    LINEITEM,
)
"""The eight benchmark tables, parents before children."""

SPECS: dict[str, TableSpec] = {s.name: s for s in BENCHMARK_TABLES}

NEW_ORDERS = TableSpec(
    "dss_new_orders",
    ORDERS.columns + (_c("refresh_set", T.IntegerType()),),
    ("o_orderkey",),
)
NEW_LINEITEM = TableSpec(
    "dss_new_lineitem",
    LINEITEM.columns + (_c("refresh_set", T.IntegerType()),),
    ("l_orderkey", "l_linenumber"),
)
DELETE_KEYS = TableSpec(
    "dss_delete_keys",
    (_c("d_orderkey", KEY), _c("refresh_set", T.IntegerType())),
    (),
)

PROFILE_PAYLOAD = (
    _c("nickname", T.BinaryType(), nullable=True),
    _c("custom_name", S, nullable=True),
    _c("openid", S, nullable=True),
    _c("subscribe_time", S, nullable=True),
    _c("sex", S, nullable=True),
    _c("language", S, nullable=True),
    _c("country", S, nullable=True),
    _c("city", S, nullable=True),
    _c("phone", S, nullable=True),
    _c("email", S, nullable=True),
    _c("address", S, nullable=True),
    _c("is_member", S, nullable=True),
    _c("member_status", S, nullable=True),
    _c("last_update_date", T.TimestampNTZType(), nullable=True),
    _c("description", S, nullable=True),
    _c("company", S, nullable=True),
)
PROFILE_CHANGES = TableSpec(
    "profile_changes",
    (
        _c("seq", KEY),
        _c("op", S),
        _c("change_ts", T.TimestampNTZType()),
        _c("id", KEY),
    )
    + PROFILE_PAYLOAD,
    ("seq",),
)

ALL_SPECS: dict[str, TableSpec] = {
    s.name: s for s in BENCHMARK_TABLES + (NEW_ORDERS, NEW_LINEITEM, DELETE_KEYS, PROFILE_CHANGES)
}

COPY_KEYS: dict[str, tuple[str, ...]] = {
    "dss_orders": ("o_orderkey",),
    "dss_lineitem": ("l_orderkey", "l_linenumber"),
    "dss_new_orders": ("o_orderkey",),
    "dss_new_lineitem": ("l_orderkey", "l_linenumber"),
    "profile_changes": ("seq",),
}
"""Tables that may hold exact repeated rows, with the columns that identify a
row: two stored rows equal in these columns are copies of one row."""
