"""Refresh sets: new orders with their lines, and orders to delete.

A refresh set ``n`` carries new orders and lines (``refresh_set = n``) and the order keys to
delete. An order is only added when its key is absent, a line only when its ``(l_orderkey,
l_linenumber)`` is absent, and deleting an absent key does nothing. Exact repeated rows count
once everywhere.

The order tables are kept as a base and the changes of each set beside it
(:mod:`quarry.maintain.published`). Applying a set writes only the rows that it adds and the
keys that it deletes; joins resolve them when the tables are read. :func:`compact` writes what
is read as a new base now and then, so that reads stay fast. Files once written never change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.maintain.published import Published, publish, published
from quarry.schema import LINEITEM, ORDERS
from quarry.tables import Tables, distinct_rows

BASE = "base"
SPECS = {"orders": ORDERS, "lineitem": LINEITEM}
KEYS = {"orders": ["o_orderkey"], "lineitem": ["l_orderkey", "l_linenumber"]}
SIZES = (
    "refresh_set int, orders_inserted bigint, lines_inserted bigint, orders_deleted bigint, "
    "lines_deleted bigint, orders_after bigint, lines_after bigint"
)


@dataclass
class RefreshSet:
    """What a set asks for: distinct new orders and lines, and keys to delete."""

    orders: DataFrame
    lineitem: DataFrame
    delete_keys: DataFrame


def refresh_set(t: Tables, n: int) -> RefreshSet:
    own = F.col("refresh_set") == n
    return RefreshSet(
        distinct_rows(t["dss_new_orders"].filter(own).select(*ORDERS.column_names), KEYS["orders"]),
        distinct_rows(t["dss_new_lineitem"].filter(own).select(*LINEITEM.column_names), KEYS["lineitem"]),
        t["dss_delete_keys"].filter(own).select("d_orderkey").distinct(),
    )


def refresh_sets(t: Tables) -> list[int]:
    """Refresh set numbers present in the refresh tables (a handful)."""
    names = ("dss_new_orders", "dss_new_lineitem", "dss_delete_keys")
    numbers = [t[n].select("refresh_set").distinct() for n in names]
    found = numbers[0].union(numbers[1]).union(numbers[2]).distinct().collect()
    return sorted(r["refresh_set"] for r in found if r["refresh_set"] is not None)


class OrderTables:
    """Orders and lines under ``root``: a base, and the changes of the sets applied since."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def history(self) -> list[Published]:
        return published(self.spark, self.root)

    def applied(self) -> list[int]:
        """The sets applied so far, in the order in which they were."""
        return [int(p.name.removeprefix("set")) for p in self.history() if p.name != BASE]

    def read(self, table: str, sets_seen: int | None = None) -> DataFrame:
        """``orders`` or ``lineitem`` as they are after the first ``sets_seen`` sets (default:
        all that are applied). Later sets and compactions don't change what is returned."""
        base, since = self._parts(sets_seen)
        rows = self._rows([base], table)
        if not since:
            return rows
        key = F.col(KEYS[table][0])
        gone = self.spark.read.schema("d_orderkey bigint, step int").parquet(*[f"{p.folder}/delete_keys" for p in since])
        gone = gone.groupBy("d_orderkey").agg(F.max("step").alias("last_step"))
        added = self.spark.read.schema(SPECS[table].struct().add("step", "integer")).parquet(*[f"{p.folder}/{table}" for p in since])
        added = added.join(gone, (key == F.col("d_orderkey")) & (F.col("step") <= F.col("last_step")), "left_anti")
        return rows.join(gone, key == F.col("d_orderkey"), "left_anti").unionByName(added.drop("step"))

    def _parts(self, sets_seen: int | None) -> tuple[Published, list[Published]]:
        """The newest base written before set ``sets_seen + 1``, and the sets after that base."""
        base, since, seen = None, [], 0
        for p in self.history():
            if p.name == BASE:
                base, since = p, []
            elif seen == sets_seen:
                break
            else:
                since.append(p)
                seen += 1
        if base is None:
            raise ValueError(f"no order tables under {self.root}")
        return base, since

    def _rows(self, parts: list[Published], table: str) -> DataFrame:
        return self.spark.read.schema(SPECS[table].struct()).parquet(*[f"{p.folder}/{table}" for p in parts])

    def start(self, t: Tables) -> None:
        """Publish the distinct rows of the loaded order and line tables as the first base."""
        if not self.history():
            tables = {name: t.distinct(f"dss_{name}").select(*spec.column_names) for name, spec in SPECS.items()}
            publish(self.spark, self.root, BASE, tables)

    def compact(self) -> None:
        """Publish the tables as they are read now as a new base."""
        publish(self.spark, self.root, BASE, {name: self.read(name) for name in SPECS})

    def apply(self, t: Tables, n: int, inserts: bool = True, deletes: bool = True) -> None:
        """Store what refresh set ``n`` changes; a set already applied is skipped."""
        if n in self.applied():
            return
        asked, step = refresh_set(t, n), len(self.history())
        keys = asked.delete_keys if deletes else asked.delete_keys.limit(0)
        changes = {"delete_keys": keys.select("d_orderkey", F.lit(step).alias("step"))}
        for table, key in KEYS.items():
            new = getattr(asked, table) if inserts else getattr(asked, table).limit(0)
            # Reducing the large table to the keys asked for keeps the join's other side small.
            present = self.read(table).select(*key).join(new.select(*key), key, "left_semi")
            changes[table] = new.join(present, key, "left_anti").withColumn("step", F.lit(step))
        publish(self.spark, self.root, f"set{n}", changes)

    def changed_keys(self, n: int) -> DataFrame:
        """``key``: the orders that the ``n``-th applied set adds, deletes or adds lines to."""
        p = [p for p in self.history() if p.name != BASE][n - 1]
        columns = {"orders": "o_orderkey", "lineitem": "l_orderkey", "delete_keys": "d_orderkey"}
        found = [self.spark.read.schema(f"{c} bigint").parquet(f"{p.folder}/{name}").toDF("key") for name, c in columns.items()]
        return found[0].union(found[1]).union(found[2]).distinct()

    def sizes(self) -> DataFrame:
        """One row per applied set: rows inserted and deleted, and the tables' sizes after it."""
        rows = []
        sets = [p for p in self.history() if p.name != BASE]
        before = {table: self.read(table, 0).count() for table in SPECS}
        for seen, p in enumerate(sets, 1):
            after = {table: self.read(table, seen).count() for table in SPECS}
            inserted = {table: self._rows([p], table).count() for table in SPECS}
            deleted = [before[x] + inserted[x] - after[x] for x in SPECS]
            rows.append((self.applied()[seen - 1], *inserted.values(), *deleted, *after.values()))
            before = after
        return self.spark.createDataFrame(rows, SIZES)


def apply_all(t: Tables, tables: OrderTables, compact_every: int = 0) -> OrderTables:
    """Apply every refresh set in order. Sets already applied are skipped, so a stopped run goes
    on where it was. With ``compact_every`` the tables are compacted after so many sets."""
    tables.start(t)
    for n in refresh_sets(t):
        if n not in tables.applied():
            tables.apply(t, n)
            if compact_every and len(tables.applied()) % compact_every == 0:
                tables.compact()
    return tables
