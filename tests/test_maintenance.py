import pytest
from pyspark.sql import functions as F

from quarry.maintain.published import published
from quarry.maintain.reference_sql import reference_sql
from quarry.maintain.refresh import OrderTables, apply_all, refresh_sets
from quarry.session import new_work_dir
from quarry.sources import fs
from quarry.tables import Tables
from tests.oracle import assert_same, duck


def started(spark, t):
    tables = OrderTables(spark, new_work_dir(spark, "orders"))
    tables.start(t)
    return tables


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_inserts_and_deletes_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    t = Tables.load(spark, folder)
    added = started(spark, t)
    added.apply(t, 1, deletes=False)
    assert_same(added.read("orders").collect(), duck(folder).execute(reference_sql("orders_after_inserts")).fetchall(), ordered=False)
    removed = started(spark, t)
    removed.apply(t, 1, inserts=False)
    assert_same(removed.read("orders").collect(), duck(folder).execute(reference_sql("orders_after_deletes")).fetchall(), ordered=False)
    keys = {r[0] for r in t["dss_delete_keys"].filter("refresh_set = 1").collect()}
    assert removed.read("lineitem").filter(F.col("l_orderkey").isin(list(keys))).count() == 0


def replay(folder, sets=None):
    """Sizes after every set, and orders and lines after the last, row by row."""
    con = duck(folder)
    orders = {r[0]: r for r in con.execute("SELECT DISTINCT * FROM dss_orders").fetchall()}
    lines = {(r[0], r[3]): r for r in con.execute("SELECT DISTINCT * FROM dss_lineitem").fetchall()}
    if sets is None:
        names = ("dss_new_orders", "dss_new_lineitem", "dss_delete_keys")
        sets = sorted({r[0] for n in names for r in con.execute(f"SELECT refresh_set FROM {n}").fetchall()})
    out = []
    for n in sets:
        oi = li = 0
        for r in con.execute(f"SELECT DISTINCT * EXCLUDE (refresh_set) FROM dss_new_orders WHERE refresh_set = {n}").fetchall():
            if r[0] not in orders:
                orders[r[0]] = r
                oi += 1
        for r in con.execute(f"SELECT DISTINCT * EXCLUDE (refresh_set) FROM dss_new_lineitem WHERE refresh_set = {n}").fetchall():
            if (r[0], r[3]) not in lines:
                lines[(r[0], r[3])] = r
                li += 1
        keys = {r[0] for r in con.execute(f"SELECT d_orderkey FROM dss_delete_keys WHERE refresh_set = {n}").fetchall()}
        od, ld = sum(k in keys for k in orders), sum(k[0] in keys for k in lines)
        orders = {k: v for k, v in orders.items() if k not in keys}
        lines = {k: v for k, v in lines.items() if k[0] not in keys}
        out.append((n, oi, li, od, ld, len(orders), len(lines)))
    return out, list(orders.values()), list(lines.values())


@pytest.mark.parametrize("compact_every", [0, 1, 2])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_all_sets_match_replay_and_resume(spark, request, folder_name, compact_every):
    folder = request.getfixturevalue(folder_name)
    t = Tables.load(spark, folder)
    sizes, orders, lines = replay(folder)
    tables = started(spark, t)
    tables.apply(t, 1)  # a run that stopped after the first set
    apply_all(t, tables, compact_every)
    assert_same(tables.read("orders").collect(), orders, ordered=False)
    assert_same(tables.read("lineitem").collect(), lines, ordered=False)
    assert [tuple(r) for r in tables.sizes().collect()] == sizes
    done = len(tables.history())
    apply_all(t, tables, compact_every)
    assert len(tables.history()) == done


def test_sets_in_another_order_and_reads_between_them(spark, odd):
    t = Tables.load(spark, odd)
    order = refresh_sets(t)[::-1]
    tables = started(spark, t)
    for n in order:
        tables.apply(t, n)
    tables.compact()
    for seen in range(len(order) + 1):
        _, orders, lines = replay(odd, order[:seen])
        assert_same(tables.read("orders", seen).collect(), orders, ordered=False)
        assert_same(tables.read("lineitem", seen).collect(), lines, ordered=False)


def test_a_set_leaves_stored_files_untouched_and_counts_as_a_whole(spark, sf001, monkeypatch):
    t = Tables.load(spark, sf001)
    tables = started(spark, t)
    base = tables.history()[0].folder
    files, before = fs.list_files(spark, f"{base}/orders"), tables.read("orders").count()
    with monkeypatch.context() as m:  # a run that stops before the set is announced
        m.setattr("quarry.maintain.published.announce", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            tables.apply(t, 1)
    assert tables.read("orders").count() == before and len(published(spark, tables.root)) == 1
    tables.apply(t, 1)
    assert fs.list_files(spark, f"{base}/orders") == files
