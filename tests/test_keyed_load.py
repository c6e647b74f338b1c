"""Loading with keys: what a missing parent takes along, and a second load."""

from collections import Counter

import pytest

from quarry.schema import BENCHMARK_TABLES
from quarry.session import new_work_dir
from quarry.sources import keyed_load
from quarry.sources.keyed_load import load_with_keys
from quarry.tables import Tables
from tests.oracle import duck


def expected(rows_by_table):
    """Counts per table from plain Python rows."""
    kept, out = {}, {}
    for spec in BENCHMARK_TABLES:
        rows = rows_by_table[spec.name]
        distinct = set(rows)
        at = {n: i for i, n in enumerate(spec.column_names)}
        keys = Counter(tuple(r[at[k]] for k in spec.primary_key) for r in distinct)

        def fits(r):
            own = tuple(r[at[k]] for k in spec.primary_key)
            if None in own or keys[own] > 1:
                return False
            for _, columns, parent, _ in spec.foreign_keys:
                value = tuple(r[at[c]] for c in columns)
                if None not in value and (columns, value) not in kept[parent, columns]:
                    return False
            return True

        good = [r for r in distinct if fits(r)]
        for child in BENCHMARK_TABLES:
            for _, columns, parent, parent_keys in child.foreign_keys:
                if parent == spec.name:
                    kept[parent, columns] = {(columns, tuple(r[at[k]] for k in parent_keys)) for r in good}
        out[spec.name] = (len(rows), len(rows) - len(distinct), len(distinct) - len(good), len(good))
    return out


def stored(folder):
    con = duck(folder)
    return {s.name: con.execute(f"SELECT {', '.join(s.column_names)} FROM {s.name}").fetchall() for s in BENCHMARK_TABLES}


@pytest.mark.parametrize("missing", [None, "dss_region", "dss_nation", "dss_supplier", "dss_part", "dss_partsupp", "dss_customer", "dss_orders"])
def test_a_missing_parent_takes_its_children_along(spark, odd, missing):
    rows, t = stored(odd), Tables.load(spark, odd)
    if missing:
        spec = next(s for s in BENCHMARK_TABLES if s.name == missing)
        child, columns = next((s, c) for s in BENCHMARK_TABLES for _, c, parent, _ in s.foreign_keys if parent == missing)
        referred = next(r[child.column_names.index(columns[0])] for r in rows[child.name] if r[child.column_names.index(columns[0])] is not None)
        key = spec.primary_key[0]
        rows[missing] = [r for r in rows[missing] if r[spec.column_names.index(key)] != referred]
        t = t.with_tables(**{missing: t[missing].filter(f"{key} <> {referred}")})
    published, quarantined, counts = load_with_keys(t, new_work_dir(spark, "keyed"))
    found = {r.table_name: tuple(r)[1:] for r in counts.collect()}
    assert found == expected(rows)
    if missing:
        assert found[child.name][2] > 0
    else:
        assert {r.failed_keys for r in quarantined["dss_lineitem"].select("failed_keys").distinct().collect()}
        again = load_with_keys(published, new_work_dir(spark, "keyed"))[2].collect()
        assert all((r.copies, r.quarantined) == (0, 0) and r.published == found[r.table_name][3] for r in again)


def test_rows_that_share_a_primary_key_are_quarantined(spark, odd):
    t = Tables.load(spark, odd)
    other = t.region.filter("r_regionkey = 1").selectExpr("r_regionkey", "'other' r_name", "r_comment")
    _, bad, counts = load_with_keys(t.with_tables(dss_region=t.region.union(other)), new_work_dir(spark, "keyed"))
    assert {(r.r_regionkey, r.failed_keys) for r in bad["dss_region"].collect()} == {(1, "primary key")}
    assert {r.table_name: r.quarantined for r in counts.collect()}["dss_nation"] > 0


def test_rows_are_moved_once_to_drop_copies_and_check_their_key(spark):
    spec = BENCHMARK_TABLES[0]
    # Made-up regions: one stored three times, two that share a key, and two without one.
    regions = [(1, "a", None)] * 3 + [(2, "b", None), (2, "b", "other"), (None, "c", None), (None, "d", None), (None, "d", None)]
    rows = spark.createDataFrame(regions, "r_regionkey long, r_name string, r_comment string")
    marked, key_fails = keyed_load._distinct_by_key(rows, spec)
    found = marked.select("r_regionkey", "r_name", "r_comment", key_fails.alias("fails"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert Counter(map(tuple, found.collect())) == Counter((*r, r[0] != 1) for r in set(regions))
    good, bad = keyed_load.load_table(rows, spec, Tables.of(spark), new_work_dir(spark, "keyed"))
    assert (good.count(), bad.count()) == (1, 4)
    assert spark.conf.get(keyed_load.WRITERS) == "0"
