"""The summary kept current equals the one computed anew after every set."""

import pyarrow as pa
import pytest

from quarry.maintain.refresh import OrderTables
from quarry.maintain.trade_summary import refresh_trade_summary
from quarry.session import new_work_dir
from quarry.tables import Tables
from tests.oracle import assert_same, duck
from tests.test_maintenance import replay

ANEW = """
SELECT s.n_name, c.n_name, year(l_shipdate), count(*), sum(l_quantity), sum(l_extendedprice * (1 - l_discount))
FROM state_lines JOIN state_orders ON l_orderkey = o_orderkey
JOIN dss_supplier ON l_suppkey = s_suppkey JOIN dss_nation s ON s_nationkey = s.n_nationkey
JOIN dss_customer ON o_custkey = c_custkey JOIN dss_nation c ON c_nationkey = c.n_nationkey
GROUP BY ALL
"""


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_summary_after_every_set(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    t, out = Tables.load(spark, folder), new_work_dir(spark, "summary")
    found = refresh_trade_summary(t, OrderTables(spark, f"{out}/orders"), f"{out}/states").collect()
    sets = [r[0] for r in replay(folder)[0]]
    for seen in range(len(sets) + 1):
        con = duck(folder)
        _, orders, lines = replay(folder, sets[:seen])
        for name, rows in (("orders", orders), ("lineitem", lines)):
            con.register(f"keys_{name}", pa.table({"k": [r[0] for r in rows], "n": [r[3] if name == "lineitem" else 0 for r in rows]}))
        con.execute("CREATE VIEW all_orders AS SELECT DISTINCT * FROM (SELECT * FROM dss_orders UNION ALL SELECT * EXCLUDE (refresh_set) FROM dss_new_orders)")
        con.execute("CREATE VIEW all_lines AS SELECT DISTINCT * FROM (SELECT * FROM dss_lineitem UNION ALL SELECT * EXCLUDE (refresh_set) FROM dss_new_lineitem)")
        con.execute("CREATE VIEW state_orders AS SELECT * FROM all_orders WHERE o_orderkey IN (SELECT k FROM keys_orders)")
        con.execute("CREATE VIEW state_lines AS SELECT * FROM all_lines WHERE (l_orderkey, l_linenumber) IN (SELECT k, n FROM keys_lineitem)")
        assert_same([tuple(r)[1:] for r in found if r.sets_seen == seen], con.execute(ANEW).fetchall(), ordered=False)
