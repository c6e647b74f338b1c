"""Business queries over three made-up lines whose answers are worked out by hand."""

import datetime as dt
from decimal import Decimal as M

import pytest

from quarry.plans import business
from quarry.schema import ALL_SPECS
from quarry.tables import Tables

D = dt.date
# Net prices: 90 (Alfa sells to Alfa; listed twice), 50 (Bravo to Alfa) and 100 (Alfa to Bravo).
SOLD = (10, 1, 1, 1, M(2), M(100), M("0.10"), M(0), "R", "O", D(1995, 4, 1), D(1995, 4, 1), D(1995, 4, 9), "NONE", "MAIL", None)
ROWS = {
    "dss_region": [(0, "NORTH", None), (1, "SOUTH", None)],
    "dss_nation": [(1, "ALFA", 0, None), (2, "BRAVO", 0, None), (3, "CHARLIE", 1, None)],
    "dss_supplier": [(k, f"S{k}", "road", k, "", M(1), None) for k in (1, 2)],
    "dss_customer": [(k, f"C{k}", "road", n, f"1{n}-1", M(b), "BUILDING", None) for k, n, b in ((1, 1, 10), (2, 2, 20), (3, 3, 100), (4, 1, -5))],
    "dss_part": [(1, "dark green", "", "", "T1", 1, "", M(1), None), (2, "red", "", "", "T2", 1, "", M(1), None)],
    "dss_partsupp": [(1, 1, 9, M(5), None), (1, 2, 9, M(4), None), (2, 1, 9, M(1), None)],
    "dss_orders": [(10, 1, "O", M(1), D(1995, 3, 1), "", "", 0, None), (20, 2, "O", M(1), D(1996, 5, 1), "", "", 0, None)],
    "dss_lineitem": [
        SOLD,
        SOLD,
        (10, 1, 2, 2, M(1), M(50), M(0), M(0), "N", "O", D(1995, 4, 2), D(1995, 4, 1), D(1995, 4, 9), "NONE", "MAIL", None),
        (20, 2, 1, 1, M(1), M(200), M("0.50"), M(0), "R", "O", D(1996, 6, 1), D(1996, 6, 1), D(1996, 6, 9), "NONE", "MAIL", None),
    ],
}
ANSWERS = [
    ("market_share", ("ALFA", "NORTH", "T1"), [(1995, pytest.approx(90 / 140))]),
    ("volume_shipping", ("ALFA", "BRAVO"), [("ALFA", "BRAVO", 1996, 100), ("BRAVO", "ALFA", 1995, 50)]),
    ("product_profit", ("green",), [("ALFA", 1995, 80), ("BRAVO", 1995, 46)]),
    ("sales_opportunity", (("11", "13"),), [("13", 1, 100)]),
    ("shipping_priority", ("BUILDING", "1995-03-15"), [(10, 140, D(1995, 3, 1), 0)]),
    ("returned_items", ("1995-01-01",), [(1, "C1", 90, 10, "ALFA", "road", "11-1", None)]),
    ("local_supplier_volume", ("NORTH", "1995-01-01"), [("ALFA", 90)]),
]


@pytest.mark.parametrize("name,parameters,answer", ANSWERS)
def test_worked_answers(spark, name, parameters, answer):
    tables = Tables.of(spark, **{n: spark.createDataFrame(rows, ALL_SPECS[n].struct()) for n, rows in ROWS.items()})
    found = [tuple(float(v) if name == "market_share" and isinstance(v, M) else v for v in r) for r in getattr(business, name)(tables, *parameters).collect()]
    assert found == answer
