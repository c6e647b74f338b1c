import pytest

from quarry.plans import business
from quarry.plans.reference_sql import reference_sql
from quarry.tables import Tables
from tests.oracle import assert_same, duck

CASES = [
    ("pricing_summary", True),
    ("min_cost_supplier", True),
    ("order_priority", True),
    ("forecast_revenue", True),
    ("important_stock", True),
    ("shipping_modes", True),
    ("promotion_effect", True),
    ("part_supplier_counts", True),
    ("small_quantity_revenue", True),
    ("large_volume_customer", True),
    ("discounted_revenue", True),
    ("part_promotion", True),
]

NON_EMPTY_AT_SF001 = {
    "pricing_summary", "order_priority", "forecast_revenue", "important_stock",
    "shipping_modes", "promotion_effect", "part_supplier_counts",
}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,ordered", CASES)
def test_matches_reference_sql(spark, request, folder_name, name, ordered):
    folder = request.getfixturevalue(folder_name)
    got = getattr(business, name)(Tables.load(spark, folder)).collect()
    want = duck(folder).execute(reference_sql(name)).fetchall()
    assert_same(got, want, ordered=ordered)
    if folder_name == "sf001" and name in NON_EMPTY_AT_SF001:
        assert got and any(v is not None for v in got[0])
