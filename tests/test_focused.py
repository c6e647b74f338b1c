import pytest

from quarry.plans.focused import FOCUSED, FOCUSED_SQL, ORDERED
from quarry.tables import Tables
from tests.oracle import assert_same, duck


def test_every_focused_query_has_sql():
    assert set(FOCUSED) == set(FOCUSED_SQL)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(FOCUSED))
def test_focused_matches_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    got = FOCUSED[name](Tables.load(spark, folder)).collect()
    want = duck(folder).execute(FOCUSED_SQL[name]).fetchall()
    assert_same(got, want, ordered=name in ORDERED)
    if folder_name == "sf001":
        assert got
