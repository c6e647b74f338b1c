import json

import pytest
from pyspark.errors import AnalysisException

from quarry.plans import business
from quarry.plans.batch import deliver_batch, query_batch
from quarry.plans.reference_sql import reference_sql
from quarry.plans.sweep import forecast_revenue_sweep
from quarry.session import new_work_dir
from quarry.tables import Tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_sweep_matches_reference_and_single_runs(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    t = Tables.load(spark, folder)
    got = forecast_revenue_sweep(t).collect()
    assert_same(got, duck(folder).execute(reference_sql("forecast_revenue_sweep")).fetchall())
    assert got[0]["revenue"] == got[3]["revenue"]
    single = business.forecast_revenue(t, "1995-01-01", "0.02", 25).collect()[0]["revenue"]
    assert got[1]["revenue"] == single
    shuffled = forecast_revenue_sweep(t, max_replicated=3)
    assert shuffled.collect() == got
    assert "SortMergeJoin [l_shipdate" in shuffled._jdf.queryExecution().executedPlan().toString()


def test_sweep_empty_batch_gives_null(spark, sf001):
    got = forecast_revenue_sweep(Tables.load(spark, sf001), [(7, "2010-01-01", "0.05", 10)]).collect()
    assert [tuple(r) for r in got] == [(7, None)]


def test_delivered_answers_are_never_overwritten(spark, sf001):
    t, folder = Tables.load(spark, sf001), new_work_dir(spark, "delivered")
    path = deliver_batch(t, folder)[1]
    got = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert [x["l_returnflag"] for x in got] == [r.l_returnflag for r in business.pricing_summary(t).collect()]
    with pytest.raises(AnalysisException):
        deliver_batch(t, folder)


def test_query_batch_has_every_query(spark, sf001):
    df = query_batch(Tables.load(spark, sf001))
    ids = {r["query_id"] for r in df.select("query_id").distinct().collect()}
    nonempty = {1, 3, 4, 5, 6, 10, 11, 12, 13, 14, 15, 16}
    assert nonempty <= ids
