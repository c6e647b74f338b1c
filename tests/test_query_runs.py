"""Parameter batches of all queries, and query streams beside refresh sets."""

import datetime as dt
import functools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.maintain.refresh import OrderTables, apply_all
from quarry.plans.all_batches import ORDER, sweep_all_queries
from quarry.plans.business import QUERIES
from quarry.plans.parameters import arguments, parameter_batches
from quarry.plans.streams import stream_seconds, throughput_streams
from quarry.session import new_work_dir
from quarry.tables import Tables


def test_arguments():
    assert arguments(8, [("nation", "A"), ("region", "B"), ("type", "C")]) == {"nation": "A", "region": "B", "part_type": "C"}
    assert arguments(12, [("mode2", "x"), ("mode1", "y")]) == {"mode1": "y", "mode2": "x"}
    assert arguments(19, [("quantity2", "10"), ("quantity1", "1"), ("brand1", "b")]) == {"quantities": (1, 10), "brands": ("b",)}
    assert arguments(22, [(f"code{i}", f"0{i}") for i in (7, 1)]) == {"codes": ("01", "07")}
    with pytest.raises(ValueError, match="no parameter"):
        arguments(1, [("gamma", "2")])


def cells(answer, order):
    """(row_no, column, text, number) of an answer, numbered in plain Python."""
    rows = [r.asDict() for r in answer.collect()]

    def lowest_first(value):
        return (value is not None, value.encode() if isinstance(value, str) else value if value is not None else 0)

    rows.sort(key=lambda r: [lowest_first(r[c]) for c in answer.columns])
    for name in reversed(order.split()):
        rows.sort(key=lambda r: lowest_first(r[name.lstrip("-")]), reverse=name.startswith("-"))
    out = set()
    for i, row in enumerate(rows, 1):
        for name, value in row.items():
            number = isinstance(value, (int, float, Decimal))
            text = value.isoformat() if isinstance(value, dt.date) else value
            out.add((i, name, None if number else text, float(value) if number else None))
    return out


def test_every_query_of_a_batch(spark, odd):
    t = Tables.load(spark, odd)
    parameters = spark.read.parquet(f"{odd}/dss_query_parameters.parquet")
    first = parameters.filter("batch_id = 1")
    again = first.selectExpr("9L batch_id", "query_id", "name", "value")
    found = {}
    for r in sweep_all_queries(t, first.union(again), new_work_dir(spark, "sweep")).collect():
        found.setdefault((r.batch_id, r.query_id), set()).add(tuple(r)[2:])
    for n, query in QUERIES.items():
        assert found.get((1, n), set()) == found.get((9, n), set()) == cells(query(t), ORDER[n]), n
    third = parameters.filter("batch_id = 3 and query_id in (3, 12, 19, 22)")
    bound = parameter_batches(third)[3]
    alone = sweep_all_queries(t, third, new_work_dir(spark, "sweep")).collect()
    for n, values in bound.items():
        assert {tuple(r)[2:] for r in alone if r.query_id == n} == cells(QUERIES[n](t, **values), ORDER[n])


def test_a_batch_reads_shared_tables_without_looking_for_copies(spark, odd, monkeypatch):
    plans, forecast = [], QUERIES[6]

    @functools.wraps(forecast)
    def observed(t, **bound):
        plans.append(t.distinct("dss_lineitem")._jdf.queryExecution().executedPlan().toString())
        return forecast(t, **bound)

    monkeypatch.setitem(QUERIES, 6, observed)
    parameters = spark.read.parquet(f"{odd}/dss_query_parameters.parquet").filter("batch_id = 1 and query_id = 6")
    assert sweep_all_queries(Tables.load(spark, odd), parameters, new_work_dir(spark, "sweep")).count() == 1
    assert len(plans) == 1 and "Aggregate" not in plans[0]


def test_a_batch_reads_tables_whose_files_are_sorted_by_date(spark, odd, monkeypatch):
    dates, forecast = {}, QUERIES[6]

    @functools.wraps(forecast)
    def observed(t, **bound):
        for r in t.lineitem.selectExpr("input_file_name() file", "l_shipdate").union(t.orders.selectExpr("input_file_name()", "o_orderdate")).collect():
            dates.setdefault(r.file, []).append((r.l_shipdate is not None, r.l_shipdate))
        return forecast(t, **bound)

    monkeypatch.setitem(QUERIES, 6, observed)
    parameters = spark.read.parquet(f"{odd}/dss_query_parameters.parquet").filter("batch_id = 1 and query_id = 6")
    t = Tables.load(spark, odd)
    undated = t.lineitem.limit(3).withColumns({"l_orderkey": F.lit(-1).cast("long"), "l_shipdate": F.lit(None).cast("date")})
    found = sweep_all_queries(t.with_tables(dss_lineitem=t.lineitem.union(undated)), parameters, new_work_dir(spark, "sweep"))
    assert {tuple(r)[2:] for r in found.collect()} == cells(forecast(t, **parameter_batches(parameters)[1][6]), ORDER[6])
    assert any(len(own) > 1 for own in dates.values()) and all(own == sorted(own) for own in dates.values())


def test_streams_see_whole_states(spark, odd):
    t = Tables.load(spark, odd)
    parameters = spark.read.parquet(f"{odd}/dss_query_parameters.parquet")
    steps = throughput_streams(t, parameters, new_work_dir(spark, "streams"), {1: (3, 16, 4, 18), 2: (18, 1, 13, 10)})
    rows = steps.collect()
    after = apply_all(t, OrderTables(spark, new_work_dir(spark, "orders")))
    assert [(r.position, r.sets_seen, r.answer_rows) for r in rows if r.stream_id == 0] == [(n, n, None) for n in after.applied()]
    for s in (1, 2):
        own = [r for r in rows if r.stream_id == s]
        seen = [r.sets_seen for r in own]
        assert len(own) == 4 and seen == sorted(seen) and {r.batch_id for r in own} == {s + 1}
        for r in own:
            state = t.with_tables(dss_orders=after.read("orders", r.sets_seen), dss_lineitem=after.read("lineitem", r.sets_seen))
            assert r.answer_rows == QUERIES[r.query_id](state, **parameter_batches(parameters)[s + 1][r.query_id]).count()
    assert {r.stream_id: r.steps for r in stream_seconds(steps).collect()} == {0: len(after.applied()), 1: 4, 2: 4}
