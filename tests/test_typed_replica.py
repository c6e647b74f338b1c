"""The typed replica against a change-by-change replay of the feed."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.schema import PROFILE_CHANGES
from quarry.session import new_work_dir
from quarry.streaming.typed_replica import TableSuspended, TypedReplica
from tests.oracle import assert_same

NUMBERS = {"subscribe_time": 63, "sex": 15, "is_member": 15}
PAYLOAD = [c.name for c in PROFILE_CHANGES.columns[4:]]


def number(text, bits):
    """The value, or an error if it has none."""
    if text is None:
        return None
    if not re.fullmatch("-?[0-9]+", text) or not -(1 << bits) <= int(text) < 1 << bits:
        raise ValueError(text)
    return int(text)


def replay(changes, events, limit):
    """Rows by id, failed changes, cut values and logged outcomes, change by change."""
    rows, failed, cuts, logged, hidden = {}, {}, set(), set(), {}
    told = sorted((e.seq, e.event, e.column_name) for e in events if e.seq is not None)

    def tell(upto):
        while told and (upto is None or told[0][0] < upto):
            _, event, column = told.pop(0)
            if event in ("truncate", "drop_table"):
                rows.clear()
            elif column in PAYLOAD:
                hidden[column] = event == "drop_column"
                for row in rows.values():
                    row[column] = None

    for seq, c in sorted({c.seq: c for c in changes}.items()):
        tell(seq)
        row = {n: c[n] for n in PAYLOAD}
        wrong = []
        for n, bits in NUMBERS.items():
            try:
                row[n] = number(c[n], bits)
            except ValueError:
                wrong.append(n)
        if wrong:
            failed[seq] = ",".join(wrong)
            continue
        for n in ("description", "nickname"):
            raw = row[n].encode() if isinstance(row[n], str) else row[n]
            if raw is not None and len(raw) > limit:
                cuts.add((seq, n, len(raw)))
                row[n] = raw[:limit].decode(errors="ignore") if n == "description" else raw[:limit]
        if c.op == "I" and c.id in rows:
            logged.add((seq, c.id, "I", "duplicate_insert"))
        if c.op == "U" and c.id not in rows:
            logged.add((seq, c.id, "U", "missing_update"))
        if c.op == "D":
            rows.pop(c.id, None)
        else:
            rows[c.id] = row
    tell(None)
    for row in rows.values():
        row.update({n: None for n, gone in hidden.items() if gone})
    return [(i, *row.values()) for i, row in rows.items()], failed, cuts, logged


@pytest.mark.parametrize("folder_name, files, limit", [("sf001", 1, 32768), ("odd", 3, 40), ("odd", None, 32768)])
def test_replica_and_logs_match_replay(spark, request, folder_name, files, limit):
    folder = request.getfixturevalue(folder_name)
    changes, events = (spark.read.parquet(f"{folder}/profile_{n}.parquet") for n in ("changes", "schema_events"))
    source, told, progress = (new_work_dir(spark, n) for n in ("feed", "events", "progress"))
    kept = TypedReplica(spark, new_work_dir(spark, "typed"), PROFILE_CHANGES.struct(), limit=limit)
    middle = changes.approxQuantile("seq", [0.5], 0.05)[0]
    for half in (F.col("seq") <= middle, F.col("seq") > middle):
        events.filter(half).coalesce(1).write.mode("append").parquet(told)
        changes.filter(half).repartitionByRange(3, "seq").sortWithinPartitions("seq").write.mode("append").parquet(source)
        kept.run(source, told, progress, max_files_per_trigger=files).awaitTermination()
    rows, failed, cuts, logged = replay(changes.collect(), events.collect(), limit)
    assert_same(kept.rows().collect(), rows, ordered=False)
    assert {r.seq: r.reason for r in kept.quarantined().collect()} == failed and failed
    assert set(map(tuple, kept.log("cuts").collect())) == cuts and cuts
    if files is None:  # events are known before the changes that follow them
        assert set(map(tuple, kept.log("exceptions").collect())) == logged and logged


def test_too_many_errors_suspend_the_table(spark):
    # Made-up changes for the test; three have a malformed number.
    feed = T.StructType.fromDDL("seq bigint, op string, change_ts timestamp, id bigint, sex string, description string, nickname binary")
    rows = [(i, "I", None, i, "x" if i in (2, 4, 5) else "1", None, None) for i in range(1, 7)]
    source, told, progress, target = (new_work_dir(spark, n) for n in ("feed", "events", "progress", "typed"))
    spark.createDataFrame([], "seq bigint, event string, column_name string").write.parquet(told)

    def follow(max_errors):
        kept = TypedReplica(spark, target, feed, {"sex": T.ShortType()}, max_errors=max_errors)
        return kept, kept.run(source, told, progress)

    spark.createDataFrame(rows[:3], feed).write.parquet(source)
    kept, query = follow(2)
    query.awaitTermination()
    spark.createDataFrame(rows[3:], feed).write.mode("append").parquet(source)
    for _ in range(2):
        with pytest.raises(Exception, match=TableSuspended.__name__):
            follow(2)[1].awaitTermination()
        assert {r.id for r in kept.rows().collect()} == {1, 3} and kept.quarantined().count() == 3
    kept.resume()
    follow(3)[1].awaitTermination()
    assert {r.id for r in kept.rows().collect()} == {1, 3, 6} and kept.quarantined().count() == 3
