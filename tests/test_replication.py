import pytest
from pyspark.sql import functions as F

from quarry.maintain.published import published
from quarry.schema import PROFILE_CHANGES
from quarry.session import new_work_dir
from quarry.streaming import jobs
from quarry.streaming.cdc import apply_changes, replica, replicate
from quarry.streaming.conflicts import classify_changes, log_exceptions, previous_in_key
from quarry.streaming.conversion import convert_changes, cut_text, limit_lobs, lob_cut_log, quarantine
from quarry.streaming.reference_sql import reference_sql
from quarry.streaming.schema_events import apply_with_schema_events, publish_with_schema_events
from quarry.tables import Tables
from tests.oracle import assert_same, duck

PAYLOAD = [c.name for c in PROFILE_CHANGES.columns[4:]]


def feed(spark, folder):
    return Tables.load(spark, folder, ["profile_changes"])["profile_changes"]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_batch_apply_matches_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = apply_changes(None, feed(spark, folder)).collect()
    assert_same(got, duck(folder).execute(reference_sql("replica_rows")).fetchall(), ordered=False)


def test_batch_apply_edge_cases(spark):
    # Made-up changes for the test: delete then insert, a stale update after a
    # delete, a repeated delivery and an update of a missing key.
    rows = [
        (1, "I", 10, "a"), (2, "D", 10, None), (3, "I", 10, "b"),
        (4, "I", 11, "x"), (6, "D", 11, None), (5, "U", 11, "stale"),
        (7, "U", 12, "upsert"), (7, "U", 12, "upsert"),
    ]
    ch = spark.createDataFrame(rows, "seq bigint, op string, id bigint, v string")
    got = sorted(tuple(r) for r in apply_changes(None, ch.withColumn("change_ts", F.lit(None))).collect())
    assert got == [(10, "b"), (12, "upsert")]
    base = spark.createDataFrame([(13, "kept"), (10, "old")], "id bigint, v string")
    got = sorted(tuple(r) for r in apply_changes(base, ch.withColumn("change_ts", F.lit(None))).collect())
    assert got == [(10, "b"), (12, "upsert"), (13, "kept")]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_stream_with_restarts_equals_batch(spark, request, folder_name):
    changes = feed(spark, request.getfixturevalue(folder_name))
    source, target, progress = (new_work_dir(spark, n) for n in ("feed", "replica", "progress"))
    schema = PROFILE_CHANGES.struct()
    for part, files in ((0, 1), (1, 2), (2, None)):  # stopped and started again with other batch sizes
        changes.filter(F.pmod(F.xxhash64("seq"), F.lit(3)) == part).repartition(2).write.mode("append").parquet(source)
        replicate(spark, source, schema, target, progress, max_files_per_trigger=files, compact_every=2).awaitTermination()
    got = replica(spark, target, schema).select("id", *PAYLOAD)
    assert_same(got.collect(), apply_changes(None, changes).collect(), ordered=False)
    done = len(published(spark, target))
    replicate(spark, source, schema, target, progress).awaitTermination()
    assert len(published(spark, target)) == done


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("block", [4, 1 << 16])
def test_conflicts_match_sql(spark, request, folder_name, block):
    folder = request.getfixturevalue(folder_name)
    got = classify_changes(feed(spark, folder), block_size=block).collect()
    assert_same(got, duck(folder).execute(reference_sql("change_outcomes")).fetchall(), ordered=False)


def test_previous_in_key_crosses_blocks(spark):
    rows = [(k, s, f"v{s}") for k in (1, 2) for s in range(k, 40, 3)]
    df = spark.createDataFrame(rows, "k int, s int, v string")
    got = {(r.k, r.s): r.p for r in previous_in_key(df, "k", "s", "v", "p", block_size=5).collect()}
    for k in (1, 2):
        seqs = list(range(k, 40, 3))
        assert got[(k, seqs[0])] is None
        assert all(got[(k, b)] == f"v{a}" for a, b in zip(seqs, seqs[1:]))


def test_exceptions_log(spark, sf001):
    classified = classify_changes(feed(spark, sf001))
    logged = log_exceptions(classified, new_work_dir(spark, "exc"))
    assert {r.outcome for r in logged.select("outcome").distinct().collect()} <= {"duplicate_insert", "missing_update"}
    assert logged.count() == classified.filter(F.col("outcome").isin("duplicate_insert", "missing_update")).count()


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_conversion_matches_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = convert_changes(feed(spark, folder)).collect()
    assert_same(got, duck(folder).execute(reference_sql("converted_changes")).fetchall(), ordered=False)


def test_conversion_edge_cases(spark):
    # Made-up values for the test, including malformed numbers.
    rows = [(1, "123", "1", "0"), (2, "", "M", "1"), (3, "N/A", " 1", None), (4, "16094x", "70000", "-1"), (5, None, "-2", "+1")]
    df = spark.createDataFrame(rows, "seq bigint, subscribe_time string, sex string, is_member string")
    got = {r.seq: (r.subscribe_time, r.sex, r.is_member, r.error) for r in convert_changes(df).collect()}
    assert got[1] == (123, 1, 0, None)
    assert got[2] == (None, None, 1, "subscribe_time,sex")
    assert got[3] == (None, None, None, "subscribe_time,sex")
    assert got[4] == (None, None, -1, "subscribe_time,sex")
    assert got[5] == (None, -2, None, "is_member")
    q = quarantine(df, new_work_dir(spark, "q"), max_errors=10)
    assert q.errors == 4 and not q.suspended and [tuple(r) for r in q.good.collect()] == [(1, 123, 1, 0)]
    assert {r.seq: tuple(r.received) for r in q.rejected.collect()}[4] == ("16094x", "70000", "-1")
    assert not quarantine(df, new_work_dir(spark, "q"), max_errors=None).suspended
    folder = new_work_dir(spark, "q")
    over = quarantine(df.union(df), folder, max_errors=3)
    assert over.suspended and over.good.count() == 0 and over.rejected.count() == 4
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/suspended").collect()] == [(4, 3)]
    none = quarantine(df.limit(0), new_work_dir(spark, "q"), max_errors=0)
    assert none.errors == none.changes.count() == 0 and not none.suspended


def test_jobs_write_their_logs(spark, odd, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "new_work_dir", lambda _, label: f"{tmp_path}/{label}")
    changes = feed(spark, odd)
    assert_same(jobs.data_errors_job(spark, odd, max_errors=0).collect(), convert_changes(changes).collect(), ordered=False)
    failing = convert_changes(changes).filter("error is not null").count()
    assert failing and spark.read.parquet(f"{tmp_path}/converted/suspended").first().errors == failing
    outcomes = jobs.conflicts_job(spark, odd)
    logged = spark.read.parquet(f"{tmp_path}/change-outcomes/exceptions")
    assert_same(logged.collect(), outcomes.filter("outcome in ('duplicate_insert', 'missing_update')").collect(), ordered=False)
    cut = {r.seq for r in jobs.lob_limit_job(spark, odd).filter("cut").collect()}
    assert cut == {r.seq for r in spark.read.parquet(f"{tmp_path}/limited/cuts").collect()}


def _cut_reference(text, limit):
    if text is None:
        return None
    raw = text.encode("utf-8")
    if len(raw) <= limit:
        return text
    k = limit
    while k > 0 and (raw[k] & 0xC0) == 0x80:
        k -= 1
    return raw[:k].decode("utf-8")


@pytest.mark.parametrize("limit", [1, 2, 3, 4, 5, 7])
def test_text_cut_at_character_boundary(spark, limit):
    # Made-up text mixing one- to four-byte characters.
    texts = ["aé中😀b", "😀😀", "abc", "", None, "é" * 5]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(cut_text("d", limit)).collect()]
    assert got == [_cut_reference(t, limit) for t in texts]


def test_lob_limit_on_feed(spark, odd):
    changes = feed(spark, odd)
    got = limit_lobs(changes).collect()
    assert len(got) == changes.dropDuplicates(["seq"]).count()
    src = {r.seq: r for r in changes.collect()}
    for r in got:
        d = src[r.seq].description
        assert r.description == _cut_reference(d, 32768)
        assert r.cut == ((d is not None and len(d.encode()) > 32768) or (src[r.seq].nickname is not None and len(src[r.seq].nickname) > 32768))
    log = lob_cut_log(changes).collect()
    assert len({r.seq for r in log}) == sum(1 for r in got if r.cut)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_schema_events_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    events = spark.read.parquet(f"{folder}/profile_schema_events.parquet")
    got = apply_with_schema_events(feed(spark, folder), events).collect()
    assert_same(got, duck(folder).execute(reference_sql("replica_after_events")).fetchall(), ordered=False)


def test_schema_events_by_hand(spark, tmp_path):
    # Made-up changes and events for the test.
    rows = [(1, "I", 1, "a", "x"), (2, "I", 2, "b", "x"), (4, "U", 1, "c", "y"), (5, "I", 3, "d", "y"), (7, "U", 3, "e", "z"), (8, "D", 1, None, None)]
    changes = spark.createDataFrame(rows, "seq long, op string, id long, p string, q string")

    def after(*events):
        frame = spark.createDataFrame(list(events), "seq long, event string, column_name string")
        return {tuple(r) for r in apply_with_schema_events(changes, frame).collect()}

    assert after() == {(2, "b", "x"), (3, "e", "z")}
    assert after((2, "truncate", None)) == {(3, "e", "z")}
    assert after((8, "drop_table", None)) == set()
    assert after((2, "add_column", "p"), (3, "drop_column", "q")) == {(2, None, None), (3, "e", None)}
    assert after((3, "drop_column", "q"), (6, "add_column", "q"), (9, "drop_column", None), (9, "drop_column", "none")) == {(2, "b", None), (3, "e", "z")}
    dropped = spark.createDataFrame([(4, "drop_table", None)], "seq long, event string, column_name string")
    published = publish_with_schema_events(changes, dropped, str(tmp_path))
    assert {tuple(r) for r in published.collect()} == {(3, "e", "z")}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/retired-4").collect()} == {(1, "c", "y"), (2, "b", "x")}
