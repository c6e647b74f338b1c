"""Query streams that run at once while refresh sets are applied.

Each stream answers the business queries one after the other, in an order and with a parameter
batch of its own. Meanwhile the refresh sets are applied to the order tables
(:mod:`quarry.maintain.refresh`). A query reads the tables as they were after the last set
applied when it started, never a part of a set.

Streams share the cluster fairly if the session sets ``spark.scheduler.mode`` to ``FAIR``: each
submits its jobs to a scheduler pool named after it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.maintain.refresh import KEYS, OrderTables, refresh_sets
from quarry.plans.business import QUERIES
from quarry.plans.parameters import parameter_batches
from quarry.session import new_work_dir
from quarry.tables import REFRESH_NAMES, TABLE_NAMES, Tables

#: The order of the queries in each stream.
STREAMS = {
    1: (21, 3, 18, 5, 11, 7, 6, 20, 17, 12, 16, 15, 13, 10, 2, 8, 14, 19, 9, 22, 1, 4),
    2: (6, 17, 14, 16, 19, 10, 9, 2, 15, 8, 5, 22, 12, 7, 13, 18, 1, 4, 20, 3, 11, 21),
    3: (8, 5, 4, 6, 17, 7, 1, 18, 22, 14, 9, 10, 15, 11, 20, 2, 21, 19, 13, 16, 12, 3),
}
STEPS = "stream_id int, position int, query_id int, batch_id bigint, sets_seen int, answer_rows bigint, seconds double"


def _refresh_stream(t: Tables, tables: OrderTables) -> list[tuple]:
    steps = []
    for position, n in enumerate(refresh_sets(t), 1):
        began = time.monotonic()
        tables.apply(t, n)
        steps.append((0, position, None, None, position, None, time.monotonic() - began))
    return steps


def copy_free_tables(t: Tables) -> list[str]:
    """Which order tables hold no repeated rows whatever refresh sets are applied. The stored base
    has none, and sets add only rows whose key is absent; but a null key is never found present."""
    keys = {"dss_orders": ("dss_new_orders", KEYS["orders"]), "dss_lineitem": ("dss_new_lineitem", KEYS["lineitem"])}
    return [name for name, (new, key) in keys.items() if t[new].where(" or ".join(f"{k} is null" for k in key)).isEmpty()]


def _query_stream(t: Tables, tables: OrderTables, stream: int, order: Sequence[int], batch: int, arguments: Mapping[int, dict], folder: str, copy_free: Sequence[str]) -> list[tuple]:
    steps = []
    for position, n in enumerate(order, 1):
        began = time.monotonic()
        seen = len(tables.applied())
        state = t.with_tables(dss_orders=tables.read("orders", seen), dss_lineitem=tables.read("lineitem", seen)).free_of_copies(*copy_free)
        path = f"{folder}/stream{stream}/{position:02d}-q{n:02d}"
        answer = QUERIES[n](state, **arguments.get(n, {}))
        answer.write.parquet(path)
        rows = t.spark.read.schema(answer.schema).parquet(path).count()
        steps.append((stream, position, n, batch, seen, rows, time.monotonic() - began))
    return steps


def throughput_streams(t: Tables, parameters: DataFrame, folder: str, streams: Mapping[int, Sequence[int]] = STREAMS) -> DataFrame:
    """One row per step: ``stream_id, position, query_id, batch_id, sets_seen, answer_rows,
    seconds``.

    Stream ``s`` takes parameter batch ``s + 1``; stream 0 applies the refresh sets. Answers are
    written to ``folder/stream<s>``; :func:`stream_seconds` adds up the times.
    """
    tables, batches = OrderTables(t.spark, f"{folder}/orders"), parameter_batches(parameters)
    tables.start(t)
    copy_free = copy_free_tables(t)

    def in_pool(name: str, work: Callable[[], list[tuple]]) -> list[tuple]:
        t.spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        return work()

    with ThreadPoolExecutor(len(streams) + 1) as pool:
        running = [pool.submit(in_pool, "refresh", lambda: _refresh_stream(t, tables))]
        for s, order in streams.items():
            # Each stream opens its own frames, as the table bundle remembers those it has opened.
            own = Tables.of(t.spark, **{name: t[name] for name in TABLE_NAMES})
            running.append(pool.submit(in_pool, f"stream{s}", lambda s=s, order=order, own=own: _query_stream(own, tables, s, order, s + 1, batches.get(s + 1, {}), folder, copy_free)))
        steps = [step for future in running for step in future.result()]
    return t.spark.createDataFrame(steps, STEPS)


def stream_seconds(steps: DataFrame) -> DataFrame:
    """``stream_id, steps, seconds``: the time that each stream took in all."""
    return steps.groupBy("stream_id").agg(F.count("position").alias("steps"), F.sum("seconds").alias("seconds"))


def throughput_streams_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three query streams and the refresh sets of the tables in ``folder``; the steps and the
    totals per stream are also written as tables."""
    t = Tables.load(spark, folder, [*TABLE_NAMES, *REFRESH_NAMES, "dss_query_parameters"])
    out = new_work_dir(spark, "streams")
    steps = throughput_streams(t, t["dss_query_parameters"], out)
    stream_seconds(steps).write.parquet(f"{out}/totals")
    steps.write.parquet(f"{out}/steps")
    return spark.read.parquet(f"{out}/steps")
