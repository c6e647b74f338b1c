"""Work on every text together with the next one in the order of ids.

Texts are dealt by ranges of ids and each range is gone through once, so a text is shuffled
once and nothing has to know where the ranges begin. Only the first text of a range is passed
on, to the last one of the range before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import stored

RANGE_BYTES = 1 << 25
ROWS_AT_ONCE = 500


def map_with_next(df: DataFrame, id_col: str, text_col: str, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """``work`` over batches of (id, text, next_text), which returns rows of ``schema``.

    The last text is followed by the first; a single one by itself. Null texts are empty. Rows
    of one id follow each other in no fixed order, null ids come first, and an empty table gives
    no rows.
    """
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    ranges = max(size // RANGE_BYTES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    columns = df.sparkSession.createDataFrame([], schema).schema
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, last = TaskContext.get().partitionId(), None

        def edge(name: str, row: pa.RecordBatch) -> pa.RecordBatch:
            empty = work(row.slice(0, 0).append_column("next_text", pa.array([], row.column(1).type)))
            nulls = [pa.nulls(1, f.type) for f in empty.schema]
            return pa.RecordBatch.from_arrays([*nulls, pa.array([name]), pa.array([place]), *row.columns], names)

        names = [*columns.names, "edge", "place", "edge_id", "edge_text"]
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                if last is None:
                    yield edge("first", part.slice(0, 1))
                else:
                    part = pa.Table.from_batches([last, part]).combine_chunks().to_batches()[0]
                last = part.slice(len(part) - 1)
                if len(part) > 1:
                    done = work(part.slice(0, len(part) - 1).append_column("next_text", part.column(1).slice(1)))
                    nulls = [pa.nulls(len(done), t) for t in (pa.string(), pa.int64(), part.column(0).type, part.column(1).type)]
                    yield pa.RecordBatch.from_arrays([*done.columns, *nulls], names)
        if last is not None:
            yield edge("last", last)

    wide = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in columns), f"edge string, place bigint, edge_id {kind}, edge_text string"])
    found = stored(rows.repartitionByRange(ranges, "id").sortWithinPartitions("id").mapInArrow(run, wide), "texts-with-next")
    places = sorted(r.place for r in found.where("edge = 'first'").select("place").collect())  # one for each range
    after = df.sparkSession.createDataFrame(list(zip(places, places[1:] + places[:1])), "place bigint, next_place bigint")
    firsts = found.where("edge = 'first'").select(F.col("place").alias("next_place"), F.col("edge_text").alias("next_text"))
    lasts = found.where("edge = 'last'").select("place", "edge_id", "edge_text").join(F.broadcast(after), "place").join(firsts, "next_place")
    joined = lasts.select(F.col("edge_id").alias("id"), F.col("edge_text").alias("text"), "next_text").mapInArrow(lambda batches: map(work, batches), columns)
    return found.where("edge is null").select(*columns.names).union(joined)
