"""Removing passages that already stand in an earlier document.

A byte goes when it lies in a string of ``length`` bytes that also starts in a document
with a smaller id. Comparing every such string with every other would move the corpus
many times over, so strings meet by an anchor: the sub-string of ``ANCHOR`` bytes with the
smallest hash inside them. Equal strings have equal anchors, and neighbouring strings
mostly share one.

1. Anchors are counted by the number of documents that have them; those in several set
   bits in a filter whose size follows the corpus, up to 128 MB.
2. Only the text around anchors that pass the filter is sent to the task of its anchor,
   where equal strings are found.
   Anchors that stand in very many texts would make such a task too large: their
   strings are counted one by one instead, combined before they are shuffled, and
   each meets the smallest id that has it in a join that Spark can split.
3. The spans found go to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.llm.text_buffers import SegmentHash, TextBlock, mixed, text_blocks

LENGTH = 50
ANCHOR = 24
#: A filter has about one bit for every eight bytes of text, and at most 2^30.
BYTES_PER_BIT, MAX_FILTER_BITS = 8, 30
BYTES_PER_GROUP, MAX_GROUP_BITS, ANCHORS_AT_ONCE = 1 << 24, 17, 1 << 19
ROWS_AT_ONCE = 1 << 16
#: Anchors in more texts than this are not gathered in one task.
HOT_TEXTS = 1 << 16


def anchored_runs(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: the text each is in, where its first
    and last string start in the block, and the anchor's hash."""
    n, reach = len(block.data), length - ANCHOR + 1
    if n < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64)
    at = np.arange(n - ANCHOR + 1)
    low, width = SegmentHash(block.data).of(at, at + ANCHOR), 1
    while width < reach:  # the least of ever more neighbours
        step = min(width, reach - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    text = np.repeat(np.arange(len(block)), np.diff(block.starts))[: len(low)]
    inside = np.arange(len(low)) + length <= block.starts[1:][text]
    starts = np.flatnonzero(inside)
    text, low = text[starts], low[starts]
    new = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (text[1:] != text[:-1])]) if len(starts) else starts
    # The least of many hashes is small: mixed again, anchors spread evenly over groups and filters.
    return text[new], starts[new], starts[np.r_[new[1:], len(starts)] - 1] if len(new) else new, mixed(low[new])


def shared_anchor_filter(texts: DataFrame, length: int, hot_texts: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One bit for each value of an anchor's leading hash bits: set if an anchor of that
    value stands in more than one text, and in a second filter, in more than ``hot_texts``.
    With more anchors than bits they let more text through, never less. Also returns how
    often shared anchors occur."""

    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    group_bits = min((n_bytes // BYTES_PER_GROUP).bit_length(), MAX_GROUP_BITS)
    # Each group fills its own part of the filters, of whole words.
    part_bits = max(min((n_bytes // BYTES_PER_BIT).bit_length(), MAX_FILTER_BITS) - group_bits, 6)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                text, _, _, anchor = anchored_runs(block, length)
                order = np.lexsort((anchor, text))
                text, anchor = text[order], anchor[order]
                once = np.r_[True, (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])][: len(text)]
                held.append(anchor[once] >> np.uint64(32 - group_bits))
                if sum(map(len, held)) >= ANCHORS_AT_ONCE:
                    yield _packed_anchors(np.concatenate(held))
                    held = []
        if held:
            yield _packed_anchors(np.concatenate(held))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, rows in _by_group(batches):
            packed = pa.Table.from_batches(rows)
            single, several = ([_unpacked(x) for x in packed.column(c).to_pylist()] for c in ("single", "several"))
            times = [np.frombuffer(x, "<u4") for x in packed.column("times").to_pylist()]
            anchor, texts_each = np.concatenate(single + several), np.concatenate([np.ones(sum(map(len, single)), np.int64), *times])
            order = np.argsort(anchor, kind="stable")
            anchor, texts_each = anchor[order], texts_each[order]
            heads = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            found = np.add.reduceat(texts_each, heads)
            anchor, found = anchor[heads[found > 1]], found[found > 1]
            if len(anchor):
                bit = anchor >> np.uint32(32 - part_bits)
                filters = [_bits(bit, part_bits), _bits(bit[found > hot_texts], part_bits) if (found > hot_texts).any() else None]
                columns = [pa.array([group], pa.int32()), *[pa.array([x], pa.binary()) for x in filters], pa.array([int(found.sum())], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["group", "bits", "hot", "places"])

    packed = texts.mapInArrow(anchors, "group int, single binary, several binary, times binary")
    found = packed.repartition(1 << group_bits, "group").sortWithinPartitions("group").mapInArrow(count, "group int, bits binary, hot binary, places bigint").toArrow()
    filters = np.zeros((2, 1 << group_bits, 1 << (part_bits - 6)), np.uint64)
    groups = found.column("group").to_pylist()
    for bits, name in zip(filters, ("bits", "hot")):
        for group, part in zip(groups, found.column(name)):
            if part.is_valid:
                bits[group] = np.frombuffer(part.as_buffer(), np.uint64)
    return filters[0].ravel(), filters[1].ravel(), int(found.column("places").to_numpy().sum())


def _bits(places: np.ndarray, size: int) -> bytes:
    """2^size bits as 64-bit words, those at the given ascending places set."""
    words = np.zeros(1 << (size - 6), np.uint64)
    if len(places):
        word = places >> np.uint32(6)
        heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        words[word[heads]] = np.bitwise_or.reduceat(np.uint64(1) << (places & np.uint32(63)).astype(np.uint64), heads)
    return words.tobytes()


def _packed_anchors(anchor: np.ndarray) -> pa.RecordBatch:
    """The anchors of some texts by group, which is what stands above their last 32 bits:
    those of one text, and those of several with their numbers of texts."""
    anchor, times = np.unique(anchor, return_counts=True)
    group, rest = (anchor >> np.uint64(32)).astype(np.int32), anchor.astype("<u4")
    found, starts = np.unique(group, return_index=True)
    rows = []
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(anchor)]):
        part, n = rest[a:b], times[a:b]
        rows.append((_steps(part[n == 1]), _steps(part[n > 1]), n[n > 1].astype("<u4").tobytes()))
    columns = [pa.array([r[i] for r in rows], pa.binary()) for i in range(3)]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *columns], ["group", "single", "several", "times"])


def _steps(ascending: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them, all first bytes before all second ones
    and so on: the last bytes are mostly zero, which compresses well."""
    return np.diff(ascending, prepend=np.zeros(1, "<u4")).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(steps: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(4, -1).T).view("<u4").ravel(), dtype=np.uint32)


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """The rows of each group, given rows that are sorted by it."""
    group, held = None, []
    for batch in batches:
        numbers = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(numbers[1:] != numbers[:-1]) + 1).tolist(), len(numbers)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            if held and numbers[a] != group:
                yield group, held
                held = []
            group = int(numbers[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield group, held


def passes(bits: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether the filter has the bit of each anchor."""
    bit = anchor >> np.uint64(65 - (64 * len(bits)).bit_length())
    return (bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def repeated_spans(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, hot_texts: int = HOT_TEXTS) -> DataFrame:
    """(id, start, end) of byte ranges that repeat a smaller document's; they may overlap.

    Ids are whole numbers; rows with a null id are left out. Texts shorter than ``length``
    bytes, empty and null ones have none.
    """
    texts = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    anchor_bits, hot_bits, places = shared_anchor_filter(texts, length, hot_texts)
    shared, groups = df.sparkSession.sparkContext.broadcast(anchor_bits & ~hot_bits), max(1, -(-places // ROWS_AT_ONCE))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                text, first, last, anchor = anchored_runs(block, length)
                hit = np.flatnonzero(passes(shared.value, anchor))
                text, first, last = text[hit], first[hit], last[hit]
                data = block.data.tobytes()
                parts = [data[a : b + length] for a, b in zip(first.tolist(), last.tolist())]
                columns = [pa.array(anchor[hit].view(np.int64)), batch.column(0).take(pa.array(text + block.first)), pa.array(first - block.starts[text]), pa.array(parts, pa.binary())]
                held.append(pa.RecordBatch.from_arrays(columns, ["anchor", "id", "start", "part"]))
                if sum(map(len, held)) >= ROWS_AT_ONCE:
                    yield _packed(held, groups)
                    held = []
        if held:
            yield _packed(held, groups)

    rows = texts.mapInArrow(passages, "group int, rows binary")
    found = rows.repartition(groups, "group").sortWithinPartitions("group").mapInArrow(_repeats(length), "id bigint, start bigint, end bigint")
    return found.union(_spans_of_hot_anchors(texts, length, hot_bits)) if hot_bits.any() else found


def _spans_of_hot_anchors(texts: DataFrame, length: int, hot_bits: np.ndarray) -> DataFrame:
    """As :func:`repeated_spans`, for the strings whose anchor is in very many texts."""
    hot = texts.sparkSession.sparkContext.broadcast(hot_bits)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                text, first, last, anchor = anchored_runs(block, length)
                hit = np.flatnonzero(passes(hot.value, anchor))
                counts = last[hit] - first[hit] + 1
                start = np.repeat(first[hit] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                text = np.repeat(text[hit], counts)
                columns = [SegmentHash(block.data).of(start, start + length).view(np.int64), start - block.starts[text]]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0]), batch.column(0).take(pa.array(text + block.first)), pa.array(columns[1])], ["string", "id", "start"])

    rows = texts.mapInArrow(strings, "string bigint, id bigint, start bigint")
    # Written first, so that the join shuffles both sides and a frequent string can be split.
    first = stored(rows.groupBy("string").agg(F.min("id").alias("first_id")), "first-ids")
    return rows.join(first, "string").where("id > first_id").select("id", "start", (F.col("start") + length).alias("end"))


def _packed(held: list[pa.RecordBatch], groups: int) -> pa.RecordBatch:
    """The rows of each group of anchors, compressed together: text packs well, and row by
    row it would make most of what is shuffled."""
    rows = pa.Table.from_batches(held).combine_chunks()
    group = (rows.column("anchor").to_numpy().view(np.uint64) % np.uint64(groups)).astype(np.int32)
    rows, order = rows.drop_columns("anchor"), np.argsort(group, kind="stable")
    found, starts = np.unique(group[order], return_index=True)
    packed = []
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(order)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as out:
            out.write_table(rows.take(pa.array(order[a:b])))
        packed.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(packed, pa.binary())], ["group", "rows"])


def _repeats(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_group(batches):
            yield _found(pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for batch in rows for x in batch.column(1)]), length)

    return run


def _found(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The strings of a whole group of anchors that also stand in a smaller id."""
    rows = rows.sort_by("id").combine_chunks()
    ids, begin = rows.column("id").to_numpy(), rows.column("start").to_numpy()
    parts = rows.column("part").combine_chunks()
    parts = parts.chunk(0) if isinstance(parts, pa.ChunkedArray) else parts
    sizes = np.array([len(x) for x in parts.to_pylist()], np.int64)
    data = np.frombuffer(b"".join(parts.to_pylist()), np.uint8)
    offsets, counts = np.cumsum(sizes) - sizes, sizes - length + 1
    row = np.repeat(np.arange(len(ids)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    strings = SegmentHash(data).of(offsets[row] + within, offsets[row] + within + length)
    order = np.argsort(strings, kind="stable")  # within equal strings the smallest id stays first
    strings, owner = strings[order], ids[row[order]]
    heads = np.flatnonzero(np.r_[True, strings[1:] != strings[:-1]][: len(strings)])
    first_owner = np.minimum.reduceat(owner, heads) if len(heads) else owner
    again = np.zeros(len(row), bool)
    again[order] = owner > np.repeat(first_owner, np.diff(np.r_[heads, len(strings)]))
    edge = np.r_[True, row[1:] != row[:-1]][: len(row)]
    starts = np.flatnonzero(again & (edge | ~np.r_[False, again[:-1]][: len(row)]))
    stops = np.flatnonzero(again & (np.r_[edge[1:], True][: len(row)] | ~np.r_[again[1:], False][: len(row)]))
    start = begin[row[starts]] + within[starts]
    end = begin[row[stops]] + within[stops] + length
    return pa.RecordBatch.from_arrays([pa.array(ids[row[starts]]), pa.array(start), pa.array(end)], ["id", "start", "end"])


def without_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, hot_texts: int = HOT_TEXTS) -> DataFrame:
    """(id, kept, n_bytes, n_removed, n_spans) of every row: the remaining bytes, which may
    begin or end inside a character, and how many bytes and maximal runs went.

    Null texts count as empty. Rows that repeat an id are compared with other ids only.
    """
    spans = repeated_spans(df, id_col, text_col, length, hot_texts)
    # Start and end in one number: two lists would double what is shuffled.
    spans = spans.groupBy("id").agg(F.collect_list(F.shiftleft("start", 32) + F.col("end")).alias("spans"))
    rows = df.select(F.col(id_col).cast("long").alias("own_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.join(spans, F.col("own_id") == F.col("id"), "left").select("own_id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, figures = [], []
            spans = batch.column(2)
            for block in text_blocks(batch.column(1)):
                for i, text in enumerate(block.texts(), block.first):
                    if not spans[i].is_valid:
                        kept.append(text)
                        figures.append((len(text), 0, 0))
                        continue
                    places = spans[i].values.to_numpy()
                    depth = np.bincount(places >> 32, minlength=len(text) + 1) - np.bincount(places & 0xFFFFFFFF, minlength=len(text) + 1)
                    gone = np.cumsum(depth)[:-1] > 0
                    kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                    figures.append((len(text), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum())))
            columns = [pa.array([x[k] for x in figures], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), *columns], ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return rows.mapInArrow(cut, "id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what remains."""
    found = without_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
