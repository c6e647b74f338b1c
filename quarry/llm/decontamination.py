"""Finding test items inside training documents.

A test item counts as contained in a document when at least ``threshold`` of the item's
distinct word shingles occur in the document, however long the document is.

MinHash compares sets of like size, but an item is short and a document may be long.
So items are partitioned by size, and for each size class the documents are looked at
in windows of twice that size: every passage as long as the item lies whole in one of
them. The smallest hash values of a window are compared with those of the items, one
equal value makes a candidate, and each candidate is then verified by looking its
shingles up in the whole document.

With the 48 hash functions used, an item of which exactly 80 % is contained escapes the
search with a probability of about 1 in 10,000 in the worst case (the smallest item of
a class), a complete one with about 1 in 1,000,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_buffers import SegmentHash, TextBlock, text_blocks

SHINGLE_WORDS = 5
THRESHOLD = 0.8
FUNCTIONS = 48
#: Test items are searched for in sets of about so many words, one pass over the documents each.
WORDS_AT_ONCE = 4_000_000


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))


def shingle_spans(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``width`` words of the block's texts, and the number
    of runs of each text. Words are separated by single spaces."""
    space = block.data == 32
    first = np.zeros(len(block.data) + 1, bool)
    first[1:] = np.r_[space]
    last = np.zeros(len(block.data) + 1, bool)
    last[:-1] = space
    filled = np.diff(block.starts) > 0
    first[block.starts[:-1][filled]] = True
    last[block.starts[1:][filled]] = True
    starts = np.flatnonzero(first[:-1])
    ends = np.flatnonzero(last)
    # A text's end is also the next text's start: both marks stand at one place.
    bounds = np.searchsorted(starts, block.starts)
    words = np.diff(bounds)
    runs = np.maximum(words - width + 1, 0)
    if not runs.sum():
        none = np.zeros(0, np.int64)
        return none, none, runs
    within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    at = np.repeat(bounds[:-1], runs) + within
    return starts[at], ends[at + width - 1], runs


class ItemIndex:
    """The smallest hash values of a set of test items, by size class."""

    def __init__(self, ids: list, texts: list[str], width: int, threshold: float):
        self.width, self.threshold = width, threshold
        self.multipliers = np.random.default_rng(7).integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        by_text: dict[str, list] = {}
        for item, text in zip(ids, texts):
            by_text.setdefault(text, []).append(item)
        self.ids: list[list] = []
        self.shingles: list[list[bytes]] = []
        minima: dict[int, list[tuple[int, np.ndarray]]] = {}
        for text, own in by_text.items():
            words = text.encode().split(b" ")
            found = sorted({b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)})
            if not found:
                continue
            size = 1 << (len(found) - 1).bit_length()
            joined = np.frombuffer(b"".join(found), np.uint8)
            ends = np.cumsum([len(x) for x in found])
            hashes = SegmentHash(joined).of(np.r_[0, ends[:-1]], ends)
            minima.setdefault(size, []).append((len(self.ids), (hashes[None] * self.multipliers[:, None]).min(axis=1)))
            self.ids.append(own)
            self.shingles.append([b" " + x + b" " for x in found])
        self.classes = []
        for size, rows in sorted(minima.items()):
            values = np.stack([m for _, m in rows])
            order = np.argsort(values, axis=0, kind="stable")
            self.classes.append((size, np.array([i for i, _ in rows])[order].T, np.take_along_axis(values, order, 0).T))

    def candidates(self, block: TextBlock) -> list[tuple[int, int]]:
        """(text, item) pairs of the block that share a smallest value in some window."""
        starts, ends, runs = shingle_spans(block, self.width)
        if not len(starts) or not self.classes:
            return []
        hashes = SegmentHash(block.data).of(starts, ends)
        filled = np.flatnonzero(runs)
        found: set[tuple[int, int]] = set()
        for function, multiplier in enumerate(self.multipliers):
            low, counts, size = hashes * multiplier, runs[filled], 1
            for upper, items, minima in self.classes:
                step = upper // size
                if step > 1:
                    parts = -(-counts // step)
                    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                    low = np.minimum.reduceat(low, np.repeat(np.cumsum(counts) - counts, parts) + within * step)
                    counts, size = parts, upper
                window = low.copy()
                np.minimum(window[:-1], low[1:], out=window[:-1])
                last = np.cumsum(counts) - 1
                window[last] = low[last]
                values = minima[function]
                at = np.minimum(np.searchsorted(values, window), len(values) - 1)
                for hit in np.flatnonzero(values[at] == window).tolist():
                    text = int(filled[np.searchsorted(last, hit)])
                    k = int(at[hit])
                    while k < len(values) and values[k] == window[hit]:
                        found.add((text, int(items[function][k])))
                        k += 1
        return sorted(found)

    def contained(self, batch: pa.Array) -> Iterator[tuple[int, int, float]]:
        """(row, item, share of the item's shingles in the row's text) at or above the threshold."""
        for block in text_blocks(batch):
            for text, item in self.candidates(block):
                whole = b" " + block.data[block.starts[text] : block.starts[text + 1]].tobytes() + b" "
                shingles = self.shingles[item]
                share = sum(x in whole for x in shingles) / len(shingles)
                if share >= self.threshold:
                    yield block.first + text, item, share


def item_sets(benchmark: DataFrame, item_col: str, text_col: str, width: int, threshold: float) -> Iterator[Broadcast]:
    """The test items as broadcast indexes of bounded size, one after the other."""
    items = benchmark.select(F.col(item_col).alias("item"), plain_words(F.col(text_col)).alias("text"))
    words = items.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    sets = -(-words // WORDS_AT_ONCE)
    for number in range(sets):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(sets)) == number).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(ItemIndex([r.item for r in rows], [r.text for r in rows], width, threshold))


def contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """(id, item, containment) for every document and test item contained in it.

    Items of fewer words than a shingle, null ones included, have nothing to compare and
    are never found; null and empty documents contain nothing. Items with equal texts and
    repeated rows each give their own results.
    """
    texts = documents.select(F.col(id_col).alias("id"), plain_words(F.col(text_col)).alias("text"))
    kinds = (texts.schema["id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString())
    schema = f"id {kinds[0]}, item {kinds[1]}, containment double"
    found = documents.sparkSession.createDataFrame([], schema)
    item_type = benchmark.select(item_col).limit(0).toArrow().schema.field(0).type

    def search(index: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(r, x, share) for r, i, share in index.value.contained(batch.column(1)) for x in index.value.ids[i]]
                if rows:
                    at, items, shares = zip(*rows)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(items, item_type), pa.array(shares)], ["id", "item", "containment"])

        return run

    for index in item_sets(benchmark, item_col, item_text_col, shingle_words, threshold):
        found = found.union(texts.mapInArrow(search(index), schema))
    return found


def without_contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The rows of ``documents``, all columns as they are, that contain no test item."""
    columns, words = documents.columns, "words_to_compare"
    while words in columns:
        words += "_"

    def keep(index: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for row, _, _ in index.value.contained(batch.column(batch.num_columns - 1))]] = False
                yield pc.filter(batch, pa.array(clean)).select(range(batch.num_columns - 1))

        return run

    kept = documents
    for index in item_sets(benchmark, item_col, item_text_col, shingle_words, threshold):
        kept = kept.withColumn(words, plain_words(F.col(text_col))).mapInArrow(keep(index), documents.schema)
    return kept


def contained_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which test items each document contains, and how much of them."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return contained_items(documents, benchmark).select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "containment")
