"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; a bit is set when it is set in more than half
of the hashes of the document's word shingles. Two fingerprints are linked when they
differ in at most ``max_bits`` bits, and linked documents form classes.

Links are found by joining a binary trie of the distinct fingerprints with itself:
pairs of nodes are walked down together, the bits in which their paths differ are
added up, and a pair is dropped as soon as the sum exceeds the budget. To spread the
walk over a cluster, the 64 bits are cut into blocks. Of ``max_bits + j`` blocks, two
linked fingerprints share at least ``j`` whole ones, so for every choice of ``j``
blocks the trie is built with those blocks first, and only subtrees below the same
leading blocks can meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import component_roots
from quarry.llm.key_filters import key_filter, maybe_among
from quarry.llm.stored import stored
from quarry.llm.text_buffers import text_blocks

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
GROUP_ROWS = 1 << 17
WALK_ROWS = 1 << 19
STEP_PAIRS = 1 << 20
SHINGLES_AT_ONCE = 1 << 18


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text as an unsigned number.

    ASCII letters are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in spans])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every row; a null text counts as empty."""
    narrow = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t, shingle_words) for block in text_blocks(batch.column(1)) for t in block.texts()]
            column = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["id", "fingerprint"])

    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, fingerprint bigint")


def near_duplicate_classes(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest id that can be reached over links, the row's own
    included. Rows with null ids take part and get the class's smallest id that is not
    null; repeated rows are returned as often as they come; an empty table gives an
    empty result. Texts without words share the fingerprint zero and so one class.
    """
    prints = stored(fingerprints(df, id_col, text_col, shingle_words), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = component_roots(linked_fingerprints(firsts.select("fingerprint"), max_bits))
    members = roots.union(roots.select("root", "root").distinct()).withColumnRenamed("node", "fingerprint")
    members = members.join(firsts, "fingerprint")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("smallest"))
    linked = members.join(smallest, "root").select("fingerprint", "smallest")
    classes = firsts.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first_id").alias("component_id"))
    return prints.join(classes, "fingerprint").select("id", "fingerprint", "component_id")


def one_of_each_class(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The rows of ``df``, all columns as they are, that have the smallest id of their class.

    Of rows that repeat both id and text one stays. Rows with a null id stay only if their
    class has no other. Only texts that may have to go are shuffled, not those that stay.
    """
    classes = near_duplicate_classes(df, id_col, text_col, shingle_words, max_bits)
    stays = F.col("id").eqNullSafe(F.col("component_id"))
    ids = classes.groupBy("id").agg(F.count_if(stays).alias("staying")).where("staying <> 1")
    ids = stored(ids, "dropped-or-repeated")
    known = key_filter(ids)
    untouched = df.join(known, maybe_among(df[id_col], known), "left_anti")
    others = df.join(known, maybe_among(df[id_col], known), "left_semi")
    dropped = ids.where("staying = 0")
    others = others.join(dropped, df[id_col].eqNullSafe(dropped["id"]), "left_anti")
    return untouched.union(others.dropDuplicates([id_col, text_col]))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) between distinct fingerprints that connect exactly those that are
    connected by links of at most ``max_bits`` bits.

    The edges form a spanning forest of each searched subtree, so a dense cluster gives
    as many rows as it has members rather than all its pairs. A subtree above
    ``GROUP_ROWS`` fingerprints is divided again by a finer choice of blocks.
    """
    shared = 1 if max_bits else 4
    if prints.count() > 1 << 24:
        shared += 1
    rows = prints.select(F.lit(0).cast("bigint").alias("part"), F.col("fingerprint").alias("bits"), F.col("fingerprint"))
    edges = None
    while True:
        rows = _below_shared_blocks(rows, max_bits, shared)
        shared += 2
        large = stored(rows.groupBy("part").count().where(F.col("count") > GROUP_ROWS).select("part"), "large-subtrees")
        last = shared + max_bits > 16 or large.isEmpty()
        small = rows if last else rows.join(large, "part", "left_anti")
        found = small.repartition("part").sortWithinPartitions("part", "bits").mapInArrow(_walk(max_bits), "a bigint, b bigint")
        edges = found if edges is None else edges.union(found)
        if last:
            return edges
        rows = rows.join(large, "part", "left_semi")


def _below_shared_blocks(rows: DataFrame, max_bits: int, shared: int) -> DataFrame:
    """Each fingerprint once for every choice of ``shared`` blocks: its bits with those
    blocks first, and the subtree (choice and leading bits) that it falls into."""
    count = max_bits + shared
    edges = [64 * i // count for i in range(count + 1)]
    copies = []
    for number, chosen in enumerate(combinations(range(count), shared)):
        bits, lead, used = F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), 0
        for block in [*chosen, *(b for b in range(count) if b not in chosen)]:
            width = edges[block + 1] - edges[block]
            mask = (1 << width) - 1
            value = F.shiftrightunsigned("fingerprint", 64 - edges[block + 1]).bitwiseAND(F.lit(mask))
            used += width
            bits = bits.bitwiseOR(F.shiftleft(value, 64 - used))
            if block in chosen:
                lead = bits
        copies.append(F.struct(F.xxhash64("part", F.lit(shared), F.lit(number), lead).alias("part"), bits.alias("bits")))
    spread = rows.select("fingerprint", F.explode(F.array(*copies)).alias("copy")) if len(copies) > 1 else rows.select("fingerprint", copies[0].alias("copy"))
    return spread.select("copy.part", "copy.bits", "fingerprint")


def _walk(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= WALK_ROWS:
                whole = pa.Table.from_batches(held).combine_chunks()
                parts = whole.column("part").to_numpy()
                cut = int(np.argmax(parts == parts[-1]))
                if cut:
                    yield _edges(whole.slice(0, cut), max_bits)
                held = whole.slice(cut).to_batches()
        if held:
            yield _edges(pa.Table.from_batches(held), max_bits)

    return run


def _edges(rows: pa.Table, max_bits: int) -> pa.RecordBatch:
    parts = rows.column("part").to_numpy()
    bits = rows.column("bits").to_numpy().view(np.uint64)
    order = np.lexsort((bits, parts))
    prints = rows.column("fingerprint").to_numpy()[order]
    roots = trie_self_join(parts[order], bits[order], max_bits)
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[roots[linked]])], ["a", "b"])


def trie_self_join(parts: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row the first row that it is connected to. Rows are sorted by
    (part, bits); only rows of one part can be linked.

    A trie node is a run of rows. All pairs of nodes of one level are held as arrays of
    run ends and moved down by one bit at a time; long lists are halved and finished one
    after the other, so memory stays bounded.
    """
    n = len(bits)
    roots = np.arange(n)
    starts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]) if n else np.zeros(0, np.int64)
    ends = np.r_[starts[1:], n].astype(np.int64)
    several = ends - starts > 1
    starts, ends = starts[several], ends[several]
    waiting = [(63, starts, ends, starts, ends, np.zeros(len(starts), np.int64))]
    ones: dict[int, np.ndarray] = {}
    while waiting:
        level, a, a_end, b, b_end, spent = waiting.pop()
        if not len(a):
            continue
        if len(a) > STEP_PAIRS:
            half = len(a) // 2
            for part in (slice(half, None), slice(None, half)):
                waiting.append((level, a[part], a_end[part], b[part], b_end[part], spent[part]))
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = (x != y) & (np.bitwise_count(bits[x] ^ bits[y]) <= max_bits)
        _connect(roots, x[near], y[near])
        if level < 0:
            continue
        a, a_end, b, b_end, spent = (v[~single] for v in (a, a_end, b, b_end, spent))
        if level not in ones:
            ones[level] = np.r_[0, np.cumsum((bits >> np.uint64(level)) & np.uint64(1))].astype(np.int64)
        below = ones[level]
        a_mid, b_mid = a_end - (below[a_end] - below[a]), b_end - (below[b_end] - below[b])
        same = a == b
        pairs = [
            (a, a_mid, b, b_mid, spent, None),
            (a_mid, a_end, b_mid, b_end, spent, None),
            (a, a_mid, b_mid, b_end, spent + 1, None),
            (a_mid, a_end, b, b_mid, spent + 1, ~same),
        ]
        moved = []
        for p, p_end, q, q_end, cost, only in pairs:
            keep = (p < p_end) & (q < q_end) & (cost <= max_bits) & ~((p == q) & (p_end - p == 1))
            keep = keep if only is None else keep & only
            moved.append([v[keep] for v in (p, p_end, q, q_end, cost)])
        waiting.append((level - 1, *(np.concatenate(v) for v in zip(*moved))))
    return _flat(roots)


def _flat(roots: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := roots[roots], roots):
        roots = up
    return roots


def _connect(roots: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join the sets of ``x[i]`` and ``y[i]``; a set is named by its first row."""
    while len(x):
        roots[:] = _flat(roots)
        x, y = roots[x], roots[y]
        apart = x != y
        x, y = x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))


def near_duplicate_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, as 16 hexadecimal digits, and its class."""
    found = near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")
