"""Collocations mined from suffix subtrees that are built independently.

Counting every phrase of up to ``MAX_WORDS`` words takes the tree of all suffixes, cut off
at that depth. It is built in vertical parts:

1. Words and word pairs are counted by hash. Those that reach the least count set bits in a
   filter; the ones too frequent for the memory budget of a part set bits in a second one.
2. Every word starts a suffix that goes on as long as its word pairs are frequent enough, at
   most to the tree's depth. Suffixes are dealt to parts by their first word, or by more
   words where the first ones are too frequent, and equal ones are added up before.
3. Each part builds its subtree alone and folds the leaves' totals into the nodes above them.
   Nodes that stand above several parts are added up at the end.

A phrase is never more frequent than the pairs in it, so the filters lose nothing. Hashes only
decide what is looked at: counts belong to the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
#: Suffixes that one part of the tree holds, and the most that one word prefix may bring.
PART_SUFFIXES = 1 << 20
HOT_PREFIX = PART_SUFFIXES >> 2
#: Text cut into words at once, in bytes.
BLOCK_BYTES = 1 << 21
KEY_BITS = 40
MAX_FILTER_BITS = 30
#: ASCII letters in lower case, tabs as spaces, and every character that ends a piece as a full stop.
ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(46 if c in ENDS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


class _Words:
    """The words of one language's texts in a block, as numbers into ``words``. Number 0 is
    the end of a piece."""

    def __init__(self, texts: list[bytes], lang: str):
        data = b".".join([b"", *texts, b""]).translate(_PLAIN).replace(b".", b" . ")
        found = pa.array(data.split(), pa.binary()).dictionary_encode()
        self.ids, self.words = found.indices.to_numpy(), found.dictionary
        seed = xxhash.xxh32_intdigest(lang)
        hashes = b"".join([xxhash.xxh64_digest(w, seed) for w in self.words.to_pylist()])
        self.hashes = np.frombuffer(hashes, ">u8").astype(np.uint64)

    def word_keys(self, ids: np.ndarray) -> np.ndarray:
        return _key(self.hashes[ids])

    def pair_keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return _key(self.hashes[first] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[second])


def _key(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - KEY_BITS)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    """Texts gathered by language until there are ``BLOCK_BYTES`` of one."""
    held: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_buffer().to_pybytes() if text.is_valid else b""
            held.setdefault(lang, []).append(text)
            size[lang] = size.get(lang, 0) + len(text)
            if size[lang] >= BLOCK_BYTES or len(held[lang]) >= BLOCK_BYTES >> 6:
                yield lang, _Words(held.pop(lang), lang)
                del size[lang]
    for lang, texts in held.items():
        yield lang, _Words(texts, lang)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, block in _blocks(batches):
        ids, n = block.ids.astype(np.int64), len(block.words)
        word, times = np.unique(ids[ids > 0], return_counts=True)
        pair, pair_times = np.unique((ids[:-1] * n + ids[1:])[(ids[:-1] > 0) & (ids[1:] > 0)], return_counts=True)
        keys = np.r_[block.word_keys(word), block.pair_keys(pair // n, pair % n)]
        columns = [pa.array(keys), pa.array(np.r_[times, pair_times])]
        yield pa.RecordBatch.from_arrays(columns, ["key", "times"])


class _Filter:
    """A bit for each key of a table, among at least 16 times as many while memory allows it."""

    def __init__(self, keys: DataFrame):
        self.bits = min(max((16 * keys.count()).bit_length(), 15), MAX_FILTER_BITS)
        slot = F.shiftright("key", KEY_BITS - self.bits) + 1  # Spark numbers the bits of a bitmap from 1
        chunks = keys.groupBy(F.bitmap_bucket_number(slot).alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bytes"))
        self.data = np.zeros((1 << self.bits) >> 3, np.uint8)
        for row in chunks.toLocalIterator():
            self.data[(row.chunk - 1) * 4096 : row.chunk * 4096] = np.frombuffer(row.bytes, np.uint8)

    def has(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> (KEY_BITS - self.bits)
        return (self.data[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _suffixes(frequent, hot):
    """Equal suffixes of a block with their number, the part they belong to, and how many words
    decided that. A row without words counts all words of the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            ids = block.ids
            known, large = frequent.value.has(block.word_keys(np.arange(len(block.words)))), hot.value.has(block.word_keys(np.arange(len(block.words))))
            known[0] = False
            first, second = ids[:-1], ids[1:]
            linked = known[first] & known[second]
            at = np.flatnonzero(linked)
            keys = block.pair_keys(first[at], second[at])
            linked[at] = frequent.value.has(keys)
            stop = np.flatnonzero(np.r_[~linked, True])
            start = np.flatnonzero(known[ids])
            reach = np.minimum(stop[np.searchsorted(stop, start)] - start, MAX_WORDS - 1)
            columns = [np.where(reach >= k, ids[np.minimum(start + k, len(ids) - 1)], 0) for k in range(MAX_WORDS)]
            names = [f"w{k}" for k in range(MAX_WORDS)]
            found = pa.table(dict(zip(names, columns))).group_by(names).aggregate([([], "count_all")])
            words = [found.column(name).to_numpy() for name in names]
            depth = sum((w > 0).astype(np.int32) for w in words)
            # One word decides the part, two if the first is too frequent, all if the pair is.
            deciding = np.where(large[words[0]], 2, 1).astype(np.int32)
            pair = (deciding == 2) & (depth > 1)
            deciding[pair] = np.where(hot.value.has(block.pair_keys(words[0][pair], words[1][pair])), MAX_WORDS, 2)
            part = block.hashes[words[0]]
            for k in range(1, MAX_WORDS):
                part = np.where(deciding > k, part * np.uint64(0x9E3779B97F4A7C15) + block.hashes[words[k]] * (words[k] > 0), part)
            texts = [pc.take(block.words, pa.array(w, mask=w == 0)) for w in words]
            phrases = pc.binary_join_element_wise(*texts, pa.scalar(b" "), null_handling="skip").cast(pa.string())
            total = int((ids > 0).sum())
            columns = {
                "part": pa.array(np.r_[part, np.uint64(total)].view(np.int64)),
                "lang": pa.array([lang] * (len(depth) + 1)),
                "phrase": pa.concat_arrays([phrases.combine_chunks() if isinstance(phrases, pa.ChunkedArray) else phrases, pa.array([""])]),
                "words": pa.array(np.r_[depth, 0].astype(np.int32)),
                "deciding": pa.array(np.r_[deciding, 1].astype(np.int32)),
                "times": pa.array(np.r_[found.column("count_all").to_numpy(), total]),
            }
            yield from pa.table(columns).to_batches()

    return run


def _subtree(min_count: int):
    """The nodes of the subtree below a part's suffixes, with the totals of their leaves. Nodes
    too rare are left out, unless other parts have a share in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        leaves = pa.Table.from_batches(rows)
        above = leaves.slice(0, 0).select(["lang", "phrase", "deciding", "times"])
        for depth in range(MAX_WORDS, -1, -1):
            level = leaves.filter(pc.equal(leaves.column("words"), depth)).select(above.column_names)
            level = pa.concat_tables([level, above]).group_by(["lang", "phrase"]).aggregate([("deciding", "max"), ("times", "sum")])
            level = level.select(["lang", "phrase", "deciding_max", "times_sum"]).rename_columns(above.column_names)
            kept = pc.or_(pc.greater_equal(level.column("times"), min_count), pc.greater(level.column("deciding"), depth))
            yield from level.filter(kept).select(["lang", "phrase", "times"]).to_batches()
            if depth > 1:
                parents = pc.replace_substring_regex(level.column("phrase"), " [^ ]*$", "")
                above = level.set_column(1, "phrase", parents)
            else:
                above = above.slice(0, 0)

    return run


def phrase_counts(df: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, times) of every phrase of 1 to ``MAX_WORDS`` words that occurs at least
    ``min_count`` times in its language; the empty phrase stands for all words.

    ASCII letters are lower-cased. Phrases don't cross punctuation or line ends. A null
    language is ``und``; null and empty texts have no words; repeated rows count each time.
    """
    spark = df.sparkSession
    texts = df.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    keys = texts.mapInArrow(_count_keys, "key bigint, times bigint").groupBy("key").agg(F.sum("times").alias("times"))
    keys = stored(keys.where(F.col("times") >= min_count), "frequent-keys")
    frequent = spark.sparkContext.broadcast(_Filter(keys))
    hot = spark.sparkContext.broadcast(_Filter(keys.where(F.col("times") > HOT_PREFIX)))
    suffixes = texts.mapInArrow(_suffixes(frequent, hot), "part bigint, lang string, phrase string, words int, deciding int, times bigint")
    parts = (keys.agg(F.sum("times")).first()[0] or 0) // PART_SUFFIXES + 1
    nodes = suffixes.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), "part")
    nodes = nodes.mapInArrow(_subtree(min_count), "lang string, phrase string, times bigint")
    return nodes.groupBy("lang", "phrase").agg(F.sum("times").alias("times")).where((F.col("times") >= min_count) | (F.col("phrase") == ""))


def collocations(df: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases whose words attract each
    other most.

    A phrase that occurs ``a`` times is cut after each of its words in turn; with ``l`` and ``r``
    occurrences of the two parts and ``n`` words in all, the cut scores 1000 a n / (l r), and the
    lowest score counts. Phrases inside a longer one that occurs as often are left out.
    """
    nodes = stored(phrase_counts(df, lang_col, text_col, min_count), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = nodes.where("phrase like '% %'").select("lang", "phrase", F.col("times").alias("a"), words.alias("words"))
    # A longer phrase as frequent has one of just one more word between, as frequent too.
    longer = phrases.where("size(words) > 2").select("lang", "a", F.explode(F.array(_joined(1, -1), _joined(2, -1))).alias("phrase"))
    free = phrases.join(longer.distinct(), ["lang", "phrase", "a"], "left_anti")
    cuts = free.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"), "words")
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(1, F.col("k")).alias("left"), _joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    cuts = cuts.join(nodes.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"])
    cuts = cuts.join(nodes.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"])
    cuts = cuts.join(F.broadcast(nodes.where("phrase = ''").select("lang", F.col("times").alias("n"))), "lang")
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "k")).alias("cut"))
    scored = lowest.select("lang", "phrase", "cut.*")
    # First the best of each share of a language, so that no task sorts all its phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _joined(start: int | Column, length: int | Column) -> Column:
    """Some words of ``words`` as a phrase; length -1: all but one."""
    size = F.size("words") - 1 if isinstance(length, int) else length
    return F.array_join(F.slice("words", start, size), " ")


def document_collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of every language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
