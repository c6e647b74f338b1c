"""Language identification with language-bitmask n-gram filters.

For every language the n-grams that are typical of it are kept in a Bloom filter. The
filters are bit-sliced: one table of slots serves all languages, each slot holding a
mask with a bit for each language, and the masks at an n-gram's slots, combined with
AND, name all languages that contain it. A text's n-grams are looked up once, the hits
of each language are counted, the hits expected from the filter's false positives are
taken off, and the language with most hits left is chosen.

An n-gram is typical of a language when it makes up at least ``MIN_SHARE`` of the
language's n-grams and at least half as large a share as in any other language. That
bounds the model's size whatever the amount of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_buffers import mixed, text_blocks

LENGTHS = (3, 5)
MIN_SHARE = 1e-5
HASHES = 3
UNKNOWN = "und"
#: The filters are learned from about so many texts of each language at most.
TEXTS_PER_LANGUAGE = 4_000
#: A text is in none of the languages when fewer of its n-grams are known in any of them.
#: Held-out texts of learned languages have at least 0.65, most over 0.9; other languages in
#: the same script mostly 0.2 to 0.5. In texts of under ``FEW_NGRAMS`` the two overlap.
MIN_KNOWN = 0.55
FEW_NGRAMS = 50
#: So much text is looked up at once; its n-grams take some 50 times as much memory.
BLOCK_BYTES = 1 << 18

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
for _c in range(26):
    _LETTERS[97 + _c] = _LETTERS[65 + _c] = 97 + _c


def ngrams(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The byte n-grams of each text as numbers, and how many each text has.

    Everything but letters counts as a space. N-grams with two spaces or a space in the
    middle are left out; a text is taken to stand between spaces.
    """
    n = len(starts) - 1
    sizes = np.diff(starts)
    padded = np.full(len(data) + n + 1, 32, np.uint8)
    padded[np.arange(len(data)) + np.repeat(np.arange(1, n + 1), sizes)] = _LETTERS[data]
    count = len(padded) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(n, np.int64)
    grams = np.full(count, length, np.uint64)
    inner = np.ones(count, bool)
    for i in range(length):
        part = padded[i : i + count]
        grams = (grams << np.uint64(8)) | part
        if 0 < i < length - 1:
            inner &= part != 32
    inner &= (padded[:count] != 32) | (padded[length - 1 :] != 32)
    at = np.flatnonzero(inner)
    return grams[at], np.diff(np.searchsorted(at, starts + np.arange(n + 1)))


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters. ``slots`` has one row of masks for every 64 languages."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def of(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageFilters:
        size = 1 << max(10, int(16 * len(np.unique(grams))).bit_length())
        slots = np.zeros((-(-len(languages) // 64), size), np.uint64)
        for at in _slots_of(grams, size):
            np.bitwise_or.at(slots, (owners // 64, at), np.uint64(1) << (owners % 64).astype(np.uint64))
        return cls(languages, slots)

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram the masks of the languages whose filter contains it."""
        masks = None
        for at in _slots_of(grams, self.slots.shape[1]):
            found = self.slots[:, at]
            masks = found if masks is None else masks & found
        return masks

    def false_positive_rates(self) -> np.ndarray:
        rates = [np.mean((self.slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(self.languages))]
        return np.array(rates) ** HASHES

    def corrected_hits(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hits of each (text, language) and each text's hits in any language, both without
        the expected false ones; n-grams of each text."""
        hits, total = np.zeros((len(starts) - 1, len(self.languages) + 1)), np.zeros(len(starts) - 1)
        for length in LENGTHS:
            grams, counts = ngrams(data, starts, length)
            masks, ends = self.containing(grams), np.r_[0, np.cumsum(counts)]
            for i in range(len(self.languages)):
                bits = (masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)
                hits[:, i] += np.diff(np.r_[0, np.cumsum(bits)][ends].astype(np.int64))
            hits[:, -1] += np.diff(np.r_[0, np.cumsum((masks != 0).any(axis=0))][ends])
            total += counts
        rates = self.false_positive_rates()
        rates = np.r_[rates, 1 - np.prod(1 - rates)]
        hits = np.maximum((hits - total[:, None] * rates) / (1 - rates), 0)
        return hits[:, :-1], hits[:, -1], total

    def decide(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language, and a score from 0 (none of its n-grams is known) to
        1 (all are, and no other language has any). Ties go to the first language, the one
        with most texts."""
        hits, _, total = self.corrected_hits(data, starts)
        best = hits.argmax(axis=1)
        most = hits[np.arange(len(hits)), best]
        all_hits = np.maximum(hits.sum(axis=1), 1e-9)
        return best, np.minimum(most / all_hits, 1) * np.minimum(most / np.maximum(total, 1), 1) ** 0.5

    def covers(self, data: np.ndarray, starts: np.ndarray, min_known: float) -> np.ndarray:
        """Whether at least ``min_known`` of each text's n-grams are known in any language, so
        a text that mixes learned languages is covered, or the text is too short to tell."""
        _, known, total = self.corrected_hits(data, starts)
        return (known >= min_known * total) | (total < FEW_NGRAMS)


def _slots_of(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    h = mixed(grams)
    for i in range(HASHES):
        yield ((h >> np.uint64(21 * i)) & np.uint64(size - 1)).astype(np.int64)


def learn_filters(df: DataFrame, lang_col: str = "lang", text_col: str = "text", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageFilters | None:
    """Filters for all languages of the rows whose language and text are not null.

    Each language is learned from a sample, chosen by a hash of the text, of about
    ``texts_per_language`` different texts; copies of a text count once. Without any usable
    row there are no filters: None.
    """
    rows = df.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    texts = rows.groupBy("lang", F.xxhash64("text").alias("text_hash")).count()
    texts = texts.groupBy("lang").agg(F.sum("count").alias("copies"), F.count("*").alias("different")).collect()
    counts = {r.lang: r.copies for r in texts}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for r in texts for x in (r.lang, min(1.0, texts_per_language / r.different))))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0).dictionary_encode()
            owners = languages.indices.to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                for length in LENGTHS:
                    grams, counts = ngrams(block.data, block.starts, length)
                    owner = np.repeat(owners[block.first : block.last], counts)
                    for k, lang in enumerate(languages.dictionary.to_pylist()):
                        found, times = np.unique(grams[owner == k], return_counts=True)
                        columns = [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(times)]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    grams = sample.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = grams.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).where(F.col("share") >= MIN_SHARE)
    best = shares.groupBy("gram").agg(F.max("share").alias("most"))
    typical = shares.join(best, "gram").where("share >= 0.5 * most").select("lang", "gram").toPandas()
    languages = sorted(counts, key=lambda x: (-counts[x], x))
    owners = typical["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    return LanguageFilters.of(languages, typical["gram"].to_numpy(np.int64).view(np.uint64), owners)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(df: DataFrame, filters: LanguageFilters | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row, from its text alone.

    Texts that are null or have no letter, and all texts when there are no filters, get
    the language ``und`` and the score 0.
    """
    lower = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    rows = df.select(F.col(id_col).alias("id"), lower.alias("text"), has_letter(F.col(text_col)).alias("known"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    if filters is None:
        return rows.select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = df.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*shared.value.languages, UNKNOWN])
        for batch in batches:
            best, scores = _decisions(shared.value, batch.column(1), batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), names.take(pa.array(best)), pa.array(scores)], ["id", "lang_pred", "score"])

    return rows.mapInArrow(run, schema)


def in_known_language(df: DataFrame, filters: LanguageFilters | None, text_col: str = "text", min_known: float = MIN_KNOWN) -> DataFrame:
    """The rows, all columns as they are, whose text is in one of the learned languages:
    it has a letter, and at least ``min_known`` of its n-grams are known in any of them or
    it is too short to tell. Without filters, only the rows that have no letter go."""
    columns, lettered = df.columns, df.where(has_letter(F.col(text_col)))
    if filters is None:
        return lettered
    rows = lettered.withColumn(max(columns, key=len) + "_lower", F.lower(F.col(text_col)))
    shared = df.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _covered_rows(batch, shared.value, min_known)

    return rows.mapInArrow(run, df.schema)


def _covered_rows(batch: pa.RecordBatch, filters: LanguageFilters, min_known: float) -> Iterator[pa.RecordBatch]:
    """The rows whose text, in the last column, is covered, without that column. They come block
    by block, so that a batch is never held twice."""
    rows = batch.select(range(batch.num_columns - 1))
    for block in text_blocks(batch.column(batch.num_columns - 1), BLOCK_BYTES):
        yield rows.slice(block.first, len(block)).filter(pa.array(filters.covers(block.data, block.starts, min_known)))


def _decisions(filters: LanguageFilters, texts: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = [filters.decide(block.data, block.starts) for block in text_blocks(texts, BLOCK_BYTES)]
    best, scores = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0))
    known = known.to_numpy(zero_copy_only=False).astype(bool)
    return np.where(known, best, len(filters.languages)), np.where(known, scores, 0.0)


def held_out_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fixed fold, by the CRC-32 of its id written as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    filters = learn_filters(documents.where(~held_out_fold("doc_id", 5, 0)))
    found = identify_languages(documents, filters).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out_fold("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
