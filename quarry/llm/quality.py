"""A quality classifier: a generalised additive model with pairwise interactions.

Each text is described by a few numbers (shares of capitals, signs and repeated words, and
the like), cut into bins. Boosting goes round the features in turn and fits a shallow tree
on one at a time, so that the sum of a feature's trees is a lookup table with one value
for each bin. Then the pairs of features that explain most of what is left get tables of
their own in the same way. A text's score is the sum of its bins' values, passed through
the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.languages import held_out_fold
from quarry.llm.text_buffers import SegmentHash, TextBlock, text_blocks

FEATURES = ("length", "word length", "capitals", "signs", "digits", "repeated words", "words said twice", "repeated lines", "words in capitals", "words ending in signs")
#: The model is fitted on about so many labelled texts at most.
TRAINING_TEXTS = 20_000
THRESHOLD = 0.7
BINS, ROUNDS, PAIRS, RATE, RIDGE = 32, 150, 6, 0.1, 2.0

_LETTER, _CAPITAL, _DIGIT, _SPACE = (np.zeros(256, bool) for _ in range(4))
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CAPITAL[65:91] = True
_DIGIT[48:58] = True
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SIGN = ~(_LETTER | _DIGIT | _SPACE)


def text_features(block: TextBlock) -> np.ndarray:
    """One row of :data:`FEATURES` for each text. An empty text has zeros."""
    data, n = block.data, len(block)
    size = np.diff(block.starts)

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(marks)][block.starts]).astype(float)

    def spans(gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inside = np.r_[False, ~gap, False]
        edges = np.zeros(len(data) + 1, bool)
        edges[block.starts] = True
        begin = np.flatnonzero(inside[1:] & (~inside[:-1] | edges))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | edges))
        return begin, end, np.searchsorted(block.starts, begin, "right") - 1

    def repeated(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, text))
        same = (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
        return np.bincount(text[order][1:][same], minlength=n)

    hashes = SegmentHash(data)
    begin, end, text = spans(_SPACE[data])
    words, count = hashes.of(begin, end), np.maximum(np.bincount(text, minlength=n), 1)
    twice = (text[1:] == text[:-1]) & (words[1:] == words[:-1])
    line_begin, line_end, line_text = spans(data == 10)
    lines = np.maximum(np.bincount(line_text, minlength=n), 1)
    upper = np.r_[0, np.cumsum(_CAPITAL[data])]
    shouted = (end - begin > 2) & (2 * (upper[end] - upper[begin]) > end - begin)
    signed = (end - begin > 2) & _SIGN[data[end - 1]] & _SIGN[data[end - 2]] if len(end) else np.zeros(0, bool)
    some = np.maximum(size, 1)
    return np.c_[
        np.log1p(size),
        (size - per_text(_SPACE[data])) / count,
        per_text(_CAPITAL[data]) / some,
        per_text(_SIGN[data]) / some,
        per_text(_DIGIT[data]) / some,
        repeated(text, words) / count / np.log1p(count),
        np.bincount(text[1:][twice], minlength=n) / count,
        repeated(line_text, hashes.of(line_begin, line_end)) / lines,
        np.bincount(text[shouted], minlength=n) / count,
        np.bincount(text[signed], minlength=n) / count,
    ]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features, and over pairs of them."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], "right") for i, e in enumerate(self.edges)], axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.base + self.tables[np.arange(len(self.edges)), bins].sum(axis=1)
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit to labels 0 and 1. Without rows, every text scores one half."""
        count = features.shape[1]
        edges = [np.unique(np.quantile(x, np.arange(1, BINS) / BINS)) if len(x) else np.zeros(0) for x in features.T]
        share = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(float(np.log(share / (1 - share))), edges, np.zeros((count, BINS)), [], np.zeros((0, BINS, BINS)))
        if not len(labels):
            return model
        bins, total = model.bins(features), np.full(len(labels), model.base)

        def slopes(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-total))
            return np.bincount(place, labels - chance, size), np.bincount(place, chance * (1 - chance), size)

        for _ in range(ROUNDS):
            for i in range(count):
                step = RATE * _shallow_tree(*slopes(bins[:, i], BINS))
                model.tables[i] += step
                total += step[bins[:, i]]
        places = {(i, j): bins[:, i] * BINS + bins[:, j] for i, j in combinations(range(count), 2)}
        gains = {pair: _corner_tree(*slopes(place, BINS * BINS))[1] for pair, place in places.items()}
        model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
        model.pair_tables = np.zeros((len(model.pairs), BINS, BINS))
        for _ in range(ROUNDS // 3):
            for k, pair in enumerate(model.pairs):
                step = RATE * _corner_tree(*slopes(places[pair], BINS * BINS))[0]
                model.pair_tables[k] += step
                total += step.ravel()[places[pair]]
        return model


def _shallow_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The values of a tree with up to three leaves, one for each bin."""
    cuts = [0, len(slope)]
    for _ in range(2):
        best = (0.0, None)
        for a, b in zip(cuts, cuts[1:]):
            g, h = np.cumsum(slope[a:b]), np.cumsum(weight[a:b])
            gain = g**2 / (h + RIDGE) + (g[-1] - g) ** 2 / (h[-1] - h + RIDGE) - g[-1] ** 2 / (h[-1] + RIDGE)
            at = int(gain[:-1].argmax()) if b - a > 1 else 0
            if b - a > 1 and gain[at] > best[0]:
                best = (gain[at], a + at + 1)
        if best[1] is not None:
            cuts = sorted([*cuts, best[1]])
    leaf = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    return (np.bincount(leaf, slope) / (np.bincount(leaf, weight) + RIDGE))[leaf]


def _corner_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The values of the best tree that cuts both features once, and its gain."""
    g, h = (np.pad(x.reshape(BINS, BINS).cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (slope, weight))

    def quarters(x: np.ndarray) -> np.ndarray:
        a, b, c = x[1:-1, 1:-1], x[1:-1, -1:], x[-1:, 1:-1]
        return np.stack([a, b - a, c - a, x[-1, -1] - b - c + a])

    g4, h4 = quarters(g), quarters(h)
    gain = (g4**2 / (h4 + RIDGE)).sum(axis=0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = (g4 / (h4 + RIDGE))[:, i, j]
    return values[2 * (np.arange(BINS) > i)[:, None] + (np.arange(BINS) > j)], float(gain[i, j])


def learn_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", texts: int = TRAINING_TEXTS) -> AdditiveModel:
    """Fit to the labels of about ``texts`` documents at most, chosen by a hash of the id.
    Null ids, labels and texts teach nothing."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    share = texts / max(known.count(), 1)
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * texts)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna().join(F.broadcast(known), "id").select("label", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = pa.FixedSizeListArray.from_arrays(pa.array(text_features(block).ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), found], ["label", "features"])

    found = rows.mapInArrow(describe, "label double, features array<double>").toPandas()
    features = np.stack(found["features"]) if len(found) else np.zeros((0, len(FEATURES)))
    return AdditiveModel.fit(features, found["label"].to_numpy(float))


def quality_scores(df: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row, from its text alone: the chance that its label is 1. Null
    texts count as empty."""
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(text_features(block)) for block in text_blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores) if scores else np.zeros(0))], ["id", "score"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from three quarters of the labels."""
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = learn_quality(documents, labels.where(~held_out_fold("doc_id", 4, 2)))
    found = quality_scores(documents, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
