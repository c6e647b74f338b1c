"""Fingerprints of long and unusual texts, and work on neighbouring texts."""

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm.fingerprints import text_fingerprints, text_likeness
from quarry.llm.neighbours import map_with_next
from quarry.llm.subwords import piece_model_path, sample_segmentations
from quarry.llm.text_buffers import SegmentHash


def one_hash_two_words() -> tuple[str, str]:
    """Two words of which every polynomial hash modulo 2^64 is the same."""
    word = "a"
    for _ in range(11):
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_long_repetitive_texts_stay_alike():
    text = "one two three four " * 10_000
    quarter = len(text) // 4
    other = text[:-quarter] + "five six seven eight " * (quarter // 21)
    near = text_likeness(text_fingerprints(pa.array([text])), text_fingerprints(pa.array([other])))
    assert near[0].as_py() > 0.9


def test_words_with_one_hash_are_told_apart(spark):
    one, other = one_hash_two_words()
    hashes = SegmentHash(np.frombuffer((one + other).encode(), np.uint8)).of(np.array([0, len(one)]), np.array([len(one), 2 * len(one)]))
    assert hashes[0] == hashes[1] and one != other
    prints = text_fingerprints(pa.array([one, other])).to_pylist()
    assert prints[0] != prints[1]
    rows = spark.createDataFrame([(1, f"{one} {other} x {one}")], "doc_id long, text string")
    found = sample_segmentations(rows, piece_model_path(), decoded=True).collect()
    assert found and {r.decoded for r in found} == {rows.first().text}


@pytest.mark.parametrize("ids", [[], [5], list(range(40)), [int(x) for x in np.random.default_rng(2).integers(1 << 61, 1 << 62, 3000)]])
def test_every_text_meets_the_next_one(spark, ids):
    def pairs(batch):
        return batch

    rows = spark.createDataFrame([(i, f"text {i}", "x") for i in ids], "id long, text string, next_text string")
    found = map_with_next(rows, "id", "text", pairs, "id long, text string, next_text string").collect()
    ids = sorted(ids)
    assert sorted(map(tuple, found)) == [(i, f"text {i}", f"text {n}") for i, n in zip(ids, ids[1:] + ids[:1])]
