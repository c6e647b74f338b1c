"""SimHash classes, repeated passages and test items against brute force on small rows."""

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm.components import component_roots
from quarry.llm.decontamination import contained_items, without_contained_items
from quarry.llm.repeated_passages import anchored_runs, without_repeated_passages
from quarry.llm.simhash import near_duplicate_classes, one_of_each_class, text_fingerprint, trie_self_join
from quarry.llm.text_buffers import text_blocks

SCHEMA = "doc_id long, text string, lang string, component_id string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def text(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def rows():
    long = text(1, 3000)
    return [
        (5, long, None, "clash"),
        (3, long + " end", "en", None),
        (9, text(2, 200), "en", None),
        (9, text(2, 200), "en", None),
        (1, None, None, None),
        (2, "", None, None),
        (None, text(4, 60), None, None),
        (7, text(3, 90) + "\n" + text(2, 200)[:300], "en", None),
        (8, "é" * 40 + "x", None, None),
        (10, "é" * 40 + "y", None, None),
    ]


def test_trie_join_links_what_brute_force_links():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    near = [x ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for x in base for a, b in rng.integers(0, 64, (4, 2))]
    bits = np.unique(np.r_[base, np.array(near, np.uint64)])
    close = np.bitwise_count(bits[:, None] ^ bits[None]) <= 3
    expected = np.arange(len(bits))
    for _ in range(len(bits)):
        expected = np.where(close, expected[None], len(bits)).min(axis=1)
    assert np.array_equal(trie_self_join(np.zeros(len(bits), int), bits, 3), expected)


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 130)}}


def test_near_duplicate_classes(spark, rows):
    found = {r.id: (r.fingerprint, r.component_id) for r in near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[5][1] == found[3][1] == 3
    assert found[1] == found[2] == (0, 1)
    assert found[9][0] & (1 << 64) - 1 == text_fingerprint(text(2, 200).encode())
    kept = [r.doc_id for r in one_of_each_class(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(x for x in kept if x is not None) == [1, 3, 7, 8, 9, 10] and kept.count(None) == 1


def test_kept_texts_are_not_shuffled(spark, rows, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        one_of_each_class(spark.createDataFrame(rows, SCHEMA)).explain("simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    kept = capsys.readouterr().out.split("Union")[1].split("\n   +- ")[0]
    above_filter = kept.split("BroadcastExchange")[0]
    assert "LeftAnti" in above_filter and "text" in above_filter and "Exchange hashpartitioning" not in above_filter


def test_anchors_spread_evenly():
    block = next(text_blocks(pa.array([text(5, 20000)])))
    _, first, last, anchor = anchored_runs(block, 50)
    assert (last >= first).all() and first[0] == 0 and last[-1] == len(block.data) - 50
    sixteenths = np.bincount(np.unique(anchor) >> np.uint64(60), minlength=16)
    assert sixteenths.min() > 0.7 * sixteenths.mean()


@pytest.mark.parametrize("hot_texts, bytes_per_group", [(1, 1 << 25), (2, 500), (1 << 16, 1000), (1 << 16, 1 << 25)])
def test_repeated_passages(spark, rows, hot_texts, bytes_per_group, monkeypatch):
    monkeypatch.setattr("quarry.llm.repeated_passages.BYTES_PER_GROUP", bytes_per_group)
    found = {r.id: r for r in without_repeated_passages(spark.createDataFrame(rows, SCHEMA), hot_texts=hot_texts).collect() if r.id is not None}
    seen: dict[bytes, int] = {}
    for number, data in sorted({(r[0], (r[1] or "").encode()) for r in rows if r[0] is not None}):
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i : i + 50], number) < number:
                gone[i : i + 50] = True
        assert bytes(found[number].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert found[number].n_removed == gone.sum() and found[number].n_bytes == len(data)


def test_contained_items(spark, rows):
    item = text(1, 3000).split()[1000:1030]
    changed = " ".join(item[:27]).upper() + "! other words here"
    items = [("whole", " ".join(item)), ("most", changed), ("half", " ".join(item[:12]) + " " + text(8, 18)), ("short", "alpha beta"), ("none", None), ("again", " ".join(item))]
    documents, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id string, text string")
    found = {(r.id, r.item) for r in contained_items(documents, benchmark).collect()}
    assert found == {(d, i) for d in (3, 5) for i in ("whole", "most", "again")}
    clean = without_contained_items(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == len(rows) - 2


def test_empty_tables(spark, rows):
    empty, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert near_duplicate_classes(empty).count() == one_of_each_class(empty).count() == without_repeated_passages(empty).count() == 0
    assert contained_items(some, benchmark).count() == 0 and without_contained_items(some, benchmark).count() == len(rows)
