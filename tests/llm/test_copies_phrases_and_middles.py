"""Exact copies, collocations and fill-in-the-middle texts against brute force."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import collocations as phrases
from quarry.llm.exact_copies import copy_groups, document_copies_job, without_copies
from quarry.llm.fill_in_middle import RankIndex, document_fill_in_middle_job, fill_in_middle, restored

SCHEMA = "doc_id long, text string, lang string, word string, digest string, id int, part string"
LONG = "the cat sat on the mat, " * 40_000
TEXTS = [
    (7, "a  b\tc", "en"),
    (3, "a b\n\nc", "en"),
    (9, " a b c", "fr"),
    (1, None, None),
    (2, "", "en"),
    (12, "  ", None),
    (13, "\n", None),
    (5, LONG, "en"),
    (4, LONG, "de"),
    (6, LONG[:-1], "en"),
    (8, LONG[:-2] + "X ", "en"),
    (None, "a b c", "en"),
    (None, "ohne Nummer", "de"),
    (9, " a b c", "fr"),
    (10, "<P> The CAT sat. The CAT\x01 é sat; the\tcat", "en"),
]
ROWS = [(i, text, lang, "clash", "clash", 1, "clash") for i, text, lang in TEXTS]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()


def copies(rows):
    groups = defaultdict(list)
    for number, text, *_ in rows:
        groups[sha(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""))].append(number)
    least = {d: min((i for i in ids if i is not None), default=None) for d, ids in groups.items()}
    return Counter((i, least[d], len(ids), d) for d, ids in groups.items() for i in ids)


def test_copies_of_odd_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    found = copy_groups(df, all_digests=True).select("id", "keep_id", "group_size", F.lower(F.hex("digest"))).collect()
    assert Counter(map(tuple, found)) == copies(TEXTS)
    kept = without_copies(df)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.select("doc_id").collect()) == sorted(["3", "9", "1", "12", "4", "6", "8", "None", "10"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_copies_of_documents(spark, folder, request):
    folder = request.getfixturevalue(folder)
    found = Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in document_copies_job(spark, folder).collect())
    assert found == copies(documents(spark, folder))


def best_phrases(rows, min_count, top=2000):
    times, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                times[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, count in times.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = {(p[i:j], a) for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in candidates.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return out


@pytest.mark.parametrize("hot", [1 << 17, 300, 20])
def test_collocations(spark, odd, hot, monkeypatch):
    monkeypatch.setattr(phrases, "HOT_PREFIX", hot)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 1 << 17)
    found = phrases.collocations(spark.read.parquet(f"{odd}/documents.parquet"), min_count=8)
    assert set(map(tuple, found.collect())) == best_phrases(documents(spark, odd), 8)


def test_collocations_of_odd_rows(spark):
    found = phrases.collocations(spark.createDataFrame(ROWS, SCHEMA), min_count=2, top=9)
    assert set(map(tuple, found.collect())) == best_phrases(TEXTS, 2, 9)


def test_registered_collocations(spark, sf001):
    found = phrases.document_collocations_job(spark, sf001)
    assert set(map(tuple, found.collect())) == best_phrases(documents(spark, sf001), 100)


def middle(number, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = sha(f"42:{'' if number is None else number}")
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    one, two = sorted(h % (len(units) + 1) for h in draws[:2])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return number, len(units), "plain", None, None, sha(text), sha(text)
    p, m, s = ("".join(part) for part in (units[:one], units[one:two], units[two:]))
    form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if draws[3] % 100 < 80 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return number, len(units), form, len(p), len(m), sha(output), sha(text)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fill_in_middle_of_documents(spark, folder, request):
    folder = request.getfixturevalue(folder)
    found = Counter(map(tuple, document_fill_in_middle_job(spark, folder).collect()))
    assert found == Counter(middle(r.doc_id, r.text) for r in documents(spark, folder))


def test_fill_in_middle_of_odd_rows(spark):
    extra = ["x<", "<S", "<P", "\x1f é", "y" * 500_000 + " " + "z " * 70_000] * 8 + ["a b c d e"] * 40
    rows = ROWS + [(100 + i, t, *ROWS[0][2:]) for i, t in enumerate(extra)]
    found = fill_in_middle(spark.createDataFrame(rows, SCHEMA)).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    found = Counter((r.id, r.n, r.form, r.prefix_chars, r.middle_chars, sha(r.output), sha(r.back)) for r in found)
    assert found == Counter(middle(*row[:2]) for row in rows)
    assert {"plain", "psm", "spm"} == {key[2] for key in found}


def test_rank_index_gives_every_offset():
    rng = np.random.default_rng(1)
    for steps in (rng.integers(0, 9, 5000), rng.integers(0, 9, 5000) ** 6, np.r_[0, 10**9, 0, 0], np.zeros(1, int)):
        offsets = np.cumsum(steps)
        assert np.array_equal(RankIndex(offsets).offsets(np.arange(len(offsets))), offsets)


def test_empty_tables(spark):
    empty, blank = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, None, None), (2, "", "en")], "doc_id long, text string, lang string")
    assert copy_groups(empty).count() == without_copies(empty).count() == phrases.collocations(empty).count() == fill_in_middle(empty).count() == 0
    assert phrases.collocations(blank).count() == 0 and [r.output for r in fill_in_middle(blank).collect()] == ["", ""]
