"""Jobs over a folder of documents against plain Python over the same texts."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import regex
import xxhash
from tokenizers import Tokenizer

from quarry.llm.decontamination import contained_items_job
from quarry.llm.languages import document_languages_job
from quarry.llm.licenses import document_licenses_job
from quarry.llm.quality import document_quality_job
from quarry.llm.repeated_passages import repeated_passages_job
from quarry.llm.secrets import document_secrets_job
from quarry.llm.simhash import near_duplicate_classes_job
from quarry.llm.subwords import document_segmentations_job
from quarry.llm.token_files import document_tokens_job

LOWER = {65 + i: 97 + i for i in range(26)}
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
SECRETS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def results(job, spark, folder) -> dict:
    rows = job(spark, folder).collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_licenses(spark, folder, texts):
    found = results(document_licenses_job, spark, folder)
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        places = [(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + p.count(" ") + 1] == p.split()]
        starts, labels, r = [k for k, _ in places], sorted({x for _, x in places}), found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(labels) and set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_secrets(spark, folder, texts):
    found = results(document_secrets_job, spark, folder)
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = {k: [m.span() for m in p.finditer(text) if len(m[group]) >= least] for k, (p, group, least) in SECRETS.items()}
        said = [f"{kind}:{a}:{b}" for a, _, kind, b in sorted((a, n, kind, b) for n, kind in enumerate(SECRETS) for a, b in spans[kind])]
        r = found[i]
        assert [r.n_assign, r.n_access, r.n_hex] == [len(x) for x in spans.values()]
        assert r.base_sha256 == sha(",".join(said)) and set(said) <= set(r.spans.split(",")) | {""}


def fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles], np.uint64)
    return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))


def test_near_duplicate_classes(spark, folder, texts):
    ids, prints = list(texts), np.array([fingerprint(x) for x in texts.values()], np.uint64)
    linked = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 3) for p in prints]
    least = np.arange(len(ids))
    while (lower := np.array([least[x].min() for x in linked])).tolist() != least.tolist():
        least = lower
    found = results(near_duplicate_classes_job, spark, folder)
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{p:016x}", ids[k]) for i, p, k in zip(ids, prints.tolist(), least)}


def test_repeated_passages(spark, folder, texts):
    expected, seen = {}, set()
    for i, text in texts.items():
        data = text.encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for k in (k for k, x in enumerate(strings) if x in seen):
            gone[k : k + 50] = True
        seen.update(strings)
        kept = np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes()
        expected[i] = len(data), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), sha(kept)
    found = results(repeated_passages_job, spark, folder)
    assert {i: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for i, r in found.items()} == expected


def test_tokens(spark, folder, texts):
    tokenizer, place, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0, {}
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        expected[i] = place, len(ids), zlib.crc32(ids.tobytes())
        place += len(ids)
    assert {i: (r.start, r.n_tokens, r.ids_crc32) for i, r in results(document_tokens_job, spark, folder).items()} == expected


def test_segmentations(spark, folder, texts):
    found = defaultdict(list)
    for r in document_segmentations_job(spark, folder).collect():
        found[r.doc_id].append(r)
    assert found.keys() == texts.keys()
    for i, rows in found.items():
        assert {r.decoded_sha256 for r in rows} == {sha(texts[i].replace("▁", " "))}
        assert len({tuple(r.pieces) for r in rows}) == len(rows) == (2 if len(texts[i]) > 1 else len(rows))
        assert all(r.log_prob <= 0 and 0 <= r.inclusion <= 1 for r in rows)


def shingles(text: str | None) -> set[str]:
    words = regex.sub(r"[^\p{L}\p{M}\p{N}]+", " ", (text or "").lower()).split()
    return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}


def test_contained_items(spark, folder, texts):
    items = {r.item_id: shingles(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    expected = {}
    for i, text in texts.items():
        own = shingles(text)
        expected |= {(i, item): len(x & own) / len(x) for item, x in items.items() if x and len(x & own) >= 0.8 * len(x)}
    assert {(r.doc_id, r.item_id): r.containment for r in contained_items_job(spark, folder).collect()} == pytest.approx(expected)


def test_languages(spark, folder, texts):
    languages = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    found = results(document_languages_job, spark, folder)
    assert found.keys() == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 for i, r in found.items())
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {i for i, x in texts.items() if not regex.search(r"\p{L}", x)}
    assert np.mean([r.lang_pred == languages[i] for i, r in found.items() if r.held_out and languages[i] and texts[i]]) > 0.95


def test_quality(spark, folder, texts):
    found = results(document_quality_job, spark, folder)
    assert found.keys() == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for i, r in found.items())
