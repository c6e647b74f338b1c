"""Language and quality models on held-out texts; exact round trips of tokens and pieces."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import languages
from quarry.llm.fingerprints import fingerprint, likeness, with_paragraphs, without_paragraphs
from quarry.llm.languages import identify_languages, in_known_language, learn_filters
from quarry.llm.quality import document_quality_job, learn_quality, quality_scores
from quarry.llm.subwords import Lattice, decode_pieces, piece_model_path, sample_segmentations, sampled_paths, vocabulary
from quarry.llm.token_files import TokenReader, WordEncoder, read_token_files, write_token_files
from quarry.session import new_work_dir

ODD = [(1, "Hello  the world\n x é😀 ▁", "en"), (2, None, None), (3, "", "en"), (4, "a", None), (7, "word " * 5000 + "x" * 3000, "en"), (9, "123 ...", None)]


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, lang string")


def test_languages_of_held_out_texts(spark, sf001, odd_rows):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    filters = learn_filters(documents.where("doc_id % 5 > 0"))
    predicted = {r.id: r.lang_pred for r in identify_languages(documents.where("doc_id % 5 = 0"), filters).collect()}
    actual = {r.doc_id: r.lang for r in documents.where("doc_id % 5 = 0").select("doc_id", "lang").collect()}
    assert np.mean([predicted[i] == lang for i, lang in actual.items()]) > 0.97
    odd = {r.id: (r.lang_pred, r.score) for r in identify_languages(odd_rows, filters).collect()}
    assert odd[2] == odd[3] == odd[9] == ("und", 0.0) and odd[1][0] != "und"
    assert {r.doc_id for r in in_known_language(odd_rows, filters).collect()} <= {1, 4, 7}
    assert learn_filters(odd_rows.limit(0)) is None and identify_languages(odd_rows, None).where("lang_pred = 'und'").count() == len(ODD)


def test_texts_in_other_languages_go(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    filters = learn_filters(documents.where("doc_id % 5 > 0"))
    held_out = documents.where("doc_id % 5 = 0 and length(text) > 300")
    clean = [r.text for r in held_out.select("lang", "text").dropDuplicates(["lang"]).collect()]
    known = [*(x[:300] for x in clean), *(x[100:130] for x in clean), " ".join(x[:200] for x in clean)]
    other = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
    ]
    rows = spark.createDataFrame(list(enumerate(known + other)), "doc_id long, text string")
    assert {r.doc_id for r in in_known_language(rows, filters).collect()} == set(range(len(known)))


def test_copies_of_a_text_count_once_in_learning(spark):
    words = {"en": "the house on this hill was white", "de": "das haus auf diesem berg war klein"}
    texts = [(lang, f"{w} {w[i:]}") for lang, w in words.items() for i in range(20)]
    once = spark.createDataFrame(texts, "lang string, text string")
    often = once.withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(F.length("text") % 2 == 0, 3000).otherwise(1000)))).drop("copy")
    a, b = learn_filters(once, texts_per_language=20), learn_filters(often, texts_per_language=20)
    assert sorted(a.languages) == sorted(b.languages) and a.slots.any()
    order = [b.languages.index(x) for x in a.languages]
    for i, k in enumerate(order):
        assert np.array_equal(a.slots[0] >> np.uint64(i) & np.uint64(1), b.slots[0] >> np.uint64(k) & np.uint64(1))


def test_quality_of_held_out_texts(spark, sf001, odd_rows):
    scores = document_quality_job(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scores]) > 0.95
    model = learn_quality(odd_rows, odd_rows.limit(0).selectExpr("doc_id", "1 as quality"))
    assert {r.score for r in quality_scores(odd_rows, model).collect()} == {0.5}


def test_fingerprints_add_up(spark):
    a, b, c = "the first paragraph of it", "a second one follows here", "and a third ends the text"
    rows = spark.createDataFrame([("\n".join((a, b, c)), "\n".join((c, a, b)), "\n".join((a, c)), b, None, "")], "x string, y string, z string, b string, n string, e string")
    p = {k: fingerprint(k) for k in rows.columns}
    r = rows.select(
        (p["x"] == p["y"]).alias("order"), (with_paragraphs(p["z"], p["b"]) == p["x"]).alias("added"), (without_paragraphs(p["x"], p["b"]) == p["z"]).alias("removed"),
        (p["n"] == p["e"]).alias("empty"), (p["x"] == p["z"]).alias("other"), likeness(p["x"], p["z"]).alias("near"), likeness(p["x"], p["e"]).alias("far"), likeness(p["n"], p["e"]).alias("same"),
    ).first()
    assert r.order and r.added and r.removed and r.empty and not r.other
    assert 0.5 < r.near < 1 and r.far == 0 and r.same == 1


def test_token_files_round_trip(spark, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files, dictionary = write_token_files(odd_rows, new_work_dir(spark, "tokens"), path, documents_per_file=2)
    found = read_token_files(files, dictionary, "id bigint, start bigint, ids array<bigint>", lambda i, start, ids: (i, start, ids.astype(np.int64).tolist()))
    found, place, tokenizer = {r.id: r for r in found.collect()}, 0, Tokenizer.from_file(path)
    for number, text, _ in ODD:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[number].ids, found[number].start) == (ids, place)
        place += len(ids)
    file = files.orderBy("range").first()
    assert TokenReader(file.path, dictionary).tokens_of(1).tolist() == found[1].ids
    with pytest.raises(ValueError):
        TokenReader(file.path, b"another")
    assert write_token_files(odd_rows.limit(0), new_work_dir(spark, "tokens"), path)[0].count() == 0


def test_words_are_encoded_as_the_tokenizer_does():
    # Random characters, made up for this test.
    path, draw = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(1)
    pools = ["'strevmldSTREVMLD.1<> \n", "aZ9éÉİßſÆ×÷Жй҂Σς\u0301\u0308\u00a0\t\r中ª²“”… '.<|"]
    texts = ["".join(draw.choices(pool, k=draw.randrange(30))) for pool in pools for _ in range(5000)]
    texts += ["", "a<|endoftext|>b <|ENDOFTEXT|>", "it'", "s", "l'", "l</w>", ""]
    expected = [[*x.ids, 1] for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u2").tolist() for x in WordEncoder(path).encode(pa.array(texts), 1)] == expected


def test_words_of_few_parts_are_not_encoded_one_by_one():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    names = ["north", "south", "east", "west", "hill", "river", "lake", "wood", "stone", "field"]
    words = [f"{a}-{b}_{c}" for a in names for b in names for c in names]
    ids = next(encoder.encode(pa.array([" ".join(words)]), 1))
    assert np.frombuffer(ids, "<u2").tolist() == [*encoder.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, 1]
    assert len(encoder.known) == len(names) + len("-_ ")


def test_segmentations_decode_to_the_text(spark, odd_rows):
    found = sample_segmentations(odd_rows, piece_model_path(), samples=3)
    rows = decode_pieces(found, piece_model_path()).collect()
    texts = {i: (t or "").replace("▁", " ") for i, t, _ in ODD}
    assert all(r.decoded == texts[r.id] for r in rows)
    by_id = {i: [tuple(r.pieces) for r in rows if r.id == i] for i in texts}
    assert all(len(set(x)) == len(x) for x in by_id.values())
    assert {i: len(x) for i, x in by_id.items()} == {1: 3, 2: 1, 3: 1, 4: 2, 7: 3, 9: 3}
    again = sample_segmentations(odd_rows.orderBy("text").coalesce(1), piece_model_path(), samples=3).collect()
    assert {(r.id, r.sample, tuple(r.pieces)) for r in again} == {(r.id, r.sample, tuple(r.pieces)) for r in rows}


def test_segmentations_follow_their_probabilities():
    words, n = vocabulary(piece_model_path()), 20_000
    lattice = Lattice(words, words.normalized(["the in"] * n))
    rounds, left_out = sampled_paths(lattice, np.arange(n, dtype=np.uint64) * np.uint64(7919), 2)
    drawn, estimate = Counter(), Counter()
    for number, (text, edges, counts, log_path) in enumerate(rounds):
        ends = np.r_[0, np.cumsum(counts)]
        for i, log in enumerate(log_path):
            path = tuple(lattice.piece[edges[ends[i] : ends[i + 1]]].tolist())
            drawn[path] += number == 0
            estimate[path, round(float(np.exp(log)), 6)] += np.exp(log) / -np.expm1(-np.exp(log - left_out[text[i]])) / n
    for (path, chance), value in estimate.items():
        if chance > 0.01:
            assert abs(drawn[path] / n - chance) < 0.01 and abs(value - chance) < 0.02


def test_rows_in_known_languages_come_in_small_blocks():
    words = ["known words " * 2000, "zzqx vvkj " * 2000]
    grams = np.unique(np.concatenate([languages.ngrams(np.frombuffer(words[0].encode(), np.uint8), np.array([0, 24000]), n)[0] for n in languages.LENGTHS]))
    filters = languages.LanguageFilters.of(["en"], grams, np.zeros(len(grams), np.int64))
    texts = pa.array([words[i % 2] for i in range(100)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), texts, texts], ["id", "text", "lower"])
    found = list(languages._covered_rows(batch, filters, 0.55))
    assert [i for part in found for i in part.column("id").to_pylist()] == list(range(0, 100, 2))
    assert len(found) > 5 and max(sum(map(len, part.column("text").to_pylist())) for part in found) <= languages.BLOCK_BYTES
