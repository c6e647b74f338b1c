"""Token ids in binary files with a shared compression dictionary.

A file holds the documents of one range of ids, in ascending order. Each document's ids are
compressed on their own, so that one can be read without the others; a zstandard
dictionary trained on sample documents makes up for the little data in each. Layout, all
numbers little-endian:

    magic "QTOK1", bytes per token id (1 byte), SHA-256 of the dictionary (32 bytes),
    one zstandard frame per document,
    index: for each document its id, number of tokens and the end of its frame (3 x 8 bytes),
    number of documents (8 bytes)

Files are written under fresh names in a shared folder. The table of files that
:func:`write_token_files` returns lists only those of successful tasks, so a task that is
run again leaves at most a file that nobody reads.
"""

from __future__ import annotations

import hashlib
import json
import os
import string
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from quarry.llm.stored import stored
from quarry.llm.text_buffers import TextBlock, text_blocks
from quarry.session import new_work_dir

MAGIC = b"QTOK1"
END_ID = 1
DOCUMENTS_PER_FILE = 20_000
#: The dictionary is trained on about so many documents and has at most so many bytes.
SAMPLE_DOCUMENTS = 2_000
DICTIONARY_BYTES = 64 << 10
CACHED_WORDS = 400_000
#: Texts are encoded in blocks of about so many bytes.
ENCODED_BYTES = 8 << 20
#: The preparation of text for which words can be divided before they are encoded.
NORMALIZER = {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
WORD_PARTS = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder as Spark names it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1) if "://" in uri or uri.startswith("file:") else os.path.abspath(uri))


def _class_tables() -> tuple[np.ndarray, np.ndarray]:
    """The class of each ASCII byte, and which pairs of bytes are letters."""
    table = np.full(256, ODD, np.uint8)
    table[0x21:0x7F] = SIGN
    for characters, kind in ((string.ascii_letters, LETTER), (string.digits, DIGIT), (" \n", BLANK)):
        table[list(characters.encode())] = kind
    pairs = np.zeros(1 << 16, bool)
    for c in (*range(0xC0, 0x130), *range(0x131, 0x180), *range(0x400, 0x482), *range(0x48A, 0x500)):
        pairs[int.from_bytes(chr(c).encode())] = chr(c).isalpha()
    return table, pairs


BLANK, LETTER, SIGN, DIGIT, ODD = range(5)
CLASSES, LETTER_PAIRS = _class_tables()
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class WordEncoder:
    """Encodes texts with a tokenizer that treats the words between blanks one by one.

    Each different word of a block of texts is encoded once, and words seen before are
    remembered. If the tokenizer divides words as ``WORD_PARTS`` does, plain words are divided
    first: many words consist of few different parts, and the tokenizer's model encodes many
    parts in one call. Plain are Latin and Cyrillic letters, digits and ASCII signs, for which
    lower case and composed form do not depend on what is beside them. Words with any other
    character, a short form such as "'s" or a token matched as a whole go through the whole
    tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.kind = f"<u{self.width}"
        self.known: dict[str, bytes] = {}
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        spec, suffix = json.loads(self.tokenizer.to_str()), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.model = None
        if suffix and (spec["normalizer"], spec["pre_tokenizer"]) == (NORMALIZER, WORD_PARTS):
            self.model = Tokenizer(self.tokenizer.model)
            self.model.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            self.ends_part = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.ends_part[[i for token, i in self.model.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[bytes]:
        """The ids of each text and the end id, as little-endian numbers of ``width`` bytes."""
        end = np.array([end_id], self.kind).tobytes()
        for block in text_blocks(texts, ENCODED_BYTES):
            if not len(block.data):
                yield from [end] * len(block)
                continue
            starts, data, odd = self._parts(block)
            offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
            parts = pa.StringArray.from_buffers(len(starts), offsets, pa.py_buffer(data)).dictionary_encode()
            places, different = parts.indices.to_numpy(), parts.dictionary.to_pylist()
            whole = np.zeros(len(different), bool)
            whole[places[odd]] = True
            self._learn(different, whole)
            ids = pa.array(map(self.known.__getitem__, different), pa.large_binary()).take(parts.indices)
            ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(starts, block.starts)].tolist()
            content = memoryview(ids.buffers()[2] or b"")
            for a, b in zip(ends, ends[1:]):
                yield bytes(content[a:b]) + end

    def _parts(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where words, parts of plain words and blanks start; the text with plain words in
        lower case; which of the starts are those of words to be encoded whole."""
        data = block.data
        kinds = CLASSES[data]
        high = np.flatnonzero(data[:-1] >= 0xC0)
        letters = high[LETTER_PAIRS[data[high].astype(np.uint16) << 8 | data[high + 1]]]
        kinds[letters] = kinds[letters + 1] = LETTER
        quotes = np.flatnonzero(data[:-1] == ord("'"))
        kinds[quotes[np.isin(LOWER[data[quotes + 1]], list(b"stmdrvl"))]] = ODD
        content = data.tobytes()
        for token in self.special:
            at = content.find(token)
            while at >= 0:
                kinds[at] = ODD
                at = content.find(token, at + 1)
        blank = kinds == BLANK
        words = np.ones(len(data), bool)
        np.not_equal(blank[1:], blank[:-1], out=words[1:])
        words[block.starts[block.starts < len(data)]] = True
        at = np.flatnonzero(words)
        if self.model is None:
            return at, data, ~blank[at]
        whole = np.repeat(np.maximum.reduceat(kinds, at) == ODD, np.diff(at, append=len(data)))
        parts = kinds == DIGIT
        parts[1:] |= kinds[1:] != kinds[:-1]
        at = np.flatnonzero(words | parts & ~whole)
        return at, np.where(whole, data, LOWER[data]), whole[at]

    def _learn(self, different: list[str], whole: np.ndarray) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new: tuple[list[str], list[str]] = ([], [])
        for part, kind in zip(different, whole.tolist()):
            if part not in self.known:
                new[kind].append(part)
        for word, found in zip(new[True], self.tokenizer.encode_batch_fast(new[True], add_special_tokens=False)):
            self.known[word] = np.array(found.ids, self.kind).tobytes()
        blanks = [x for x in new[False] if x[0] in " \n"]
        self.known.update(dict.fromkeys(blanks, b""))
        parts = [x for x in new[False] if x[0] not in " \n"]
        groups = [parts[i : i + 100] for i in range(0, len(parts), 100)]
        if groups:
            for group, found in zip(groups, self.model.encode_batch_fast([" ".join(g).lower() for g in groups], add_special_tokens=False)):
                ids = np.array(found.ids, self.kind)
                ends, content = ((np.flatnonzero(self.ends_part[ids]) + 1) * self.width).tolist(), ids.tobytes()
                self.known.update(zip(group, (content[a:b] for a, b in zip([0, *ends], ends)), strict=True))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def trained_dictionary(df: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> bytes:
    """A zstandard dictionary for the ids of ``df`` (id, text), from a sample chosen by a hash
    of the id. Too little text gives an empty one: frames then use none."""
    share = SAMPLE_DOCUMENTS / max(df.count(), 1)
    sample = df.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * SAMPLE_DOCUMENTS)

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(word_encoder(tokenizer_path).encode(batch.column(1), end_id), pa.binary())], ["ids"])

    samples = [r.ids[: 64 << 10] for r in sample.mapInArrow(ids, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def range_number(df: DataFrame, id_col: str, rows_each: int) -> Column:
    """Numbers ranges of ascending ids that hold about ``rows_each`` rows each."""
    count = -(-df.count() // rows_each)
    cuts = sorted(set(df.approxQuantile(id_col, [i / count for i in range(1, count)], 0.2 / count))) if count > 1 else []
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*(F.lit(int(c)) for c in cuts)), lambda c: c <= F.col(id_col)))


def write_token_files(
    df: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID, documents_per_file: int = DOCUMENTS_PER_FILE
) -> tuple[DataFrame, bytes]:
    """Write every text's ids and ``end_id``; return the table of files (range, path,
    n_documents, n_tokens) and the dictionary.

    Ids are whole numbers that are not null. A null text is written as an empty one, which
    has the end id only. An empty table gives no file.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    dictionary = trained_dictionary(rows, tokenizer_path, end_id)
    file_system(folder)[0].create_dir(file_system(folder)[1], recursive=True)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        packer = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        for batch in batches:
            encoded = encoder.encode(batch.column(1), end_id)
            for at in range(0, len(batch), 500):
                part, ids = batch.slice(at, 500), list(islice(encoded, 500))
                sizes = pa.array([len(x) // encoder.width for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), sizes, pa.array([packer.compress(x) for x in ids], pa.binary())], ["id", "range", "n_tokens", "frame"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, rows = None, []
        for batch in batches:
            for number, key, size, frame in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if out is None or out.range != key:
                    rows += [out.close()] if out else []
                    out = _TokenFile(folder, key, word_encoder(tokenizer_path).width, dictionary)
                out.add(number, size, frame)
        rows += [out.close()] if out else []
        if rows:
            kinds = [("range", pa.int32()), ("path", pa.string()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    frames = rows.withColumn("range", range_number(rows, "id", documents_per_file).cast("int")).mapInArrow(compress, "id bigint, range int, n_tokens bigint, frame binary")
    ordered = frames.select("range", "id", "n_tokens", "frame").repartition("range").sortWithinPartitions("range", "id").select("id", "range", "n_tokens", "frame")
    return stored(ordered.mapInArrow(write, "range int, path string, n_documents bigint, n_tokens bigint"), "token-file-list"), dictionary


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


class _TokenFile:
    def __init__(self, folder: str, number: int, width: int, dictionary: bytes):
        self.range, self.name, self.index, self.tokens = number, f"{folder}/{number:08d}-{uuid.uuid4().hex}.tok", [], 0
        system, path = file_system(self.name)
        self.out = system.open_output_stream(path)
        self.out.write(MAGIC + bytes([width]) + hashlib.sha256(dictionary).digest())

    def add(self, number: int, size: int, frame: bytes) -> None:
        self.out.write(frame)
        self.index.append((number, size, self.out.tell()))
        self.tokens += size

    def close(self) -> dict:
        self.out.write(np.array(self.index, "<i8").tobytes() + struct.pack("<q", len(self.index)))
        self.out.close()
        return {"range": self.range, "path": self.name, "n_documents": len(self.index), "n_tokens": self.tokens}


class TokenReader:
    """Reads documents of one file, any of them without the others."""

    def __init__(self, path: str, dictionary: bytes):
        system, place = file_system(path)
        self.file = system.open_input_file(place)
        head = self.file.read_at(38, 0)
        if head[:5] != MAGIC or head[6:] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is no token file or was written with another dictionary")
        size = self.file.size()
        count = struct.unpack("<q", self.file.read_at(8, size - 8))[0]
        self.index = np.frombuffer(self.file.read_at(24 * count, size - 8 - 24 * count), "<i8").reshape(count, 3)
        self.kind, self.unpacker = f"<u{head[5]}", zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def tokens(self, row: int) -> np.ndarray:
        start = int(self.index[row - 1, 2]) if row else 38
        return np.frombuffer(self.unpacker.decompress(self.file.read_at(int(self.index[row, 2]) - start, start)), self.kind)

    def tokens_of(self, number: int) -> np.ndarray:
        """The ids of the document with this id."""
        row = int(np.searchsorted(self.index[:, 0], number))
        if row == len(self.index) or self.index[row, 0] != number:
            raise KeyError(number)
        return self.tokens(row)


def read_token_files(files: DataFrame, dictionary: bytes, schema: str, each: Callable[[int, int, np.ndarray], tuple]) -> DataFrame:
    """``each(id, start, ids)`` of every document, in files listed by :func:`write_token_files`.
    ``start`` counts the ids of all documents before it."""
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("path", "start")
    names = [x.split()[0] for x in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                reader, rows = TokenReader(path, dictionary), []
                for row, (number, size, _) in enumerate(reader.index.tolist()):
                    rows.append(each(number, start, reader.tokens(row)))
                    start += size
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return files.repartition(max(files.count(), 1), "path").mapInArrow(run, schema)


def document_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back each one's place, size and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files, dictionary = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "tokens"), tokenizer)

    def summary(number: int, start: int, ids: np.ndarray) -> tuple:
        return number, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())

    return read_token_files(files, dictionary, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint", summary)
