"""Document fingerprints that add up: a homomorphic multiset hash.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors, each number modulo a power of two. So the order of paragraphs does not
matter, and a paragraph is inserted or deleted by adding or subtracting its vector,
without the rest of the text.

A vector has two parts. Sixteen 32-bit numbers are a hash of the whole paragraph and tell
different documents apart. 128 more 32-bit numbers are sums of +1 and -1 chosen by each pair of
neighbouring words of the paragraph; the angle between two documents' sums estimates how
much of their texts is the same.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from quarry.llm.text_buffers import SegmentHash, TextBlock, mixed, text_blocks

SIGNS, HASHES = 128, 16
BYTES = 4 * (SIGNS + HASHES)


def block_vectors(block: TextBlock) -> np.ndarray:
    """The fingerprints of a block's texts, one row of bytes for each."""
    n, data = len(block), block.data
    signs, sums = np.zeros((n, SIGNS), np.int64), np.zeros((n, HASHES), np.uint32)
    if len(data):
        edges = np.zeros(len(data) + 1, bool)
        edges[block.starts] = True
        hashes = SegmentHash(data)
        begin, end = _runs(data != 10, edges)
        text = np.searchsorted(block.starts, begin, "right") - 1
        whole = data.tobytes()
        seed = np.array([xxhash.xxh64_intdigest(whole[a:b]) for a, b in zip(begin.tolist(), end.tolist())], np.uint64)
        wide = np.stack([mixed(seed + np.uint64(k + 1)) for k in range(HASHES)], axis=1).astype(np.uint32)
        np.add.at(sums, text, wide)
        begin, end = _runs((data != 32) & (data != 10), edges)
        text, line = np.searchsorted(block.starts, begin, "right") - 1, np.searchsorted(np.flatnonzero(data == 10), begin)
        words = hashes.of(begin, end)
        after = np.r_[words[1:], np.uint64(0)] if len(words) else words
        if len(words):
            after[:-1][(line[1:] != line[:-1]) | (text[1:] != text[:-1])] = 0
            pairs = mixed(words * np.uint64(3) + after)
            bits = np.unpackbits(np.stack([mixed(pairs + np.uint64(k + 1)) for k in range(SIGNS // 64)], axis=1).view(np.uint8), axis=1)
            heads = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
            signs[text[heads]] = 2 * np.add.reduceat(bits, heads, axis=0, dtype=np.int64) - np.diff(np.r_[heads, len(text)])[:, None]
    return _packed(signs, sums)


def _packed(signs: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Rows of bytes: small numbers of either sign as small ones without, and all their first
    bytes before all second ones, so that stored fingerprints compress well."""
    signs = signs.astype("<i4")
    small = ((signs << 1) ^ (signs >> 31)).astype("<u4")
    planes = small.view(np.uint8).reshape(len(signs), SIGNS, 4).transpose(0, 2, 1).reshape(len(signs), -1)
    return np.c_[planes, np.ascontiguousarray(sums.astype("<u4")).view(np.uint8)]


def _runs(inside: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    padded = np.r_[False, inside, False]
    return np.flatnonzero(padded[1:] & (~padded[:-1] | edges)), np.flatnonzero(padded[:-1] & (~padded[1:] | edges))


def text_fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprints of texts. Paragraphs are a text's lines; empty ones do not count, and a
    null or empty text has the fingerprint of no paragraph at all."""
    found = [base64.b64encode(row.tobytes()).decode() for block in text_blocks(texts) for row in block_vectors(block)]
    return pa.array(found, pa.string())


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """:func:`text_fingerprints` as a column function."""
    return text_fingerprints(text)


@F.arrow_udf(StringType())
def with_paragraphs(document: pa.Array, added: pa.Array) -> pa.Array:
    """The fingerprint of a document after paragraphs with the fingerprint ``added`` came in."""
    return _combined(document, added, 1)


@F.arrow_udf(StringType())
def without_paragraphs(document: pa.Array, removed: pa.Array) -> pa.Array:
    """The fingerprint of a document after its paragraphs with the fingerprint ``removed`` went."""
    return _combined(document, removed, -1)


def text_likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """How much of two documents is the same, from 0 to 1, judged by their fingerprints.
    Equal fingerprints give 1; a null gives null."""
    (a, a_hash), (b, b_hash) = (_numbers(x) for x in (one, other))
    a, b = a.astype(float), b.astype(float)
    size = np.sqrt((a**2).sum(axis=1) * (b**2).sum(axis=1))
    angle = np.clip((a * b).sum(axis=1) / np.maximum(size, 1), 0, 1)
    equal = (a == b).all(axis=1) & (a_hash == b_hash).all(axis=1)
    missing = np.array([x is None or y is None for x, y in zip(one.to_pylist(), other.to_pylist())], bool)
    return pa.array(np.where(equal, 1.0, angle), mask=missing)


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """:func:`text_likeness` as a column function."""
    return text_likeness(one, other)


def _numbers(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = b"".join(bytes(BYTES) if x is None else base64.b64decode(x) for x in prints.to_pylist())
    rows = np.frombuffer(raw, np.uint8).reshape(-1, BYTES)
    small = np.ascontiguousarray(rows[:, : 4 * SIGNS].reshape(-1, 4, SIGNS).transpose(0, 2, 1)).view("<u4")[:, :, 0]
    signs = (small >> 1).astype("<i4") ^ -(small & 1).astype("<i4")
    return signs, rows[:, 4 * SIGNS :].copy().view("<u4")


def _combined(one: pa.Array, other: pa.Array, sign: int) -> pa.Array:
    (a, a_hash), (b, b_hash) = (_numbers(x) for x in (one, other))
    rows = _packed(a.astype(np.int64) + sign * b.astype(np.int64), a_hash.astype(np.int64) + sign * b_hash.astype(np.int64))
    return pa.array([base64.b64encode(row.tobytes()).decode() for row in rows], pa.string())
