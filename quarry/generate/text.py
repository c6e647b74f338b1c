"""Reproducible filler text for generated comment and address columns.

Text follows a small grammar: a repeating sentence shape of adjective,
noun, auxiliary, verb, adverb, preposition, adjective, noun and terminator,
each word chosen by a 64-bit hash of (row key, seed, position). The length
target is drawn per row between ``0.4`` and ``1.6`` times the average
length, and the text is the shortest run of whole words reaching it, so it
never cuts a word and never exceeds the upper bound. The same key and seed
give the same text at any parallelism.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOUNS = (
    "orders", "parcels", "pallets", "crates", "shipments", "invoices", "routes", "lanes", "docks",
    "trucks", "claims", "records", "notes", "goods", "boxes", "payments", "deposits", "accounts",
    "requests", "packages", "returns", "carriers", "depots", "manifests",
)
VERBS = (
    "haul", "ship", "load", "sort", "print", "follow", "check", "move", "wake", "deliver", "arrive",
    "stack", "carry", "grow", "wait", "cross", "hold", "nag", "detect", "settle",
)
ADJECTIVES = (
    "quick", "heavy", "large", "small", "fresh", "final", "regular", "special", "pending", "rare",
    "quiet", "bright", "careful", "common", "major", "minor", "early", "late", "urgent", "bold",
)
ADVERBS = (
    "quickly", "slowly", "carefully", "firmly", "gently", "closely", "rarely", "promptly", "boldly",
    "finally", "often", "quietly",
)
PREPOSITIONS = (
    "above", "across", "after", "among", "around", "beside", "despite", "during", "into", "near",
    "toward", "under", "without", "along", "beyond",
)
AUXILIARIES = ("can", "may", "might", "must", "should", "will", "would", "could")
TERMINATORS = (".", ";", ":", "!", "?", "--")

SENTENCE = (ADJECTIVES, NOUNS, AUXILIARIES, VERBS, ADVERBS, PREPOSITIONS, ADJECTIVES, NOUNS, TERMINATORS)
"""Word lists in sentence order."""

LOW, HIGH = 0.4, 1.6


def _vocabulary():
    words, offsets, sizes = [], [], []
    for part in SENTENCE:
        offsets.append(len(words))
        sizes.append(len(part))
        words.extend(part)
    return words, offsets, sizes


_WORDS, _OFFSETS, _SIZES = _vocabulary()
_LONGEST = max(len(w) for w in _WORDS)
_AVG_TOKEN = sum(min(len(w) for w in part) + 1 for part in SENTENCE) / len(SENTENCE)
_VOCABULARY = " ".join(_WORDS)
"""All words in one string; split once into a constant array."""
_PER_HASH = 4
"""Words chosen by one 64-bit hash, 16 bits each."""


def filler_text(key: Column, seed: int, lo: int, hi: int) -> Column:
    """Grammar-shaped text of ``lo`` to ``hi`` characters for the row ``key``.

    Enough words for ``hi`` characters are joined, and the text is cut at the
    first space at or after the drawn target length, so only whole words
    remain. Word choices come 16 bits at a time from 64-bit hashes of
    (key, seed, group); everything is a plain column expression.
    """
    top = max(lo, hi - _LONGEST)
    target = F.lit(lo) + F.pmod(F.xxhash64(key, F.lit(seed), F.lit(-1)), F.lit(top - lo + 1))
    count = int(math.ceil(hi / _AVG_TOKEN)) + 2
    words = F.split(F.lit(_VOCABULARY), " ", -1)
    hashes = [F.xxhash64(key, F.lit(seed), F.lit(g)) for g in range((count + _PER_HASH - 1) // _PER_HASH)]
    tokens = []
    for j in range(count):
        part = j % len(SENTENCE)
        bits = F.shiftright(hashes[j // _PER_HASH], 16 * (j % _PER_HASH)).bitwiseAND(F.lit(0xFFFF))
        pick = F.pmod(bits, F.lit(_SIZES[part]))
        tokens.append(F.element_at(words, (pick + F.lit(_OFFSETS[part] + 1)).cast("int")))
    text = F.concat_ws(" ", *tokens)
    cut = F.call_function("locate", F.lit(" "), text, (target + F.lit(1)).cast("int"))
    return F.when(cut > 0, F.substring(text, F.lit(1), cut - F.lit(1))).otherwise(text)


def with_text(df: DataFrame, key: str, avg_len: int, seed: int, name: str = "filler") -> DataFrame:
    """``df`` with a filler column of ``floor(0.4 × avg)`` to
    ``floor(1.6 × avg)`` characters drawn from ``key``."""
    lo, hi = int(math.floor(LOW * avg_len)), int(math.floor(HIGH * avg_len))
    return df.withColumn(name, filler_text(F.col(key), seed, lo, hi))
