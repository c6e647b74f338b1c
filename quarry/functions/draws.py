"""Keyed random draws as column expressions.

Every generated attribute has its own Park–Miller stream: draw ``n`` of the
stream with seed ``z`` is ``x_n = z × 16807^n mod (2^31 − 1)``, and a value in
``lo..hi`` is ``lo + floor(x_n ÷ 2147483647.0 × (hi − lo + 1))``. Each row
uses a fixed budget of draws per stream, so draw ``j`` of row ``i`` is
``n = (i − 1) × budget + j``.

Because ``16807^n`` does not depend on the seed, a row first computes
``P = 16807^((i − 1) × budget)`` once (a product of power tables indexed by
the exponent's hexadecimal digits, reduced after each step), and draw ``j``
of any stream is then
``(z × 16807^j mod M) × P mod M``, where the first factor is a constant.
Every step is a 64-bit integer product of two values below 2^31, so it
stays exact, and the whole draw is a handful of built-in expressions inside
whole-stage code generation. Draws depend only on the row number, never on
partitioning, so any split of the rows gives the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MODULUS = 2147483647
MULTIPLIER = 16807
DIGIT_BITS = 4
TABLE_DIGITS = 8
"""Power tables cover exponents below 2^32, one table per hexadecimal digit."""


def _power_tables() -> list[list[int]]:
    size = 1 << DIGIT_BITS
    return [
        [pow(MULTIPLIER, v << (DIGIT_BITS * b), MODULUS) for v in range(size)] for b in range(TABLE_DIGITS)
    ]


_TABLES = _power_tables()


def jump(n: Column) -> Column:
    """``16807^n mod (2^31 − 1)`` for a non-negative long exponent ``n``.

    Powers repeat after 2^31 − 2 steps, so that much of the exponent decides.
    """
    acc, n = None, n % F.lit(MODULUS - 1)
    mask = (1 << DIGIT_BITS) - 1
    for b, table in enumerate(_TABLES):
        digit = F.shiftright(n, DIGIT_BITS * b).bitwiseAND(F.lit(mask))
        factor = F.element_at(F.array(*[F.lit(v).cast("long") for v in table]), (digit + 1).cast("int"))
        acc = factor if acc is None else (acc * factor) % F.lit(MODULUS)
    return acc


def row_power(row: Column, budget: int) -> Column:
    """``P`` of a 1-based row for a stream with ``budget`` draws per row."""
    return jump((row - F.lit(1)) * F.lit(budget))


def stream_constant(seed: int, j: int) -> int:
    return (seed * pow(MULTIPLIER, j, MODULUS)) % MODULUS


def value(power: Column, seed: int, j: int) -> Column:
    """``x_n`` of draw ``j`` in the row whose power is ``power``."""
    return (F.lit(stream_constant(seed, j)).cast("long") * power) % F.lit(MODULUS)


def value_at(power: Column, seed: int, j: Column, max_j: int) -> Column:
    """``x_n`` of a draw whose index ``j`` (1..max_j) is itself a column."""
    consts = F.array(*[F.lit(stream_constant(seed, k)).cast("long") for k in range(1, max_j + 1)])
    return (F.element_at(consts, j.cast("int")) * power) % F.lit(MODULUS)


def uniform(x: Column, lo: int | Column, hi: int | Column) -> Column:
    """``lo + floor(x ÷ 2147483647.0 × (hi − lo + 1))`` as a long."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    span = (hi_c - lo_c + F.lit(1)).cast("double")
    return lo_c.cast("long") + F.floor(x.cast("double") / F.lit(float(MODULUS)) * span).cast("long")


def pick(x: Column, values: Sequence[str], weights: Sequence[int] | None = None) -> Column:
    """A weighted pick: ``d = 1 + floor(x ÷ M × W)`` for total weight ``W``,
    and the first value whose running weight sum reaches ``d``."""
    weights = list(weights) if weights is not None else [1] * len(values)
    d = uniform(x, 1, sum(weights))
    if all(w == 1 for w in weights):
        return F.element_at(F.array(*[F.lit(v) for v in values]), d.cast("int"))
    out = None
    running = 0
    for v, w in zip(values, weights):
        running += w
        out = F.when(d <= running, F.lit(v)) if out is None else out.when(d <= running, F.lit(v))
    return out


def keyed_value(key: Column, seed: int) -> Column:
    """``seed × 16807^key mod M``: a draw addressed by a key rather than a row."""
    return (F.lit(seed).cast("long") * jump(key)) % F.lit(MODULUS)
