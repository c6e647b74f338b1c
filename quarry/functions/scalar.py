"""Scalar column expressions.

Money stays ``decimal`` end to end: sums of products are exact, and ratios
and averages are formed from exact sums only at the very end.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | _dt.date) -> _dt.date:
    """Parse an ISO ``yyyy-mm-dd`` parameter into a date."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def net_price(price: str | Column = "l_extendedprice", discount: str | Column = "l_discount") -> Column:
    """Discounted price ``price × (1 − discount)``, exact in decimal."""
    return _col(price) * (F.lit(1) - _col(discount))


def charge(
    price: str | Column = "l_extendedprice",
    discount: str | Column = "l_discount",
    tax: str | Column = "l_tax",
) -> Column:
    """Discounted price with tax, ``price × (1 − discount) × (1 + tax)``."""
    return net_price(price, discount) * (F.lit(1) + _col(tax))


def shift_date(date: str | _dt.date, n: int, unit: str = "day") -> Column:
    """A date literal moved by ``n`` days, months or years."""
    d = F.lit(as_date(date))
    if unit in ("day", "days"):
        return F.date_add(d, n)
    if unit in ("month", "months"):
        return F.add_months(d, n)
    if unit in ("year", "years"):
        return F.add_months(d, 12 * n)
    raise ValueError(f"unknown interval unit {unit!r}")


def in_period(col: str | Column, start: str | _dt.date, n: int, unit: str) -> Column:
    """``start <= col < start + n unit``: a period that includes its first day
    and excludes its end."""
    c = _col(col)
    return (c >= F.lit(as_date(start))) & (c < shift_date(start, n, unit))


def extract_year(col: str | Column) -> Column:
    return F.year(_col(col))


def substring_from(col: str | Column, start: int, length: int) -> Column:
    """Substring counted from 1, as in SQL."""
    return F.substring(_col(col), start, length)


def _like_escape(word: str) -> str:
    return word.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def contains_in_order(col: str | Column, *words: str) -> Column:
    """True when the words occur in this order (``LIKE '%w1%w2%'``), case
    sensitive; null for a null value."""
    pattern = "%" + "%".join(_like_escape(w) for w in words) + "%"
    return _col(col).like(pattern)


def decode(value: str | Column, pairs: Sequence[tuple[object, object]], default: object = None) -> Column:
    """Value lookup with a default: the SQL ``decode(x, k1, v1, …, default)``."""
    args: list[Column] = [_col(value)]
    for key, result in pairs:
        args.append(F.lit(key))
        args.append(result if isinstance(result, Column) else F.lit(result))
    if default is not None:
        args.append(default if isinstance(default, Column) else F.lit(default))
    return F.call_function("decode", *args)


def exact_ratio(numerator: str | Column, denominator: str | Column, scale: float = 1.0) -> Column:
    """``scale × numerator ÷ denominator`` as a double, from exact sums.

    The division happens once, in double precision, on the exact decimal sums;
    a zero or null denominator gives null instead of an error.
    """
    num = _col(numerator).cast("double")
    if scale != 1.0:
        num = num * F.lit(float(scale))
    return F.try_divide(num, _col(denominator).cast("double"))
