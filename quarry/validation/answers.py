"""Tolerant comparison of query answers.

Rows of two answers are paired by key columns (null-safe), and each non-key
cell is judged by the class of its column:

* ``str``, ``cnt``, ``int``: equal (text after trimming trailing spaces);
* ``num``: equal after rounding both to two decimals;
* ``sum``: at most 100 apart after rounding;
* ``avg``: at most 1% of the expected value apart after rounding;
* ``rat``: at most 1 apart after rounding.

Unlike a positional comparison, an unmatched row is reported (``missing`` or
``extra``) instead of stopping the comparison.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import union_all
from quarry.validation.checks import key_text

TEXT_CLASSES = ("str",)
EXACT_CLASSES = ("cnt", "int")
NUMERIC_CLASSES = ("num", "sum", "avg", "rat")


def passes(cls: str, e: Column, a: Column) -> Column:
    """Whether an actual value meets an expected one by its tolerance class."""
    both_null = e.isNull() & a.isNull()
    if cls in TEXT_CLASSES:
        same = F.rtrim(e.cast("string")) == F.rtrim(a.cast("string"))
    elif cls in EXACT_CLASSES:
        same = e == a
    elif cls in NUMERIC_CLASSES:
        er = F.round(e.cast("decimal(38,10)"), 2)
        ar = F.round(a.cast("decimal(38,10)"), 2)
        diff = F.abs(ar - er)
        if cls == "num":
            same = er == ar
        elif cls == "sum":
            same = diff <= F.lit(Decimal(100))
        elif cls == "avg":
            same = diff <= F.abs(er) * F.lit(Decimal("0.01"))
        else:
            same = diff <= F.lit(Decimal(1))
    else:
        raise ValueError(f"unknown tolerance class {cls!r}")
    return both_null | F.coalesce(same, F.lit(False))


def diff(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    classes: Mapping[str, str],
) -> DataFrame:
    """Failing cells and unmatched rows:
    ``key_text, column_name, expected, actual, verdict``."""
    values = [c for c in expected.columns if c not in keys]
    e = expected.select(
        *[F.col(k).alias(f"ek_{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(f"e_{c}") for c in values],
        F.lit(True).alias("__e"),
    )
    a = actual.select(
        *[F.col(k).alias(f"ak_{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(f"a_{c}") for c in values],
        F.lit(True).alias("__a"),
    )
    cond = None
    for i, k in enumerate(keys):
        cls = classes.get(k, "str")
        if cls in TEXT_CLASSES:
            eq = F.rtrim(F.col(f"ek_{i}").cast("string")).eqNullSafe(F.rtrim(F.col(f"ak_{i}").cast("string")))
        else:
            eq = F.col(f"ek_{i}").eqNullSafe(F.col(f"ak_{i}"))
        cond = eq if cond is None else cond & eq
    paired = e.join(a, cond, "full_outer")
    key_cols = [F.coalesce(F.col(f"ek_{i}"), F.col(f"ak_{i}")) for i in range(len(keys))]
    ktext = key_text(key_cols)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"e_{c}").cast("string").alias("expected"),
                F.col(f"a_{c}").cast("string").alias("actual"),
                passes(classes.get(c, "str"), F.col(f"e_{c}"), F.col(f"a_{c}")).alias("ok"),
            )
            for c in values
        ]
    )
    matched = (
        paired.filter(F.col("__e") & F.col("__a"))
        .select(ktext.alias("key_text"), F.inline(cells))
        .filter(~F.col("ok"))
        .select("key_text", "column_name", "expected", "actual", F.lit("mismatch").alias("verdict"))
    )
    unmatched = paired.filter(F.col("__e").isNull() | F.col("__a").isNull()).select(
        ktext.alias("key_text"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("expected"),
        F.lit(None).cast("string").alias("actual"),
        F.when(F.col("__a").isNull(), F.lit("missing")).otherwise(F.lit("extra")).alias("verdict"),
    )
    return matched.unionByName(unmatched)


def diff_all(
    results: Mapping[str, DataFrame], keys: Sequence[str], classes: Mapping[str, str]
) -> DataFrame:
    """Mismatch counts for every unordered pair of named answers:
    ``result_a, result_b, mismatches`` with ``result_a < result_b``."""
    names = sorted(results)
    frames = [
        diff(results[x], results[y], keys, classes)
        .agg(F.count(F.lit(1)).alias("mismatches"))
        .select(F.lit(x).alias("result_a"), F.lit(y).alias("result_b"), "mismatches")
        for x, y in combinations(names, 2)
    ]
    return union_all(frames)


PRICING_SUMMARY_CLASSES = {
    "l_returnflag": "str",
    "l_linestatus": "str",
    "sum_qty": "sum",
    "sum_base_price": "sum",
    "sum_disc_price": "sum",
    "sum_charge": "sum",
    "avg_qty": "avg",
    "avg_price": "avg",
    "avg_disc": "avg",
    "count_order": "cnt",
}
"""Tolerance classes of the pricing summary's columns."""
