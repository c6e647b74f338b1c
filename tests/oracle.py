"""Run reference SQL on DuckDB over the same Parquet tables and compare."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", Decimal(v))
    return ("v", v)


def _cell_equal(a, b) -> bool:
    (ka, va), (kb, vb) = _norm(a), _norm(b)
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "f" or kb == "f":
        fa, fb = float(va), float(vb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return va == vb


def rows_equal(a, b) -> bool:
    return len(a) == len(b) and all(_cell_equal(x, y) for x, y in zip(a, b))


def _sort_key(row):
    out = []
    for v in row:
        k, n = _norm(v)
        out.append((n is None, str(type(n)), n if n is not None else 0) if k != "f" else (False, "f", round(n, 6)))
    return out


def assert_same(spark_rows, duck_rows, ordered: bool = True):
    s = [tuple(r) for r in spark_rows]
    d = [tuple(r) for r in duck_rows]
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs duckdb {len(d)}\n{s[:5]}\n{d[:5]}"
    if ordered:
        bad = [(i, x, y) for i, (x, y) in enumerate(zip(s, d)) if not rows_equal(x, y)]
        assert not bad, f"first differing rows: {bad[:3]}"
    else:
        ss, dd = sorted(s, key=_sort_key), sorted(d, key=_sort_key)
        bad = [(x, y) for x, y in zip(ss, dd) if not rows_equal(x, y)]
        assert not bad, f"first differing rows: {bad[:3]}"
