"""The table bundle every query and job works on.

``Tables.load(spark, folder)`` opens the decision-support tables stored as
``<folder>/<name>.parquet``. Reading is lazy: nothing is scanned until a query
runs, and Catalyst pushes each query's filters and column selection into the
Parquet scans.

Order and line tables can hold exact repeated rows (a chunk loaded twice).
Queries count such rows once; :meth:`Tables.distinct` removes the copies by
the columns that identify a row, after the caller's filters and projection,
so only the needed columns are shuffled and the dedup aggregate combines
copies map-side before the exchange.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from quarry.schema import ALL_SPECS, COPY_KEYS

TABLE_NAMES = (
    "dss_region",
    "dss_nation",
    "dss_supplier",
    "dss_customer",
    "dss_part",
    "dss_partsupp",
    "dss_orders",
    "dss_lineitem",
)
REFRESH_NAMES = ("dss_new_orders", "dss_new_lineitem", "dss_delete_keys")


class Tables:
    """A named set of DataFrames, one per table."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame], copy_free: Iterable[str] = ()):
        self.spark = spark
        self._frames = dict(frames)
        self._copy_free = frozenset(copy_free)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, names: Iterable[str] | None = None) -> "Tables":
        folder = folder.rstrip("/")
        wanted = tuple(names) if names is not None else TABLE_NAMES + REFRESH_NAMES
        frames = {}
        for name in wanted:
            reader = spark.read
            spec = ALL_SPECS.get(name)
            if spec is not None:
                reader = reader.schema(spec.struct())
            frames[name] = _LazyFrame(reader, f"{folder}/{name}.parquet")
        return cls(spark, frames)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, frames)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, merged, self._copy_free - frames.keys())

    def free_of_copies(self, *names: str) -> "Tables":
        """The same tables, of which those named are known to hold no repeated rows, as when
        the copies were removed before they were stored: :meth:`distinct` only projects them."""
        return Tables(self.spark, self._frames, self._copy_free.union(names))

    def names(self) -> list[str]:
        return list(self._frames)

    def __getitem__(self, name: str) -> DataFrame:
        frame = self._frames[name]
        if isinstance(frame, _LazyFrame):
            frame = frame.open()
            self._frames[name] = frame
        return frame

    def __contains__(self, name: str) -> bool:
        return name in self._frames

    # Short names used throughout the queries.
    region = property(lambda self: self["dss_region"])
    nation = property(lambda self: self["dss_nation"])
    supplier = property(lambda self: self["dss_supplier"])
    customer = property(lambda self: self["dss_customer"])
    part = property(lambda self: self["dss_part"])
    partsupp = property(lambda self: self["dss_partsupp"])
    orders = property(lambda self: self["dss_orders"])
    lineitem = property(lambda self: self["dss_lineitem"])

    def distinct(
        self,
        name: str,
        columns: Iterable[str | Column] | None = None,
        where: Column | None = None,
        among: tuple[DataFrame, Column] | None = None,
    ) -> DataFrame:
        """Rows of ``name`` with exact copies counted once.

        ``where`` filters before the dedup so it reaches the scan; ``columns``
        are the columns the caller needs (the row's identifying columns are
        always kept). Copies share every value, so filtering or projecting
        before removing them gives the same rows as doing it after. So does
        ``among``, which keeps rows with a partner in another table: the pair of
        that table and the join condition.
        """
        df = self[name]
        if where is not None:
            df = df.filter(where)
        if among is not None:
            df = df.join(*among, "left_semi")
        return distinct_rows(df, COPY_KEYS.get(name, ()), columns, has_copies=name not in self._copy_free)


def distinct_rows(
    df: DataFrame, keys: Iterable[str], columns: Iterable[str | Column] | None = None, has_copies: bool = True
) -> DataFrame:
    """Remove exact copies from ``df``, given columns that identify a row.

    The projection keeps the identifying columns, so two projected rows are
    equal exactly when they come from copies of one row; a distinct over all
    projected columns then removes the copies. It plans as a hash aggregate
    with no aggregate buffers, combined map-side before the shuffle. With no
    identifying columns, or without ``has_copies``, the table holds no copies and
    is returned as it is (projected).
    """
    keys = list(keys)
    if columns is not None:
        cols = list(columns)
        names = [c for c in cols if isinstance(c, str)]
        df = df.select(*[k for k in keys if k not in names], *cols)
    return df.distinct() if keys and has_copies else df


class _LazyFrame:
    def __init__(self, reader, path: str):
        self.reader = reader
        self.path = path

    def open(self) -> DataFrame:
        return self.reader.parquet(self.path)
