"""Staging a data set table by table, with completion markers.

Each table's destination ``<uri>/<table>/`` holds version folders and, for
each finished version, a marker file ``_COMPLETE.<version>``. A marker is
written last, after its version's data is fully written, so a destination is
complete exactly when it has a marker. Versions are named by time, and
readers take the newest marked version; restaging writes a new version, so
earlier content is replaced as a whole without being modified, and a version
left unmarked by an interrupted run is never read.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import union_all
from quarry.sources import fs
from quarry.sources.text import read_delimited, write_delimited

MARKER = "_COMPLETE"


def _fs_names(spark: SparkSession, destination: str) -> list[str]:
    jfs, p, _ = fs._fs(spark, destination)
    if not jfs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in jfs.listStatus(p))


def committed_version(spark: SparkSession, destination: str) -> str | None:
    markers = [n for n in _fs_names(spark, destination) if n.startswith(MARKER + ".")]
    return markers[-1][len(MARKER) + 1 :] if markers else None


def is_complete(spark: SparkSession, destination: str) -> bool:
    return committed_version(spark, destination) is not None


def read_staged(
    spark: SparkSession, destination: str, fmt: str = "parquet", schema: T.StructType | None = None
) -> DataFrame:
    """The newest committed version of a staged table."""
    version = committed_version(spark, destination)
    if version is None:
        raise FileNotFoundError(f"no committed version under {destination}")
    path = f"{destination.rstrip('/')}/{version}"
    if fmt == "parquet":
        return spark.read.parquet(path)
    if schema is None:
        raise ValueError("delimited staging needs the table schema to read back")
    return read_delimited(spark, path, schema)


def stage(
    tables: Mapping[str, DataFrame],
    uri: str,
    fmt: str = "parquet",
    replace: bool = False,
) -> DataFrame:
    """Stage each table to ``<uri>/<name>``: skip complete tables unless
    ``replace``; otherwise write all rows to a new version and commit it with
    its marker. Returns ``table_name, action, cnt``."""
    reports = []
    for name, df in tables.items():
        spark = df.sparkSession
        dest = f"{uri.rstrip('/')}/{name}"
        action = "skipped"
        if replace or not is_complete(spark, dest):
            version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
            path = f"{dest}/{version}"
            if fmt == "parquet":
                df.write.parquet(path)
            else:
                write_delimited(df, path)
            fs.write_small_text(spark, f"{dest}/{MARKER}.{version}", version)
            action = "written"
        staged = read_staged(spark, dest, fmt, df.schema)
        reports.append(
            staged.agg(F.count(F.lit(1)).alias("cnt")).select(
                F.lit(name).alias("table_name"), F.lit(action).alias("action"), "cnt"
            )
        )
    return union_all(reports)
