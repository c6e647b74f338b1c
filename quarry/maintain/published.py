"""Results published one after another as plain Parquet folders.

Every result goes to a fresh folder, one subfolder for each of its tables, and counts once its
marker exists, which is created last. So tables of one result appear together, a stopped write
leaves nothing that a reader sees, and nothing written is ever changed::

    <root>/<name>-<id>/<table>/part-*.parquet
    <root>/_published/<number>-<name>-<id>

One writer at a time is assumed, as is one stream per checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import fs


@dataclass(frozen=True)
class Published:
    number: int
    name: str
    folder: str


def published(spark: SparkSession, root: str) -> list[Published]:
    """All published results, oldest first; numbers count from 0."""
    found = []
    for marker in fs.list_files(spark, f"{root}/_published"):
        number, folder = marker.split("-", 1)
        found.append(Published(int(number), folder.rsplit("-", 1)[0], f"{root}/{folder}"))
    return found


def publish(spark: SparkSession, root: str, name: str, tables: Mapping[str, DataFrame]) -> Published:
    """Write ``tables`` and make them visible together."""
    folder = new_folder(name)
    for table, rows in tables.items():
        rows.write.parquet(f"{root}/{folder}/{table}")
    return announce(spark, root, folder)


def new_folder(name: str) -> str:
    """A folder name that no other attempt uses, for writing tables before :func:`announce`."""
    return f"{name}-{uuid.uuid4().hex[:12]}"


def announce(spark: SparkSession, root: str, folder: str) -> Published:
    """Make the tables written to ``root/folder`` visible."""
    number = len(published(spark, root))
    fs.write_small_text(spark, f"{root}/_published/{number:09d}-{folder}", "")
    return Published(number, folder.rsplit("-", 1)[0], f"{root}/{folder}")
