"""Small file-system operations on any Hadoop file system (local, HDFS,
object stores), through the session's Hadoop configuration.

Used for completion markers and for giving written files their final names;
all data itself is read and written by Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (a marker); fails if it already exists."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the data files directly in ``folder`` (hidden files excluded)."""
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p, jvm = _fs(spark, src)
    target = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(target.getParent())
    if not fs.rename(p, target):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this library created earlier in the same run."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)
