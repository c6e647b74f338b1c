"""Exact copies found by progressive refinement.

Texts are grouped by length, those of repeated lengths by a hash of their beginning, and
only those that still have company by a digest of the whole text. Each step passes a filter
of bounded size to the next one instead of moving texts, so a text is read where it lies and
only its id and digest are shuffled. A group of copies may hold any share of the rows.

Texts are equal when they are identical after every run of ASCII white space has become one
space. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.key_filters import key_filter, maybe_among
from quarry.llm.stored import stored

PREFIX_CHARS = 256
#: Groups above this share of the rows are sent to every executor: there are at most so many.
HOT_GROUPS = 1000


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def copy_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", all_digests: bool = False) -> DataFrame:
    """(id, keep_id, group_size, digest) of every row.

    ``keep_id`` is the smallest id among the rows with an equal text (null only if none has an
    id), ``group_size`` their number. ``digest`` is the SHA-256 of the normalised text; where it
    was not needed to tell texts apart it is null unless ``all_digests`` is set. A null text
    counts as empty, repeated rows are copies like any other, an empty table gives no rows.
    """
    rows = df.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    length = F.length("text").cast("bigint")
    beginning = F.xxhash64(length, F.substring("text", 1, PREFIX_CHARS))
    lengths = key_filter(_repeated(rows.select(length.alias("key"))))
    alike = rows.join(lengths, maybe_among(length, lengths), "left_semi")
    beginnings = key_filter(_repeated(alike.select(beginning.alias("key"))))
    open_key = beginnings.select("word", "mask")
    digest = F.unhex(F.sha2("text", 256))
    marked = rows.join(open_key, maybe_among(beginning, open_key), "left").select(
        "id", F.col("word").isNotNull().alias("open"), (digest if all_digests else F.when(F.col("word").isNotNull(), digest)).alias("digest")
    )
    marked = stored(marked, "text-digests")
    alone = marked.where("not open").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "digest")
    return alone.union(_joined_with_group(marked.where("open").select("id", "digest"), marked.count()))


def _repeated(keys: DataFrame) -> DataFrame:
    return keys.groupBy("key").count().where("count > 1").select("key")


def _joined_with_group(rows: DataFrame, total: int) -> DataFrame:
    """Each row with the smallest id and the size of its digest's group."""
    groups = rows.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups, "copy-groups")
    large = F.col("group_size") * HOT_GROUPS > total
    hot = F.broadcast(groups.where(large))
    rest = rows.join(hot.select("digest"), "digest", "left_anti").join(groups.where(~large), "digest")
    return rows.join(hot, "digest").unionByName(rest).select("id", "keep_id", "group_size", "digest")


def without_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df``, all columns as they are, with the smallest id of each text.

    Of rows that repeat both id and text one stays. A row without an id stays only if no
    equal text has one. Texts without copies are not shuffled.
    """
    groups = copy_groups(df, id_col, text_col).where("group_size > 1")
    decided = groups.groupBy("id", "digest").agg(F.first(F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"))
    decided = stored(decided, "copies")
    known = key_filter(decided.select("id"))
    apart = df.join(known, maybe_among(df[id_col], known), "left_anti")
    own = F.unhex(F.sha2(normalised(df[text_col]), 256))
    among = df.join(known, maybe_among(df[id_col], known), "left_semi")
    match = df[id_col].eqNullSafe(decided["id"]) & (own == decided["digest"])
    dropped = among.join(decided.where("not kept"), match, "left_anti")
    return apart.union(dropped.dropDuplicates([id_col, text_col]))


def document_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place and the digest of its text."""
    found = copy_groups(spark.read.parquet(f"{folder}/documents.parquet"), all_digests=True)
    return found.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
