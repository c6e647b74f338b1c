"""Delimited row files: typed readers, writers and conversion.

Two text forms are supported, both without header or quoting, with ``|``
separated fields, money written with exactly two decimals, dates as
``yyyy-mm-dd`` and nulls as empty fields:

* *tbl* files end every line with one extra delimiter and are split into
  numbered chunk files ``<table>.tbl.1`` … ``<table>.tbl.N``;
* plain delimited files have no trailing delimiter (any separator).

Readers always use the declared schema and fail the job on a malformed line
(wrong field count, unparsable number or date) instead of dropping it or
setting it to null. Edge spaces in text are data and are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import PART_BYTES
from quarry.sources import fs

WHOLE_NUMBER_COLUMNS = frozenset({"l_quantity"})
"""Money-typed columns written as whole numbers in tbl files."""


def _exact_form(dtype: T.DataType) -> str | None:
    """The text form a field of this type must have; casts alone would round or cut."""
    if isinstance(dtype, T.DateType):
        return r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    if isinstance(dtype, T.DecimalType):
        return rf"\A-?[0-9]+([.][0-9]{{1,{dtype.scale}}})?\z" if dtype.scale else r"\A-?[0-9]+\z"
    return r"\A-?[0-9]+\z" if isinstance(dtype, T.IntegralType) else None


def _typed_field(text: Column, field: T.StructField, position: int) -> Column:
    """An empty field is null; anything else must parse as the field's type."""
    if isinstance(field.dataType, T.StringType):
        value = text
    else:
        parsed, form = text.try_cast(field.dataType), _exact_form(field.dataType)
        if form:
            parsed = F.when(text.rlike(form), parsed)
        value = F.coalesce(
            parsed,
            F.raise_error(
                F.concat(F.lit(f"field {position} ({field.name}) does not parse as {field.dataType.simpleString()}: "), text)
            ),
        )
    return F.when(text == F.lit(""), F.lit(None).cast(field.dataType)).otherwise(value).alias(field.name)


def parse_lines(lines: DataFrame, schema: T.StructType, sep: str = "|", trailing: bool = False) -> DataFrame:
    """Typed rows from a one-column frame of text lines (column ``value``).

    Fields are split on ``sep`` (there is no quoting), so every line must have
    exactly as many fields as the schema, plus one empty field when lines end
    with the delimiter. A wrong field count, a non-empty field after the
    trailing delimiter or an unparsable number or date fails the job.
    """
    n = len(schema.fields) + (1 if trailing else 0)
    parts = F.split(F.col("value"), "\\Q" + sep + "\\E", -1)
    counted = lines.select(
        F.when(F.size(parts) == n, parts)
        .otherwise(F.raise_error(F.concat(F.lit(f"expected {n} fields: "), F.col("value"))))
        .alias("_f")
    )
    if trailing:
        counted = counted.select(
            F.when(F.element_at("_f", n) == F.lit(""), F.col("_f"))
            .otherwise(F.raise_error(F.lit("field after the trailing delimiter")))
            .alias("_f")
        )
    return counted.select(
        *[_typed_field(F.element_at("_f", i + 1), f, i + 1) for i, f in enumerate(schema.fields)]
    )


def _text_reader(spark: SparkSession, options: dict[str, str] | None):
    reader = spark.read.format("text")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    sep: str = "|",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Typed scan of delimited files with no trailing delimiter."""
    return parse_lines(_text_reader(spark, options).load(path), schema, sep, trailing=False)


def read_tbl(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    sep: str = "|",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Typed scan of tbl files, including every numbered chunk file in a
    folder; each line must end with one extra delimiter."""
    return parse_lines(_text_reader(spark, options).load(path), schema, sep, trailing=True)


def field_text(col: str, dtype: T.DataType, whole_number: bool = False) -> Column:
    """One field in the text form; null becomes the empty string."""
    c = F.col(col)
    if whole_number:
        whole = c.cast("decimal(38,0)")
        text = F.when(c == whole, whole.cast("string")).otherwise(c.cast("string"))
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.BinaryType):
        text = F.base64(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def line_text(df: DataFrame, sep: str = "|", trailing: bool = False, whole_numbers=WHOLE_NUMBER_COLUMNS) -> Column:
    """The row as one text line, fields in column order."""
    fields = [field_text(f.name, f.dataType, f.name in whole_numbers) for f in df.schema.fields]
    line = F.concat_ws(sep, *fields)
    return F.concat(line, F.lit(sep)) if trailing else line


def files_for_text(df: DataFrame, least: int = 1, file_bytes: int = PART_BYTES) -> int:
    """Into how many text files to write ``df`` so that none holds much more than ``file_bytes``;
    ``least`` for small tables. The text itself is measured: it can be many times as large as
    the compressed table that it is written from."""
    size = df.select(F.sum(F.octet_length(line_text(df, trailing=True)) + 1)).first()[0] or 0
    return max(least, -(-size // file_bytes))


def _write_lines(lines: DataFrame, folder: str, names: list[str]) -> list[str]:
    """Write the single-column ``lines`` frame, one output file per
    partition, and give the files the listed names inside ``folder``.
    Partitions without rows give no file; more files than names are an error."""
    spark = lines.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    lines.write.option("maxRecordsPerFile", 0).text(staging)
    parts, written = fs.list_files(spark, staging), []
    if len(parts) > len(names):
        raise RuntimeError(f"{len(parts)} files were written to {staging} for {len(names)} names")
    for name, part in zip(names, parts):
        target = f"{folder.rstrip('/')}/{name}"
        fs.rename(spark, f"{staging}/{part}", target)
        written.append(target)
    fs.delete_own(spark, staging)
    return written


def write_tbl(df: DataFrame, folder: str, table: str, chunks: int = 1) -> list[str]:
    """Write ``df`` as tbl chunk files ``<table>.tbl.1`` … ``.<chunks>`` in
    ``folder`` (rows are spread evenly over the chunks).

    Returns the paths written. ``table`` is the file stem, e.g. ``lineitem``.
    """
    lines = df.select(line_text(df, "|", trailing=True).alias("value")).repartition(chunks)
    names = [f"{table}.tbl.{i + 1}" for i in range(chunks)]
    return _write_lines(lines, folder, names)


def write_delimited(
    df: DataFrame,
    folder: str,
    sep: str = "|",
    compression: str | None = None,
    files: int | None = None,
) -> None:
    """Write ``df`` as delimited text without trailing delimiter, optionally
    compressed (``gzip``, ``bzip2``, ``lzo`` or a codec class name)."""
    lines = df.select(line_text(df, sep, trailing=False, whole_numbers=()).alias("value"))
    if files is not None:
        lines = lines.repartition(files)
    writer = lines.write
    if compression:
        writer = writer.option("compression", CODECS.get(compression, compression))
    writer.text(folder)


CODECS = {
    "gzip": "gzip",
    "bzip2": "bzip2",
    "lzo": "io.airlift.compress.lzo.LzopCodec",
}
"""Text compression codecs by short name; lzo writes the lzop file format."""

READ_CODEC_OPTIONS = {
    "lzo": {"io.compression.codecs": "io.airlift.compress.lzo.LzopCodec"},
}


def export_compressed(df: DataFrame, folder: str, codec: str, sep: str = "|") -> None:
    write_delimited(df, folder, sep, compression=codec)


def read_compressed(spark: SparkSession, folder: str, schema: T.StructType, codec: str, sep: str = "|") -> DataFrame:
    """Read delimited text written with ``codec``; the codec is found from the
    file extension, with lzop registered explicitly."""
    return read_delimited(spark, folder, schema, sep, READ_CODEC_OPTIONS.get(codec))


def tbl_to_csv(spark: SparkSession, src: str, dst: str) -> list[str]:
    """Convert every tbl file in ``src`` to a file of the same name in ``dst``,
    removing exactly one trailing delimiter per line.

    Lines are grouped by their source file so each output file is written by
    one task; only the final ``|`` of each line is removed, so a line ending
    in ``||`` (null last field) keeps one.
    """
    names = fs.list_files(spark, src)
    if not names:
        return []
    # The file's name as it stands in a URL; there a plus sign is itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    number = F.array_position(F.array(*map(F.lit, names)), name)
    lines = spark.read.text(src).select(
        F.when(number > 0, number).otherwise(F.raise_error(F.concat(F.lit("file without a name: "), "_metadata.file_name"))).alias("src_file"),
        F.regexp_replace("value", r"\|$", "").alias("value"),
    )
    staging = f"{dst.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    lines.repartition("src_file").write.option("maxRecordsPerFile", 0).partitionBy("src_file").text(staging)
    written = []
    for number, name in enumerate(names, 1):
        part_dir, target = f"{staging}/src_file={number}", f"{dst.rstrip('/')}/{name}"
        if fs.exists(spark, part_dir):
            (part,) = fs.list_files(spark, part_dir)
            fs.rename(spark, f"{part_dir}/{part}", target)
        else:  # an input file without lines
            fs.write_small_text(spark, target, "")
        written.append(target)
    fs.delete_own(spark, staging)
    return written
