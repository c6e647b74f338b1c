"""Fill-in-the-middle training texts.

A text is cut at two word boundaries and its parts are put in another order, so that a model
reads what stands before and after a gap before it writes the gap's text. Both cuts, and
whether a text is rearranged at all, follow from the row's id.

The boundaries of a block of texts are held in a learned rank index: straight segments predict
the offset of the boundary of any rank, and a stored residual of one byte corrects each
prediction exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_buffers import TextBlock, text_blocks

SEED = 42
#: Shares, in percent, of texts that are rearranged, and of those that start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MAX_ERROR = 127


class RankIndex:
    """An ascending list of offsets as straight segments and residuals of one byte.

    Each segment runs from its first to its last offset and is halved until it predicts all
    between them to within ``MAX_ERROR``.
    """

    def __init__(self, offsets: np.ndarray):
        self.residuals = np.zeros(len(offsets), np.int8)
        first, last = np.array([0]), np.array([len(offsets) - 1])
        done = []
        while len(first):
            size = last - first + 1
            segment = np.repeat(np.arange(len(first)), size)
            heads = np.cumsum(size) - size
            rank = np.arange(len(segment)) - heads[segment] + first[segment]
            error = offsets[rank] - self._line(rank, first[segment], last[segment] - first[segment], offsets[first][segment], (offsets[last] - offsets[first])[segment])
            good = np.maximum.reduceat(np.abs(error), heads) <= MAX_ERROR
            self.residuals[rank[good[segment]]] = error[good[segment]]
            done.append(np.stack([first[good], last[good] - first[good], offsets[first[good]], offsets[last[good]] - offsets[first[good]]]))
            first, last = first[~good], last[~good]
            middle = (first + last) // 2
            first, last = np.r_[first, middle + 1], np.r_[middle, last]
        segments = np.concatenate(done, axis=1)
        self.segments = segments[:, np.argsort(segments[0])]

    @staticmethod
    def _line(rank, first, run, start, rise):
        return start + (rank - first) * rise // np.maximum(run, 1)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The offsets of the given ranks."""
        segment = np.searchsorted(self.segments[0], ranks, "right") - 1
        return self._line(ranks, *self.segments[:, segment]) + self.residuals[ranks]


def boundaries(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """All boundaries of a block's texts as byte offsets, and the rank of each text's first one.

    A text starts with a boundary and has one more after every word and, if it ends in white
    space, at its end.
    """
    data, edges = block.data, block.starts
    white = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = ~white & np.r_[white[1:], True][: len(data)]
    full = edges[1:] > edges[:-1]
    ends[edges[1:][full]] = True
    after = np.flatnonzero(ends)
    text = np.searchsorted(edges, after, "left") - 1
    # A text without characters begins where others do, so starts are put in by text number.
    counts = np.bincount(text[text >= 0], minlength=len(block)) if len(after) else np.zeros(len(block), np.int64)
    first = np.cumsum(counts + 1) - counts - 1
    offsets = np.empty(len(after) + len(block), np.int64)
    is_start = np.zeros(len(offsets), bool)
    is_start[first] = True
    offsets[is_start], offsets[~is_start] = edges[:-1], after
    return offsets, first


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    p, s, m = marks
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            offsets, first = boundaries(block)
            n = np.diff(np.r_[first, len(offsets)]) - 1
            draws = [batch.column(f"draw{k}").to_numpy()[block.first : block.last] for k in range(4)]
            cuts = np.sort(np.stack([draws[0] % (n + 1), draws[1] % (n + 1)]), axis=0)
            index = RankIndex(offsets)
            one, two = (index.offsets(first + cut) for cut in cuts)
            points = np.r_[0, np.cumsum((block.data & 0xC0) != 0x80)]
            before, between = points[one] - points[block.starts[:-1]], points[two] - points[one]
            forms, outputs = [], []
            rows = zip(block.texts(), (one - block.starts[:-1]).tolist(), (two - block.starts[:-1]).tolist(), draws[2].tolist(), draws[3].tolist())
            for text, a, b, whether, order in rows:
                if not text or whether % 100 >= REARRANGED or any(mark in text for mark in marks):
                    forms.append("plain")
                    outputs.append(text)
                elif order % 100 < SUFFIX_FIRST:
                    forms.append("spm")
                    outputs.append(b"".join((s, text[b:], p, text[:a], m, text[a:b])))
                else:
                    forms.append("psm")
                    outputs.append(b"".join((p, text[:a], s, text[b:], m, text[a:b])))
            plain = np.array(forms) == "plain"
            columns = [
                batch.column("id").slice(block.first, len(block)),
                pa.array(n),
                pa.array(forms),
                pa.array(before, mask=plain),
                pa.array(between, mask=plain),
                pa.array(outputs, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) of every row.

    ``n`` is the text's number of words, white space before a word being part of it. ``form``
    tells the order of the parts in ``output``: ``psm`` or ``spm`` (prefix, suffix, middle), or
    ``plain`` for the text as it was. Empty texts and those that contain a mark stay plain; a
    null text counts as empty and a null id as an empty one; repeated rows get equal results.
    """
    key = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(key, 8 * k + 1, 8), 16, 10).cast("bigint").alias(f"draw{k}") for k in range(4)]
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *draws)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_rearranged, f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of :func:`fill_in_middle`."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def document_fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged, with digests of the result and of the text restored from it."""
    found = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
