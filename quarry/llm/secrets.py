"""Finding secrets in texts, and linking those that only mean something together.

Three kinds of span count on their own: ``assign`` (a password, token or key with a
value of at least 8 characters), ``access`` (an access key id) and ``hex`` (a run of at
least 32 hexadecimal digits). Some others are weak: a 40-character key without a name,
an address of an endpoint, a user name. Any of them alone is ordinary text, so they are
reported only when at most ``SCOPE_CHARS`` characters lie between them and a part that
complements them: a bare key (``key``) beside an access key id; an endpoint (``endpoint``) or
user name (``user``) beside an access key id or an assigned secret.

Everything runs as DataFrame expressions. A pattern's matches and the text between them
give each match's position as a running sum of lengths; the search for complementary
parts is an interval join of a document's parts with themselves, done by a running
maximum over positions, so no pairs are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: kind, pattern, group whose length counts, least length, whether it counts alone
PATTERNS = (
    ("assign", ASSIGN, 2, 8, True),
    ("access", r"AKIA[A-Z0-9]+", 0, 16, True),
    ("hex", r"[0-9a-f]{32,}", 0, 32, True),
    ("key", r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![_.-]*[A-Za-z0-9+/=])", 0, 40, False),
    ("endpoint", r"(?<![A-Za-z0-9])(?:https?|s3|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9][A-Za-z0-9._:/-]*", 0, 8, False),
    ("user", r"(?i)(?<![A-Za-z0-9])(?:user(?:name)?|login|account)[\"']?\x20{0,9}[:=]\x20{0,9}[\"']?[A-Za-z0-9_.@-]{3,}", 0, 3, False),
)
BASE_KINDS = ("assign", "access", "hex")
ORDER = {kind: i for i, (kind, *_) in enumerate(PATTERNS)}
SCOPE_CHARS = 400


COMPLEMENTS = {"key": ("access",), "endpoint": ("access", "assign"), "user": ("access", "assign")}
REDACTED = "[secret]"


def may_hold_secrets(text: Column) -> Column:
    """Whether the text can have a secret: one that counts alone, as weak parts need one.
    This only looks for fixed strings and long runs, so most texts are passed over quickly."""
    lower = F.lower(text)
    named = lower.contains("passw") | lower.contains("secret") | lower.contains("token") | lower.contains("api") | lower.contains("akia")
    return F.coalesce(named | text.rlike("[0-9a-f]{32}"), F.lit(False))


def secret_spans(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, kind, start, end, before) of every secret, linked weak parts included.

    Positions count code points from 0, the end excluded. Matches of one kind are leftmost
    and do not overlap; ``before`` is where the spans that start earlier in the same text
    end at most. Null and empty texts have none; repeated rows each give their own.
    """
    rows = df.where(may_hold_secrets(F.col(text_col))).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    matches = F.array(*(_matches(*pattern) for pattern in PATTERNS))
    rows = rows.select("id", F.xxhash64("text").alias("text_hash"), F.uuid().alias("row"), matches.alias("matches"))
    rows = rows.select("id", "text_hash", "row", F.explode("matches").alias("m"))
    rows = rows.where(F.size("m.lengths") > 0).select("id", "text_hash", "row", "m.kind", "m.least", F.posexplode(F.arrays_zip("m.gaps", "m.lengths", "m.counted")))
    # The text before match i is the gaps up to i and the matches before it.
    so_far = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum((F.col("col.gaps") + F.coalesce("col.lengths", F.lit(0))).cast("long")).over(so_far)
    parts = rows.withColumn("end", end).where(F.col("col.counted") >= F.col("least"))
    parts = parts.select("id", "text_hash", "row", "kind", (F.col("end") - F.col("col.lengths")).alias("start"), "end")
    # A part is entered at its start and asks where its scope ends: of the parts that start
    # up to there, one is near if it ends no earlier than the scope begins.
    parts = parts.withColumn("at", F.explode(F.array("start", F.col("end") + SCOPE_CHARS))).withColumn("asks", F.col("at") > F.col("start"))
    up_to_here = Window.partitionBy("row").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counts = F.col("kind").isin(*BASE_KINDS)
    for kind, complements in COMPLEMENTS.items():
        last_end = F.max(F.when(~F.col("asks") & F.col("kind").isin(*complements), F.col("end"))).over(up_to_here)
        counts = counts | ((F.col("kind") == kind) & F.coalesce(last_end >= F.col("start") - SCOPE_CHARS, F.lit(False)))
    earlier = Window.partitionBy("row").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = parts.withColumn("linked", counts).where("asks and linked").withColumn("before", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    return spans.select("id", "text_hash", "kind", "start", "end", "before")


def _matches(kind: str, pattern: str, group: int, least: int, alone: bool) -> Column:
    def lengths(group: int) -> Column:
        return F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)), F.length)

    gaps = F.transform(F.split("text", pattern, -1), F.length)
    return F.struct(F.lit(kind).alias("kind"), F.lit(least).alias("least"), gaps.alias("gaps"), lengths(0).alias("lengths"), lengths(group).alias("counted"))


def without_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = REDACTED) -> DataFrame:
    """All rows and columns of ``df``, each secret in the text replaced by ``mark``.

    Overlapping secrets become one mark. Only rows that may hold secrets are shuffled.
    """
    suspect = may_hold_secrets(F.col(text_col))
    spans = secret_spans(df, id_col, text_col).select("id", "text_hash", F.struct("start", "before", "end").alias("span"))
    spans = spans.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set("span")).alias("spans")).select(F.struct("id", "text_hash", "spans").alias("found_secrets"))
    rows, text = df.where(suspect).alias("d"), F.col(f"d.`{text_col}`")
    found = F.col("found_secrets")
    same = F.col(f"d.`{id_col}`").eqNullSafe(found["id"]) & (F.xxhash64(text) == found["text_hash"])
    pieces = F.transform(
        found["spans"],
        lambda s: F.when(s["start"] >= s["before"], F.concat(F.substring(text, s["before"] + 1, s["start"] - s["before"]), F.lit(mark))).otherwise(""),
    )
    end = F.array_max(F.transform(found["spans"], lambda s: s["end"]))
    rest = F.substring(text, end + 1, F.length(text))
    clean = F.when(found.isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest))
    joined = rows.join(spans, same, "left")
    joined = joined.select(*(clean.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in df.columns))
    return df.where(~suspect).union(joined)


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of secrets by kind, a digest of those that count alone, and
    all spans as ``kind:start:end`` in the order of the text."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    rank = F.create_map(*(F.lit(x) for pair in ORDER.items() for x in pair))[F.col("kind")]
    span = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("said"))
    alone = F.when(F.col("kind").isin(*BASE_KINDS), span)
    found = secret_spans(documents).groupBy("id").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.array_sort(F.collect_list(alone)).alias("alone"),
        F.array_sort(F.collect_list(span)).alias("all"),
    )
    said = {c: F.coalesce(F.array_join(F.transform(c, lambda s: s["said"]), ","), F.lit("")) for c in ("alone", "all")}
    return documents.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id",
        *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(said["alone"], 256).alias("base_sha256"),
        said["all"].alias("spans"),
    )
