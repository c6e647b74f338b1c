"""A benchmark stream: all twenty-two business queries for one parameter
batch, delivered as answer sets.

Each answer row is rendered as JSON text and tagged with its query number,
so the whole batch is one DataFrame that can be written to one location or
compared against stored answers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import union_all
from quarry.plans.business import QUERIES
from quarry.tables import Tables


def answer_sets(t: Tables, params: Mapping[int, Mapping[str, object]] | None = None) -> dict[int, DataFrame]:
    """Each query's answer DataFrame for one batch of parameters."""
    params = params or {}
    return {n: q(t, **dict(params.get(n, {}))) for n, q in QUERIES.items()}


def query_batch(t: Tables, params: Mapping[int, Mapping[str, object]] | None = None) -> DataFrame:
    """All answers of one batch: ``query_id int, answer string`` (one JSON
    object per answer row)."""
    frames = [
        df.select(F.lit(n).alias("query_id"), F.to_json(F.struct(*df.columns)).alias("answer"))
        for n, df in answer_sets(t, params).items()
    ]
    return union_all(frames)


def deliver_batch(
    t: Tables, folder: str, params: Mapping[int, Mapping[str, object]] | None = None
) -> dict[int, str]:
    """Write each answer set as JSON lines to the new folder ``<folder>/q<n>``;
    returns the paths written. An existing folder is an error."""
    out = {}
    for n, df in answer_sets(t, params).items():
        path = f"{folder.rstrip('/')}/q{n:02d}"
        df.write.json(path)
        out[n] = path
    return out


def query_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default parameter batch on the tables in ``folder``."""
    return query_batch(Tables.load(spark, folder))
