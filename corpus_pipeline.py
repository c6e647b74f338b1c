"""From raw documents to token ids: the corpus pipeline.

``STAGES`` lists the steps in order. Each takes the session, the documents its predecessor
kept and the folder of the input tables, and returns a DataFrame; :func:`run` writes every
stage's result as Parquet and reads it again, so a stage is never computed twice.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import without_contained_items
from quarry.llm.languages import in_known_language, learn_filters
from quarry.llm.secrets import without_secrets
from quarry.llm.simhash import one_of_each_class
from quarry.llm.stored import stored
from quarry.llm.subwords import piece_model_path, segmentations_with_digest


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the corpus's languages."""
    return in_known_language(docs, learn_filters(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return one_of_each_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a test item of ``benchmark``."""
    return without_contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; ``n_chars`` follows the text."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def segmentations(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations into pieces, with a digest of the text they decode to."""
    return segmentations_with_digest(docs, piece_model_path())


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("segmentations", segmentations),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
