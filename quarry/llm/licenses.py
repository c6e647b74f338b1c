"""Finding licence notices by diagonal voting.

Documents and licence templates are cut into rolling word pairs. Joining a document's
pairs with the templates' gives (place in the document, place in the template); copies of
a template lie on a diagonal, where the difference of the two is constant. Hits are
counted by diagonal. Inserted or missing words shift the rest of a notice to a
neighbouring diagonal, so neighbours are merged before it is verified how much of the
template they cover together.

Phrases have to stand there word for word (one diagonal with every pair); notices count
from ``MIN_COVER`` of their pairs. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_COVER = 0.75
#: So many words may be inserted or missing between two parts of a notice.
MAX_SHIFT = 3
#: Template tables up to so many pairs are sent to every executor.
BROADCAST_PAIRS = 20_000

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Openings, short forms and later paragraphs of widely used licences, with the label they
#: give. Each paragraph is a template of its own, as texts often quote only one.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit",
    "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software": "mit",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed": "bsd",
    "in no event shall the copyright holder or contributors be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption": "bsd",
    "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license": "apache-2.0",
    "you may reproduce and distribute copies of the work or derivative works thereof in any medium with or without modifications and in source or object form provided that you meet the following conditions": "apache-2.0",
    "you must give any other recipients of the work or derivative works a copy of this license": "apache-2.0",
    "you must cause any modified files to carry prominent notices stating that you changed the files": "apache-2.0",
    "you must retain in the source form of any derivative works that you distribute all copyright patent trademark and attribution notices from the source form of the work": "apache-2.0",
    "unless required by applicable law or agreed to in writing licensor provides the work and each contributor provides its contributions on an as is basis without warranties or conditions of any kind either express or implied": "apache-2.0",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache-2.0",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose": "gpl",
    "you should have received a copy of the gnu general public license along with this program": "gpl",
    "if a copy of the mpl was not distributed with this file you can obtain one at": "mpl",
    "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness": "isc",
    "in no event shall the author be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits": "isc",
}


def license_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; every character beyond ASCII counts as a letter."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def license_templates(spark: SparkSession, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """(template, label, exact, words): texts of at least two words, and what they stand for."""
    rows = [(text, label, exact) for texts, exact in ((phrases, True), (notices, False)) for text, label in texts.items()]
    templates = spark.createDataFrame(rows, "text string, label string, exact boolean")
    return templates.select(F.col("text").alias("template"), "label", "exact", license_words(F.col("text")).alias("words")).where(F.size("words") > 1)


def _pairs(words: str) -> Column:
    return F.arrays_zip(F.col(words).alias("first"), F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))).alias("second"))


def license_spans(df: DataFrame, templates: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, label, exact, first_word, last_word, cover) of every licence text found.

    Word numbers count from 0; ``cover`` is the share of the template's word pairs found.
    Null and empty texts have none. Rows that repeat an id are taken as one document.
    """
    templates = license_templates(df.sparkSession) if templates is None else templates
    known = templates.select("template", "label", "exact", (F.size("words") - 1).alias("size"), F.posexplode(_pairs("words")))
    known = known.where("col.second is not null").select("template", "label", "exact", "size", F.col("pos").alias("at"), "col.first", "col.second")
    known = known.withColumn("pair", F.xxhash64("first", "second"))
    if known.count() <= BROADCAST_PAIRS:
        known = F.broadcast(known)
    rows = df.select(F.col(id_col).alias("id"), license_words(F.col(text_col)).alias("words"))
    rows = rows.select("id", F.posexplode(_pairs("words"))).where("col.second is not null")
    rows = rows.select("id", "pos", F.col("col.first").alias("a"), F.col("col.second").alias("b"))
    hits = rows.withColumn("pair", F.xxhash64("a", "b")).join(known, "pair").where("a = first and b = second")
    diagonals = hits.groupBy("id", "template", "label", "exact", "size", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.sort_array(F.collect_set("at")).alias("found"), F.min("pos").alias("first_word"), F.max("pos").alias("last_word")
    )
    phrases = diagonals.where("exact and size(found) = size")
    by_diagonal = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > MAX_SHIFT, F.lit(True))
    merged = diagonals.where("not exact").withColumn("apart", apart.cast("int"))
    merged = merged.withColumn("group", F.sum("apart").over(by_diagonal)).groupBy("id", "template", "label", "exact", "size", "group")
    merged = merged.agg(F.array_distinct(F.flatten(F.collect_set("found"))).alias("found"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
    spans = phrases.drop("diagonal").unionByName(merged.where(F.size("found") >= MIN_COVER * F.col("size")).drop("group"))
    return spans.select("id", "label", "exact", "first_word", (F.col("last_word") + 1).alias("last_word"), (F.size("found") / F.col("size")).alias("cover"))


def document_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of words, the places of fixed licence phrases, its labels,
    and as the score the largest share of a template found (0 without any)."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {name: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",") for name, which in (("base", F.col("exact")), ("all", F.lit(True)))}
    found = license_spans(documents).groupBy("id").agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first_word"))).alias("first"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).alias("last"),
        labels["base"].alias("base_labels"),
        labels["all"].alias("labels"),
        F.max("cover").alias("score"),
    )
    counted = documents.select("doc_id", F.size(license_words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        F.col("first").cast("long").alias("first_word"),
        F.col("last").cast("long").alias("last_word"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
