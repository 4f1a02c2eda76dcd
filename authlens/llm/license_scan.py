"""Finding licence names and notices in documents by diagonal voting.

Every pair of neighbouring words is joined to the places where it stands in a
template.  Pairs that match at the same offset between document and template
lie on one diagonal and vote for a copy of the template starting there.
Diagonals close to each other belong to one copy with words added or left out.
A copy counts when enough different pairs of the template stand in it and enough
of its own span, from the first to the last of them, consists of such pairs, so
a phrase of a notice repeated over and over is no notice.
The join compares the words themselves besides their hash, so a name whose
pairs all vote for one diagonal stands there word for word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from authlens.llm.arrow_text import only

#: Names that are reported wherever they stand, with their labels.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Openings of well-known notices, which may differ in some words.
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of": "gpl",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}
#: Share of a notice's word pairs that must be found, and of the pairs in the span they cover.
LEAST_COVERAGE = 0.75
#: Diagonals at most this far apart are one copy.
NEIGHBOURS = 3
_WORD = r"[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def _templates(spark: SparkSession, names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """A row for each word pair of each template; their number is fixed by the lists above."""
    rows = []
    for exact, texts in ((True, names), (False, notices)):
        for text, label in texts.items():
            words = text.split()
            if len(words) < 2:
                raise ValueError(f"a template needs two words: {text!r}")
            number = len(rows)
            rows += [(" ".join(pair), at, number, label, exact, len(words) - 1)
                     for at, pair in enumerate(zip(words, words[1:]))]
    frame = spark.createDataFrame(rows, "pair string, at int, template int, label string, exact boolean, pairs int")
    return frame.withColumn("hash", F.xxhash64("pair"))


def scan_licenses(documents: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document with the licences it names or quotes.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, first and
    last place (words from 0) of the ``names`` found word for word;
    ``base_labels`` and ``labels``: sorted, comma-joined labels of the names,
    and of names and notices; ``score``: 1 for a name, else the covered share
    of the best notice.  A null or empty text has no words and no labels.
    Repeated rows come back as often as they came; further columns are ignored.
    """
    templates = _templates(documents.sparkSession, names, notices)
    words = only(documents, "doc_id", "text").select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.expr(f"coalesce(regexp_extract_all(text, '{_WORD}', 0), array())").alias("words"))
    # The first element stands for the document itself, so that one without a match keeps its row.
    pairs = words.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode(F.expr(
        "concat(array(''), zip_with(words, slice(words, 2, greatest(size(words), 1)), (a, b) -> lower(concat(a, ' ', b))))"
    )).alias("place", "pair"))
    found = (pairs.withColumn("hash", F.xxhash64("pair")).join(F.broadcast(templates), ["hash", "pair"], "left")
             .where("template is not null or place = 0")
             .select("row", "doc_id", "n_words", "template", "label", "exact", "pairs",
                     "at", (F.col("place") - 1 - F.col("at")).alias("diagonal"))
             .repartition("row"))
    votes = (found.groupBy("row", "doc_id", "n_words", "template", "label", "exact", "pairs", "diagonal")
             .agg(F.count("*").alias("votes"), F.array_sort(F.collect_set("at")).alias("found"),
                  F.min(F.col("diagonal") + F.col("at")).alias("first"), F.max(F.col("diagonal") + F.col("at")).alias("last"))
             .where("template is null or votes >= least(2, pairs)"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    far = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > NEIGHBOURS)
    copies = (votes.withColumn("far", F.coalesce(far, F.lit(True)).cast("int"))
              .withColumn("copy", F.sum("far").over(order))
              .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "pairs", "copy")
              .agg(F.min("diagonal").alias("start"), (F.sum("votes") / (F.max("last") - F.min("first") + 1)).alias("dense"),
                   (F.size(F.array_distinct(F.flatten(F.collect_set("found")))) / F.first("pairs")).alias("covered"))
              .withColumn("covered", F.when(F.col("exact") | (F.col("dense") >= LEAST_COVERAGE), F.col("covered")).otherwise(0.0)))
    name = F.col("exact") & (F.col("covered") == 1)
    notice = ~F.col("exact") & (F.col("covered") >= LEAST_COVERAGE)

    def joined(which):
        return F.concat_ws(",", F.array_sort(F.collect_set(F.when(which, F.col("label")))))

    return copies.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(name, 1)).alias("n_base"),
        F.min(F.when(name, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(name, F.col("start"))).cast("long").alias("last_word"),
        joined(name).alias("base_labels"), joined(name | notice).alias("labels"),
        F.coalesce(F.max(F.when(name | ~F.col("exact"), F.col("covered"))), F.lit(0.0)).alias("score")).drop("row")
