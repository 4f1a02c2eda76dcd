"""Language identification with one character model per language.

A text gets the language whose model needs the fewest bits per character.  A
text that fits even that model much worse than the language's own training
texts do is marked as not accepted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrow_text import chunks, only, owners, prepare_session
from authlens.llm.character_model import CharacterModel, fit_models, letter_words, word_scores

UNKNOWN = "und"
#: Characters that count as independent evidence when scores are turned into a probability.
EVIDENCE = 40
#: Standard deviations above a language's mean cross-entropy at which a text is no longer accepted.
TOLERANCE = 4.0


@dataclass
class LanguageModels:
    models: dict[str, CharacterModel]
    #: Highest cross-entropy accepted for each language.
    limits: dict[str, float]


def fit(labelled: DataFrame) -> LanguageModels:
    """Learn from rows (``lang``, ``text``); null languages and texts add nothing.

    Both the models and the limits for acceptance come from every text.
    """
    known = labelled.where("lang is not null and text is not null")
    models = LanguageModels(fit_models(known.select(F.col("lang").alias("name"), "text")), {})
    own = identify(known.select(F.col("lang").alias("doc_id"), "text"), models).where("doc_id = lang_pred")
    for row in own.groupBy("lang_pred").agg(F.avg("cross_entropy").alias("mean"),
                                            F.coalesce(F.stddev("cross_entropy"), F.lit(0.0)).alias("spread")).collect():
        models.limits[row.lang_pred] = row.mean + TOLERANCE * row.spread
    return models


def identify(documents: DataFrame, fitted: LanguageModels) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy``, ``accepted``.

    A text that is null or has no letter gets ``und``, score 0 and no
    cross-entropy, and is not accepted.  Between equal languages the first in
    alphabetical order wins.  Whole texts are read; further columns are ignored.
    """
    spark = documents.sparkSession
    prepare_session(spark)
    shared = spark.sparkContext.broadcast(fitted)

    def predict(batches):
        names, models = list(shared.value.models), list(shared.value.models.values())
        limits = np.array([shared.value.limits.get(name, math.inf) for name in names])
        for batch in chunks(batches):
            offsets, places, distinct = letter_words(batch.column("text"))
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False)
            known = letters.to_numpy(zero_copy_only=False) & bool(models)
            n = batch.num_rows
            best, score, entropy = np.zeros(n, int), np.zeros(n), np.full(n, np.nan)
            if known.any():
                scores, lengths = word_scores(models, distinct)
                text = owners(offsets)
                size = np.maximum(1, np.bincount(text, weights=lengths[places], minlength=n))
                bits = np.array([-np.bincount(text, weights=row[places], minlength=n) for row in scores]) / size / math.log(2)
                best, entropy = bits.argmin(axis=0), bits.min(axis=0)
                score = 1 / np.exp2((entropy - bits) * np.minimum(size, EVIDENCE)).sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([names[i] if k else UNKNOWN for i, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, score, 0.0)), pa.array(entropy, mask=~known),
                 pa.array(known & (entropy <= (limits[best] if len(limits) else 0)))],
                ["doc_id", "lang_pred", "score", "cross_entropy", "accepted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return only(documents, "doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, cross_entropy double, accepted boolean")
