"""Interpolated Kneser-Ney models of the characters inside words.

Words are lower-cased runs of letters, with white space before and after as a
character of its own.  A word's probability then does not depend on its
neighbours, so each distinct word of a block of texts is scored once.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrow_text import chunks, encode_words, mix, mix_one, owners, prepare_session, split_words
from authlens.session import checkpointed

ORDER = 4
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1
_NOTHING = np.zeros(0, np.uint64), np.zeros(0)


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(offsets, places, distinct words) of the lower-cased letter runs of ``texts``."""
    offsets, words = split_words(pc.utf8_lower(pc.fill_null(texts, "")), _LETTERS)
    places, distinct = encode_words(words)
    return offsets, places, distinct


@dataclass
class Sequences:
    """Every sequence of ``ORDER`` characters in a list of padded words."""

    #: The distinct sequences, a row of code points each.
    distinct: np.ndarray
    #: For each sequence of each word, in order: its row in ``distinct``, and its word.
    row: np.ndarray
    word: np.ndarray


def sequences(words: pa.Array) -> Sequences:
    if not len(words):
        return Sequences(np.zeros((0, ORDER), np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64))
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    pad = " " * (ORDER - 1)
    text = pad + (" " + pad).join(words.to_pylist()) + " "
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.repeat(np.arange(len(words)), lengths)
    # Words follow each other with their padding between them.
    start = np.arange(len(word)) + (ORDER - 1) * word
    windows = np.lib.stride_tricks.sliding_window_view(points, ORDER)
    _, first, row = np.unique(_keys(windows)[start], return_index=True, return_inverse=True)
    return Sequences(windows[start[first]], row, word)


def _keys(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of code points."""
    key = np.full(len(points), points.shape[1], np.uint64)
    for column in range(points.shape[1]):
        key *= _FACTOR
        key += points[:, column]
        key += np.uint64(1)
    return mix(key)


def _key(sequence: str) -> int:
    """The hash that :func:`_keys` gives to one sequence."""
    key = len(sequence)
    for character in sequence:
        key = key * int(_FACTOR) + ord(character) + 1 & _MASK
    return mix_one(key)


def count_sequences(texts: DataFrame) -> DataFrame:
    """Rows (``name``, ``sequence``, ``n``) from rows (``name``, ``text``).

    Counts cover every text; null names and texts add nothing.
    """
    prepare_session(texts.sparkSession)

    def count(batches):
        for batch in chunks(batches):
            names = batch.column("name").dictionary_encode()
            offsets, places, distinct = letter_words(batch.column("text"))
            found = sequences(distinct)
            group = names.indices.fill_null(-1).to_numpy(zero_copy_only=False)[owners(offsets)]
            strings = pa.array([x.tobytes().decode("utf-32-le", "surrogatepass") for x in found.distinct], pa.string())
            for code, name in enumerate(names.dictionary.to_pylist()):
                often = np.bincount(places[group == code], minlength=len(distinct))
                n = np.bincount(found.row, weights=often[found.word], minlength=len(strings)).astype(np.int64)
                seen = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(seen), pa.string()), strings.take(pa.array(seen)), pa.array(n[seen])],
                    ["name", "sequence", "n"])

    return (texts.select(F.col("name").cast("string").alias("name"), "text").where("name is not null")
            .mapInArrow(count, "name string, sequence string, n long")
            .groupBy("name", "sequence").agg(F.sum("n").alias("n")))


@dataclass
class CharacterModel:
    """Log-probabilities of the next character, held as sorted arrays of hashes with their values."""

    #: What a character costs that was never seen.
    floor: float = -math.log(256)
    #: By length: sequences with the log-probability of their last character, and beginnings with what is left for others.
    values: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    backoff: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    #: Answers to single questions, forgotten from time to time.
    answers: dict[str, float] = field(default_factory=dict)
    plain: dict[int, tuple[array, array]] = field(default_factory=dict)

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = table
        if not len(keys):
            return np.zeros(len(points), bool), np.zeros(len(points))
        wanted = _keys(points)
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return keys[place] == wanted, values[place]

    def next_character(self, sequence: str) -> float:
        """The log-probability of the last of ``ORDER`` characters, given those before it."""
        known = self.answers.get(sequence)
        if known is None:
            if len(self.answers) > 1_000_000:
                self.answers.clear()
            known = self.answers[sequence] = self._single(sequence)
        return known

    def _single(self, sequence: str) -> float:
        spent = 0.0
        while sequence:
            value = self._value(len(sequence), sequence)
            if value is not None:
                return spent + value
            spent += self._value(-len(sequence), sequence[:-1]) or 0.0
            sequence = sequence[1:]
        return spent + self.floor

    def _value(self, order: int, sequence: str) -> float | None:
        """As :meth:`_find` for one sequence; plain arrays answer single questions much faster."""
        if order not in self.plain:
            keys, values = (self.values if order > 0 else self.backoff).get(abs(order), _NOTHING)
            self.plain[order] = array("Q", keys.tobytes()), array("d", values.tobytes())
        keys, values = self.plain[order]
        wanted = _key(sequence)
        place = bisect_left(keys, wanted)
        return values[place] if place < len(keys) and keys[place] == wanted else None

    def log_probability(self, points: np.ndarray) -> np.ndarray:
        """Of the last character of each row, given those before it."""
        result = np.full(len(points), self.floor)
        spent, open_ = np.zeros(len(points)), np.arange(len(points))
        for order in range(ORDER, 0, -1):
            rows = points[open_, ORDER - order:]
            found, value = self._find(self.values.get(order, _NOTHING), rows)
            result[open_[found]] = spent[open_[found]] + value[found]
            open_, rows = open_[~found], rows[~found]
            known, value = self._find(self.backoff.get(order, _NOTHING), rows[:, :-1])
            spent[open_[known]] += value[known]
        result[open_] = spent[open_] + self.floor
        return result


def word_scores(models: list[CharacterModel], words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's log-probability under each model, and its number of characters with the one that ends it."""
    found = sequences(words)
    scores = np.array([np.bincount(found.word, weights=model.log_probability(found.distinct)[found.row], minlength=len(words))
                       for model in models])
    return scores, np.bincount(found.word, minlength=len(words))


def fit_models(texts: DataFrame) -> dict[str, CharacterModel]:
    """A model for each name in rows (``name``, ``text``).

    Every sequence that was counted is in its model.  Spark computes the
    probabilities, from single characters up to whole sequences; only hashes and
    values of the finished models come to the driver.
    """
    levels = [checkpointed(count_sequences(texts))]
    for _ in range(ORDER - 1):  # in how many ways a shorter sequence is continued to the left
        levels.append(levels[-1].groupBy("name", F.expr("substring(sequence, 2)").alias("sequence")).agg(F.count("*").alias("n")))
    floors = checkpointed(levels[-1].groupBy("name").agg((1 / (4 * F.count("*") + 256)).alias("below")))
    shorter, tables = floors.select("name", F.lit("").alias("ending"), "below"), []
    for order, level in enumerate(reversed(levels), 1):
        ones, twos = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discount = F.when(ones > 0, F.greatest(F.lit(0.1), F.least(F.lit(0.9), ones / (ones + 2 * twos)))).otherwise(0.5)
        level = level.select("name", "sequence", "n", F.expr(f"substring(sequence, 1, {order - 1})").alias("beginning"),
                             F.expr("substring(sequence, 2)").alias("ending"))
        beginnings = (level.groupBy("name", "beginning").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
                      .join(F.broadcast(level.groupBy("name").agg(discount.alias("discount"))), "name")
                      .withColumn("rest", F.col("discount") * F.col("kinds") / F.col("total")))
        share = (F.col("n") - F.col("discount")) / F.col("total") + F.col("rest") * F.col("below")
        found = checkpointed(level.join(beginnings, ["name", "beginning"]).join(shorter, ["name", "ending"])
                             .select("name", "sequence", "beginning", "rest", share.alias("share")))
        tables += [found.select("name", F.lit(order).alias("order"), "sequence", F.log("share").alias("value")),
                   found.select("name", F.lit(-order).alias("order"), F.col("beginning").alias("sequence"), F.log("rest").alias("value")).distinct()]
        shorter = found.select("name", F.col("sequence").alias("ending"), F.col("share").alias("below"))
    models = {r.name: CharacterModel(math.log(r.below)) for r in floors.orderBy("name").collect()}
    hashed = reduce(DataFrame.unionByName, tables).mapInArrow(_hashed, "name string, order int, key long, value double").toPandas()
    for (name, order), part in hashed.groupby(["name", "order"]):
        keys, values = part["key"].to_numpy().view(np.uint64), part["value"].to_numpy()
        rising = np.argsort(keys)
        (models[name].values if order > 0 else models[name].backoff)[abs(order)] = keys[rising], values[rising]
    return models


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences replaced by their hashes."""
    for batch in batches:
        order = batch.column("order").to_numpy()
        for one in np.unique(order).tolist():
            part = batch.filter(pa.array(order == one))
            text = "".join(part.column("sequence").to_pylist())
            points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(part.num_rows, one if one > 0 else -one - 1)
            yield pa.RecordBatch.from_arrays([part.column("name"), part.column("order"), pa.array(_keys(points).view(np.int64)), part.column("value")],
                                             ["name", "order", "key", "value"])
