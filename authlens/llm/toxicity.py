"""Toxicity scores that see through disguised spelling.

Disguises are treated as a noisy channel: a written token such as ``1d1oot``,
``st.u.pid`` or ``i d i o t`` opens a lattice of letters it may stand for, and a
Viterbi search picks the spelling most probable under a character model of the
corpus.  A logistic model over the restored words and their beginnings then
scores the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrow_text import BETWEEN_SPACES, CHUNK_BYTES, chunks, encode_words, hash_words, only, owners, prepare_session, split_words
from authlens.llm.character_model import ORDER, CharacterModel, fit_models

#: Labelled documents that the classifier is fitted on at most (chosen by a hash of their id).
MOST_LABELLED = 50_000
#: Beginnings of words that count as features besides whole words.
STEMS = (4, 5, 6)
#: Letters that digits and signs stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
_EDGES = ".,;:!?\"'()[]{}<>#$%&*+-/=@\\^_`|~…“”„«»"
_SIGNS = "".join(sign for sign in STANDS_FOR if not sign.isdigit())
#: Edges that stand for no letter.
_BARE_EDGES = "".join(sign for sign in _EDGES if sign not in _SIGNS)
_DISGUISED = r"[@$!|+(€]|\p{L}.*\P{L}.*\p{L}|\p{L}.*[0-9]|[0-9].*\p{L}"
#: Single letters in a row from which on they are also read as words written apart.
SPACED = 2


class Restorer:
    """Finds the most probable plain spelling of a token."""

    def __init__(self, model: CharacterModel):
        self.model = model
        self.restore = lru_cache(100_000)(self._restore)
        self._next = model.next_character

    def words(self, token: str, apart: bool = False) -> list[str]:
        """The words that ``token`` most probably stands for; ``apart``: a new word may begin at every letter."""
        return (self.restore if len(token) <= 40 else self._restore)(token, apart).split()

    def _restore(self, token: str, apart: bool) -> str:
        blank = " " * (ORDER - 1)
        best, settled, at = {blank: (0.0, "")}, [], 0
        while at < len(token):
            end = at + 1
            while end < len(token) and token[end] == token[at]:
                end += 1
            ways = self._ways(token[at], end - at, apart, at == 0 or end == len(token))
            following: dict[str, tuple[float, str]] = {}
            for context, (score, text) in best.items():
                for letters, cost in ways:
                    now, state = score - cost, context
                    for letter in letters:
                        now += self._next(state + letter)
                        state = blank if letter == " " else (state + letter)[1:]
                    if state not in following or now > following[state][0]:
                        following[state] = (now, text + letters)
            best, at = following, end
            if len(next(iter(best.values()))[1]) > 200:
                # What all open spellings begin with is settled, so long tokens take linear time.
                same = commonprefix([text for _, text in best.values()])
                settled.append(same)
                best = {state: (score, text[len(same):]) for state, (score, text) in best.items()}
        return "".join(settled) + max((score + (0.0 if state == blank else self._next(state + " ")), text)
                                      for state, (score, text) in best.items())[1]

    @staticmethod
    def _ways(sign: str, times: int, apart: bool, edge: bool) -> list[tuple[str, float]]:
        """What ``times`` equal signs may stand for, with its cost; a space ends a word."""
        letters = sign if sign.isalpha() else STANDS_FOR.get(sign, "")
        ways = []
        # Signs at an edge are also tried without them, so here they are letters.
        if not letters or not (sign.isalpha() or edge and sign in _SIGNS):
            ways = [("", 4.0 if letters else 0.5), (" ", 4.0 if letters else 0.5)]
        for letter in letters:
            ways.append((letter, 0.0 if times == 1 else 1.0))
            if times > 1:
                ways.append((letter * 2, 0.0 if times == 2 else 1.0))
                if apart:
                    ways.append((f"{letter} {letter}", 0.0 if times == 2 else 1.0))
        return ways + [(way + " ", cost) for way, cost in ways if apart and way.strip()]


def _doubled(words: pa.Array) -> np.ndarray:
    """Which words have the same letter twice in a row."""
    points = np.frombuffer("\n".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.cumsum(points == 10)
    twice = np.flatnonzero((points[1:] == points[:-1]) & (points[1:] > 64))
    found = np.zeros(len(words), bool)
    found[word[twice]] = True
    return found


@dataclass
class ToxicityModel:
    spelling: CharacterModel
    features: np.ndarray
    weights: np.ndarray
    bias: float


def _words(texts: pa.Array, restorer: Restorer) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(text, place, words): each token's text and its restored word's place in ``words``."""
    offsets, tokens = split_words(pc.utf8_lower(pc.fill_null(texts, "")), BETWEEN_SPACES)
    places, written = encode_words(tokens)
    text = owners(offsets)
    bare, core = pc.utf8_trim(written, characters=_EDGES), pc.utf8_trim(written, characters=_BARE_EDGES)
    odd = np.flatnonzero(pc.match_substring_regex(core, _DISGUISED).to_numpy(zero_copy_only=False) | _doubled(core))
    # Plain spellings stay; whatever else a token may stand for is added to its text.
    extra, owner = [], []
    for at, token in zip(odd.tolist(), core.take(pa.array(odd)).to_pylist()):
        for form in {token, token.lstrip(_EDGES), token.rstrip(_EDGES), token.strip(_EDGES)} - {""}:
            found = restorer.words(form)
            extra += found
            owner += [at] * len(found)
    n = np.bincount(np.array(owner, np.int64), minlength=len(written))
    first, times = np.cumsum(n) - n, n[places] if len(places) else np.zeros(0, np.int64)
    token = np.repeat(np.arange(len(places)), times)
    step = np.arange(len(token)) - np.repeat(np.cumsum(times) - times, times)
    texts_of, places_of = [text, text[token]], [places, len(written) + first[places[token]] + step]
    # Letters written apart: the words that each long enough row of them spells.
    letters = pc.if_else(pc.equal(pc.utf8_length(written), 1), written, bare)
    single = (pc.utf8_length(letters).to_numpy(zero_copy_only=False) == 1)[places] if len(places) else np.zeros(0, bool)
    edge = np.flatnonzero(np.diff(np.concatenate([[False], single, [False]]).astype(np.int8))).reshape(-1, 2)
    for start, end in edge[np.diff(edge, axis=1).ravel() >= SPACED].tolist():
        for one in np.split(np.arange(start, end), np.flatnonzero(np.diff(text[start:end])) + 1):
            if len(one) >= SPACED:
                found = restorer.words("".join(letters.take(pa.array(places[one])).to_pylist()), apart=True)
                texts_of.append(np.full(len(found), text[one[0]]))
                places_of.append(len(written) + len(extra) + np.arange(len(found)))
                extra += found
    words = pa.concat_arrays([bare, pa.array(extra, bare.type)])
    return np.concatenate(texts_of), np.concatenate(places_of).astype(np.int64), words


def _features(words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The words themselves and their beginnings as (hashes, whether the word is long enough)."""
    found = []
    for length in (0, *STEMS):
        part = pc.utf8_slice_codeunits(words, 0, length) if length else words
        code, distinct = encode_words(part)
        keys = (hash_words(distinct) ^ np.uint64(length)).view(np.int64)
        found.append((keys[code] if len(code) else keys, pc.utf8_length(part).to_numpy(zero_copy_only=False) >= max(2, length)))
    return found


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _select(documents: DataFrame, labels: DataFrame, most_labelled: int) -> DataFrame:
    """(``text``, ``toxic``) of the labelled documents, at most about ``most_labelled``."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n = known.count()
    if n > most_labelled:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most_labelled / n))
    return only(documents, "doc_id", "text").join(F.broadcast(known), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))


def fit(documents: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> ToxicityModel:
    """Learn spelling from every text of ``documents`` and toxicity from those with a row in ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  A document labelled twice
    counts as toxic if any row says so.  Without toxic rows every score is low.
    """
    spark = documents.sparkSession
    prepare_session(spark)
    spelling = fit_models(documents.select(F.lit("all").alias("name"), "text")).get("all") or CharacterModel()
    shared = spark.sparkContext.broadcast(spelling)
    rows = _select(documents, labels, most_labelled)

    def count(batches):
        restorer = Restorer(shared.value)
        for batch in chunks(batches, size=CHUNK_BYTES // 4):
            text, places, words = _words(batch.column("text"), restorer)
            size = max(1, len(words))
            pairs = _distinct(text * size + places)
            text, places, marked = pairs // size, pairs % size, batch.column("toxic").to_numpy()
            for keys, usable in _features(words):
                features, where = np.unique(keys, return_inverse=True)
                size = max(1, len(features))
                pairs = _distinct((text * size + where[places])[usable[places]])
                n = np.bincount(pairs % size, minlength=len(features))
                toxic = np.bincount(pairs % size, weights=marked[pairs // size], minlength=len(features)).astype(np.int64)
                seen = n > 0
                yield pa.RecordBatch.from_arrays([pa.array(features[seen]), pa.array(toxic[seen]), pa.array(n[seen])],
                                                 ["feature", "toxic", "n"])

    totals = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("n")).first()
    share = (totals.toxic + 0.5) / (totals.n + 1)
    counts = (rows.mapInArrow(count, "feature long, toxic long, n long").groupBy("feature")
              .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    # How far the toxic share of a feature's documents lies above the overall share, in standard errors.
    surprise = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    chosen = (counts.where("toxic >= 3").withColumn("surprise", surprise).where("surprise >= 5")
              .select("feature").toPandas()["feature"])
    features = np.sort(chosen.to_numpy(dtype=np.int64))
    listed = spark.sparkContext.broadcast(features)

    def active(batches):
        restorer = Restorer(shared.value)
        for batch in chunks(batches, size=CHUNK_BYTES // 4):
            text, place = _active(batch.column("text"), restorer, listed.value)
            order = np.argsort(text, kind="stable")
            parts = np.split(place[order], np.searchsorted(text[order], np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([p.tolist() for p in parts], pa.list_(pa.int32()))],
                                             ["toxic", "places"])

    # Equal rows are counted, so what reaches the driver is small and at most the labelled sample.
    design = (rows.mapInArrow(active, "toxic int, places array<int>").groupBy("toxic", "places")
              .agg(F.count("*").alias("n")).toPandas())
    weights, bias = _logistic(design, len(features))
    return ToxicityModel(spelling, features, weights, bias)


def _active(texts: pa.Array, restorer: Restorer, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a text and the place of one of its features in ``features`` (sorted hashes)."""
    text, places, words = _words(texts, restorer)
    size, found = max(1, len(features)), []
    for keys, usable in _features(words) if len(features) else ():
        place = np.minimum(np.searchsorted(features, keys), len(features) - 1)
        known = (usable & (features[place] == keys))[places]
        found.append(text[known] * size + place[places[known]])
    pairs = _distinct(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs // size, pairs % size


def _logistic(design, n_features: int, steps: int = 400, penalty: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights (never negative) and bias of a ridge logistic regression over sparse rows."""
    if not len(design):
        return np.zeros(n_features), -math.log(99)
    row = np.repeat(np.arange(len(design)), [len(p) for p in design.places])
    column = np.concatenate([np.asarray(p, dtype=np.int64) for p in design.places]) if len(row) else np.zeros(0, np.int64)
    # Copies of one document say little more than one of them does.
    often, toxic = np.sqrt(design.n.to_numpy(float)), design.toxic.to_numpy(float)
    weights, bias = np.zeros(n_features), math.log((toxic @ often + 1) / ((1 - toxic) @ often + 1))
    moment, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(bias + np.bincount(row, weights=weights[column], minlength=len(design)))))
        error = often * (p - toxic)
        slope = np.append(np.bincount(column, weights=error[row], minlength=n_features) + penalty * weights, error.sum())
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights = np.maximum(0, weights - move[:-1])
        bias -= move[-1]
    return weights, float(bias)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without any telling word.
    Whole texts are read; further columns are ignored.
    """
    return _scored(only(documents, "doc_id", "text"), model)


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that are not predicted toxic, all columns kept."""
    return _scored(documents, model, keep=True)


def _scored(documents: DataFrame, model: ToxicityModel, keep: bool = False) -> DataFrame:
    spark = documents.sparkSession
    prepare_session(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        fitted = shared.value
        restorer = Restorer(fitted.spelling)
        for batch in chunks(batches, size=CHUNK_BYTES // 4):
            text, place = _active(batch.column("text"), restorer, fitted.features)
            total = fitted.bias + np.bincount(text, weights=fitted.weights[place], minlength=batch.num_rows)
            value = 1 / (1 + np.exp(-total))
            if keep:
                yield batch.filter(pa.array(value < 0.5))
            else:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(value), pa.array((value >= 0.5).astype(np.int32))],
                                                 ["doc_id", "score", "predicted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(run, documents.schema if keep else f"doc_id {kind}, score double, predicted int")
