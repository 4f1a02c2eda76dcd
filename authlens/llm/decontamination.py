"""Finding and removing benchmark passages in training documents.

A generalised suffix automaton over the words of all benchmark items reads
each document once and knows, at every word, the longest run of words ending
there that also occurs in some item.  A run of ``window`` words, or a whole
shorter item, is a leak.  Only stretches whose neighbouring words also stand
side by side in an item reach the automaton; all others cannot match.

The automaton is built from at most ``BLOCK_WORDS`` benchmark words at a time,
so what a task holds has a fixed bound.  A larger benchmark is dealt into
blocks, and each block reads the documents once, in tasks of its own.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens.llm.arrow_text import WORD_CHARACTERS, chunks, encode_words, only, prepare_session, split_words

BLOCK_WORDS = 1_000_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class SuffixAutomaton:
    """All word sequences that occur in any item, with the items they occur in."""

    def __init__(self, items: list[tuple[str | None, list[str]]], window: int):
        self.window = window
        self.vocabulary: dict[str, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words])
                 for name, words in items if words]
        for _, words in coded:
            state = 0
            for word in words:
                state = self._append(state, word)
        self.shortest = min((min(len(words), window) for _, words in coded), default=0)
        self.items: list[set[str]] = [set() for _ in self.next]
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        pairs = set()
        for name, words in coded:
            pairs.update(zip(words, words[1:]))
            state = 0
            for word in words:
                state = self.next[state][word]
                above = state
                while name is not None and above > 0 and name not in self.items[above]:
                    self.items[above].add(name)
                    above = self.link[above]
            if len(words) < window:
                # The state whose shortest to longest sequences include this item's.
                while self.length[self.link[state]] >= len(words):
                    state = self.link[state]
                self.short.setdefault(state, []).append((len(words), name))
        size = max(1, len(self.vocabulary))
        self.pairs = np.array(sorted(a * size + b for a, b in pairs), dtype=np.int64)

    def _append(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None
        if known is None:
            new = self._state(self.length[last] + 1, {}, 0)
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = new
                last = self.link[last]
            if last < 0:
                return new
            known = self.next[last][word]
            if self.length[known] == self.length[last] + 1:
                self.link[new] = known
                return new
        copy = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        if new is None:
            return copy
        self.link[new] = copy
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def leaks(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, end, items) of each leaked window, in order of its end."""
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            above = state
            while above > 0:
                for size, name in self.short.get(above, ()):
                    if size <= matched:
                        yield at - size, at, set() if name is None else {name}
                if matched >= self.window and self.length[self.link[above]] < self.window <= self.length[above]:
                    yield at - self.window, at, self.items[above]
                above = self.link[above]

    def search(self, offsets: np.ndarray, coded: np.ndarray) -> dict[int, tuple[np.ndarray, set[str]]]:
        """For each text with a leak: which of its words are hit, and the items."""
        found: dict[int, tuple[np.ndarray, set[str]]] = {}
        if not self.shortest or not len(coded):
            return found
        # A stretch goes on while two words in a row stand in a row in some item.
        joined = np.zeros(len(coded), dtype=bool)
        both = np.flatnonzero((coded[:-1] >= 0) & (coded[1:] >= 0))
        if len(both) and len(self.pairs):
            keys = coded[both].astype(np.int64) * len(self.vocabulary) + coded[both + 1]
            place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            joined[both[self.pairs[place] == keys] + 1] = True
        joined[offsets[:-1][offsets[:-1] < len(coded)]] = False
        starts = np.flatnonzero(~joined)
        sizes = np.diff(np.append(starts, len(coded)))
        keep = (sizes >= self.shortest) & (coded[starts] >= 0)
        for start, size in zip(starts[keep].tolist(), sizes[keep].tolist()):
            text = int(np.searchsorted(offsets, start, "right")) - 1
            for first, end, names in self.leaks(coded[start:start + size].tolist()):
                if text not in found:
                    found[text] = (np.zeros(int(offsets[text + 1] - offsets[text]), dtype=bool), set())
                base = start - int(offsets[text])
                found[text][0][base + first:base + end] = True
                found[text][1].update(names)
        return found


def _coded(texts: pa.Array, vocabulary: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    offsets, words = split_words(texts, WORD_CHARACTERS)
    places, distinct = encode_words(words)
    known = np.fromiter((vocabulary.get(w, -1) for w in distinct.to_pylist()), np.int64, len(distinct))
    return offsets, known[places] if len(places) else np.zeros(0, np.int64)


def _automata(benchmark: DataFrame, window: int) -> Iterator[SuffixAutomaton]:
    """One automaton per block of items; the number of blocks follows the benchmark's size."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(characters / (4 * BLOCK_WORDS)))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        yield SuffixAutomaton([(r.item, [w.translate(_LOWER_AZ) for w in _WORD.findall(r.text)]) for r in rows], window)


_LOWER_AZ = {c: c + 32 for c in range(65, 91)}


def _with_hits(documents: DataFrame, benchmark: DataFrame, window: int, hits: str, items: str, n_words: str) -> DataFrame:
    """``documents`` with the places of each text's hit words, the items found in it, and its number of words.

    The first block of items marks the rows as they are read.  Each further
    block reads the texts in tasks of its own, so a task holds one automaton
    however large the benchmark is; what these find joins the rows by text.
    """
    spark = documents.sparkSession
    prepare_session(spark)
    first, *others = [spark.sparkContext.broadcast(automaton) for automaton in _automata(benchmark, window)]

    def mark(batches):
        for batch in chunks(batches):
            offsets, coded = _coded(batch.column("text"), first.value.vocabulary)
            found = first.value.search(offsets, coded)
            marks = [np.flatnonzero(found[i][0]) if i in found else [] for i in range(batch.num_rows)]
            names = [sorted(found[i][1]) if i in found else [] for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(marks, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string())), pa.array(np.diff(offsets), pa.int64())],
                [*batch.schema.names, hits, items, n_words])

    def scan(shared):
        def found_texts(batches):
            for batch in chunks(batches):
                offsets, coded = _coded(batch.column("text"), shared.value.vocabulary)
                found = shared.value.search(offsets, coded)
                texts = batch.column("text").take(pa.array(list(found), pa.int64())).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
                     pa.array([np.flatnonzero(hit) for hit, _ in found.values()], pa.list_(pa.int32())),
                     pa.array([sorted(names) for _, names in found.values()], pa.list_(pa.string()))], ["key", "hits", "items"])
        return found_texts

    added = T.StructType([T.StructField(hits, T.ArrayType(T.IntegerType())), T.StructField(items, T.ArrayType(T.StringType())),
                          T.StructField(n_words, T.LongType())])
    marked = documents.mapInArrow(mark, T.StructType([*documents.schema.fields, *added.fields]))
    if not others:
        return marked
    scans = [documents.select("text").mapInArrow(scan(shared), "key string, hits array<int>, items array<string>") for shared in others]
    # Copies of a text give equal rows, so a text keeps one row for each block at most.
    found = functools.reduce(DataFrame.unionByName, scans).distinct().groupBy("key").agg(
        F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"))
    found = found.select(F.struct("key", "hits", "items").alias("_".join(["more", *documents.columns])))
    more = found[found.columns[0]]
    merged = marked.join(found, F.sha2(marked["text"], 256) == more["key"], "left")

    def both(name: str, field: str) -> F.Column:
        return F.when(more.isNull(), marked[name]).otherwise(F.array_sort(F.array_union(marked[name], more[field]))).alias(name)

    return merged.select(*[marked[c] for c in documents.columns], both(hits, "hits"), both(items, "items"), marked[n_words])


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` and ``items``.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.  ``n_hit`` counts the document's words inside any occurrence
    of a window; ``items`` are the ids (as text, distinct) of items with
    occurring windows.  Null and empty texts have no words and no hits; an
    item without an id counts hits but is not listed; repeated documents and
    items are treated alike each time; further columns are ignored.
    """
    found = _with_hits(only(documents, "doc_id", "text"), benchmark, window, "hits", "items", "n_words")
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), "items")


def remove_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                 most_covered: float = 0.5) -> DataFrame:
    """The documents without their leaked passages, all columns kept.

    Leaked words go together with the separators between them.  A document
    with more than ``most_covered`` of its words leaked is dropped whole.
    Texts without a leak (null and empty ones too) come back unchanged.
    """
    # Every block reads the unchanged text; only then is it decided what goes.
    columns = documents.columns
    hits, items, n_words = ("_".join([name, *columns]) for name in ("hits", "items", "words"))
    marked = _with_hits(documents, benchmark, window, hits, items, n_words).drop(items)

    def clean(batches):
        for batch in chunks(batches):
            marks, column = batch.column(hits).to_pylist(), batch.schema.get_field_index("text")
            if any(marks):
                texts, keep = batch.column(column).to_pylist(), np.ones(batch.num_rows, dtype=bool)
                for i, (places, total) in enumerate(zip(marks, batch.column(n_words).to_pylist())):
                    if places:
                        hit = np.zeros(total, dtype=bool)
                        hit[places] = True
                        keep[i] = hit.mean() <= most_covered
                        texts[i] = _without(texts[i], hit)
                field = batch.schema.field(column)
                batch = batch.set_column(column, field, pa.array(texts, field.type)).filter(pa.array(keep))
            yield batch.select(columns)

    return marked.mapInArrow(clean, documents.schema)


def _without(text: str, hit: np.ndarray) -> str:
    """``text`` without the marked words and what stands between them."""
    spans = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).reshape(-1, 2)
    kept, at = [], 0
    for first, end in edges.tolist():
        kept.append(text[at:spans[first][0]])
        at = spans[end - 1][1]
    return "".join(kept) + text[at:]
