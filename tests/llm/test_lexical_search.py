"""Ranked search compared with scoring every pair of item and document."""

import math
import random
import re
from collections import Counter

from authlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _brute_force(documents, items, best=10):
    counts = [(doc, Counter(_terms(text))) for doc, text in documents]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in set(items):
        scores = []
        for doc, c in counts:
            m = 25 + 75 * sum(c.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in _terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found)


def _searched(spark, documents, items, best=10):
    # The further columns have names that the search uses itself.
    docs = spark.createDataFrame([(*d, 1, 2) for d in documents], "doc_id long, text string, id int, term int").repartition(5)
    wanted = spark.createDataFrame([(*i, 1, 2) for i in items], "item_id long, text string, block int, place int")
    return sorted(tuple(r) for r in lexical_search.search(docs, wanted, best).select("item_id", "rank", "doc_id", "score").collect())


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É", "x1", "THE"]
    weights = [1 / (i + 1) for i in range(len(words))]
    documents = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 80)))) for i in range(900)]
    documents += [(900, None), (901, ""), (902, "-- .. "), (903, "W7 w7, w7"), (904, "the " * 200_000 + "w299"), (5, documents[5][1]), (905, documents[5][1])]
    items = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 40)))) for i in range(30)]
    items += [(30, None), (31, "unheard"), (32, "w7 W7"), (32, "w7 W7")]
    expected = _brute_force(documents, items)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 64)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 8)
    assert _searched(spark, documents, items) == expected
    monkeypatch.setattr(lexical_search, "MOST_SENT", 0)
    assert _searched(spark, documents, items) == expected


def test_nothing_to_search(spark):
    assert _searched(spark, [], [(1, "a")]) == []
    assert _searched(spark, [(1, "a")], []) == []
    assert _searched(spark, [(1, None)], [(1, "a")]) == []
