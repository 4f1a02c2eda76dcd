"""Corpus operators on small made-up texts, compared with plain definitions of their results."""

import math
import os
import random
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from authlens.llm import (bpe, decontamination, jaccard_join, language_id, license_scan, line_dedup, revisits, toxicity,
                          url_filter, vector_dedup)

DOCUMENTS = "doc_id long, text string, lang string, source string, `place` int"


def _documents(spark, texts, langs=None):
    """Documents with one column more, whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, (langs or {}).get(i), f"site{i % 7}", i) for i, t in enumerate(texts)], DOCUMENTS)


def _words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


def test_encoding_equals_the_tokenizer_on_whole_texts(spark):
    from tokenizers import Tokenizer

    texts = [None, "", " \n", "It's 12 o'clock,\tÉTÉ é <|endoftext|>x 日本", "same same same", "same same same", "w" * 30_000, "a b " * 20_000]
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    decoded = bpe.decode_documents(bpe.encode_documents(_documents(spark, texts))).collect()
    assert len(decoded) == len(texts)
    for row in decoded:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(_documents(spark, [])).count() == 0


def test_leaks_and_their_removal(spark):
    item, short = _words(1, 30), ["tiny", "item"]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "Tiny item."), (9, None), (None, "")], "item_id long, text string")
    texts = [None, "", " ".join(_words(2, 40) + item[5:17] + _words(3, 40)), "a TINY, item here and more words follow", " ".join(item[:9]), " ".join(item)]
    documents = _documents(spark, texts)
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert found == {0: (0, 0, []), 1: (0, 0, []), 2: (92, 12, ["7"]), 3: (8, 2, ["8"]), 4: (9, 0, []), 5: (30, 30, ["7"])}
    left = {r.doc_id: r.text for r in decontamination.remove_leaks(documents, benchmark).collect()}
    assert left == {0: None, 1: "", 2: " ".join(_words(2, 40)) + "  " + " ".join(_words(3, 40)), 3: "a  here and more words follow", 4: texts[4]}
    assert short


def test_leaks_of_several_blocks_count_together(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)
    items = [_words(seed, 30) for seed in (21, 22, 23)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    assert sum(bool(a.vocabulary) for a in decontamination._automata(benchmark, 10)) > 1
    # Three items with 20 % of the words each: no single one makes up more than half, all together do.
    mixed = [word for item in items for word in item[:20]] + _words(24, 40)
    documents = _documents(spark, [" ".join(mixed), " ".join(items[0][:20] + _words(25, 40))])
    left = decontamination.remove_leaks(documents, benchmark).collect()
    assert [(r.doc_id, r.text.split()) for r in left] == [(1, _words(25, 40))]


@pytest.mark.parametrize("block_words", [1_000_000, 25])
def test_leaks_equal_looking_up_every_window(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    rng = random.Random(6)
    items = {str(i): [rng.choice("abc") for _ in range(rng.choice([0, 3, 12, 25]))] for i in range(12)}
    benchmark = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id string, text string")
    texts = [[rng.choice("abc") for _ in range(rng.randrange(60))] + rng.choice(list(items.values()))[:rng.randrange(8, 26)] for _ in range(60)]
    texts += [texts[0], []]
    expected = {}
    for i, words in enumerate(texts):
        hit, names = set(), set()
        for name, item in items.items():
            size = min(len(item), 10)
            windows = {tuple(item[a:a + size]) for a in range(len(item) - size + 1)} if item else set()
            for a in range(len(words) - size + 1):
                if tuple(words[a:a + size]) in windows:
                    hit.update(range(a, a + size))
                    names.add(name)
        expected[i] = (len(words), len(hit), sorted(names))
    documents = _documents(spark, [*(" ".join(t) for t in texts), None]).withColumnRenamed("lang", "hits")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert found == {**expected, len(texts): (0, 0, [])}
    left = {r.doc_id: r for r in decontamination.remove_leaks(documents, benchmark, most_covered=1).collect()}
    assert {i: len((r.text or "").split()) for i, r in left.items()} == {i: n - hit for i, (n, hit, _) in found.items()}


def test_similar_documents_against_all_pairs(spark):
    rng, texts = random.Random(5), [None, "", "One two", "one  TWO"]
    for seed in range(12):
        base = _words(seed + 50, rng.randint(5, 120))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = min(group[i], group[j])
    documents = _documents(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(documents).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(texts) - 10
    kept = jaccard_join.one_of_each_group(documents)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == documents.columns


def test_counters_of_one_task_hold_every_occurrence():
    batch = pa.RecordBatch.from_pydict({"text": ["one two three four five"] * 6000})
    pieces = list(jaccard_join._add_up(jaccard_join._count(iter([batch]))))
    assert sum(int(np.frombuffer(c, "<i4").sum()) for p in pieces for c in p.column("counts").to_pylist()) == 6000


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, other = " ".join(_words(31, 30)), " ".join(_words(32, 30))
    rows = [(5, one), (5, one), (None, one), (None, other), (None, other), (7, None)]
    kept = jaccard_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, one), (None, other), (7, None)], key=str)


def test_shared_lines_stay_in_one_document(spark):
    footer, own = "Read more on our partner pages today", "A line that stands on one site only, number "
    texts = [f"{own}{i}\n{footer}\nshort" for i in range(5)] + [None, ""]
    rows = {r.doc_id: r for r in line_dedup.remove_shared_lines(_documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(7)] == [texts[0], *[f"{own}{i}\nshort" for i in range(1, 5)], None, ""]
    assert [rows[i].n_removed for i in range(7)] == [0, 1, 1, 1, 1, 0, 0]


def test_line_removal_equals_counting_sites(spark, monkeypatch):
    rng = random.Random(12)
    lines = ["", "  ", "A line of more than twenty characters", "a LINE of more than twenty characters ", "Next page of this site, please", *(f"some other sentence, number {i}" for i in range(60))]
    rows = [(i, None if i % 40 == 0 else "\n".join(rng.choices(lines, k=rng.randrange(1, 9))), rng.choice([None, "a", "b", "c", "d"]), "kept", i, -i) for i in range(300)]
    rows += [rows[7], rows[7]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, removed string, n_lines int, removed_from int")
    places = {}
    for doc, text, site, *_ in rows:
        for line in (text or "").split("\n"):
            places.setdefault(line.strip().lower(), []).append((doc, site))
    shared = {line: min(p)[0] for line, p in places.items() if line and len({s for _, s in p if s}) >= 3}
    expected = sorted((r[0], None if r[1] is None else "\n".join(x for x in r[1].split("\n") if shared.get(x.strip().lower(), r[0]) == r[0]), *r[2:]) for r in rows)
    for most in (500_000, 0):
        monkeypatch.setattr(line_dedup, "MOST_SENT", most)
        found = line_dedup.without_shared_lines(documents)
        assert found.columns == documents.columns
        assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_long_lines_need_only_two_sites(spark):
    passage, notice = " ".join(_words(9, 50)), " ".join(_words(10, 49))
    texts = [f"{passage}\n{notice}", f"{notice}\n{passage}"]
    rows = line_dedup.remove_shared_lines(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], notice]


def test_short_lines_need_more_sites(spark):
    # "Contact us" has half of 20 characters, so it takes six sites; "Home" would take fifteen.
    texts = [f"Contact us\r\n\r\nHome\r\nnumber {i}" for i in range(6)]
    rows = line_dedup.remove_shared_lines(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], *[f"\r\nHome\r\nnumber {i}" for i in range(1, 6)]]
    fewer = line_dedup.remove_shared_lines(_documents(spark, texts[:5])).orderBy("doc_id").collect()
    assert [r.text for r in fewer] == texts[:5]


def test_similar_vectors_against_all_pairs(spark):
    rng, rows = random.Random(3), []
    for i in range(40):
        base = [rng.gauss(0, 1) for _ in range(16)]
        for _ in range(4):
            rows.append((len(rows), [x + rng.gauss(0, 0.15) for x in base], i % 2))
    rows += [(160, rows[0][1], 0), (161, rows[0][1], 1), (162, rows[0][1], None), (163, None, 0), (164, [0.0] * 16, 0), (165, [math.nan] * 16, 0), (166, [1.0], 0)]

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    usable = [r for r in rows if r[0] <= 161]
    links = {a[0]: [b[0] for b in usable if a[0] != b[0] and a[2] == b[2] and cosine(a[1], b[1]) >= 0.98] for a in usable}
    found = vector_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell_rows=10).collect()
    assert {r.vec_id: r.n_links for r in found} == {r[0]: len(links.get(r[0], [])) for r in rows}
    assert sum(map(len, links.values())) > 20
    assert all(r.kept == (r.component_id == r.vec_id) and r.component_id <= r.vec_id for r in found)


@pytest.mark.parametrize("width,count", [(3, 700), (24, 500), (5, 1)])
def test_cells_equal_comparing_all_centres(width, count):
    rng = np.random.default_rng(width)

    def units(n):
        found = rng.normal(size=(n, width))
        return found / np.linalg.norm(found, axis=1, keepdims=True)

    centres, vectors, reach = units(count), units(1500), 0.2
    centres[count // 2] = centres[0]
    row, cell, home = vector_dedup.CellIndex(centres).cells(vectors, reach)
    far = np.linalg.norm(vectors[:, None] - centres, axis=2)
    own = np.zeros(len(vectors), int)
    own[row[home]] = cell[home]
    assert home.sum() == len(vectors) and np.allclose(far[np.arange(len(vectors)), own], far.min(axis=1))
    # Two vectors within reach of each other meet in the nearest cell of one of them.
    cells = [set() for _ in vectors]
    for r, c in zip(row.tolist(), cell.tolist()):
        assert c not in cells[r]
        cells[r].add(c)
    close = np.argwhere(np.triu(np.linalg.norm(vectors[:, None] - vectors, axis=2) <= reach, 1))
    assert all(own[a] in cells[b] or own[b] in cells[a] for a, b in close.tolist())
    assert width > 3 or len(close) > 1000 and len(row) < 100 * len(vectors)


def test_licences(spark):
    texts = [None, "", "See the MIT License. GNU General Public License, gnu general license", "cc by" + " x" * 10 + " CC-BY",
             "Permission is hereby granted, free of charge, to every person obtaining a copy of this software"]
    found = [tuple(r)[1:7] for r in license_scan.scan_licenses(_documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [(0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (11, 2, 2, 4, "gpl,mit", "gpl,mit"),
                     (14, 2, 0, 12, "cc-by", "cc-by"), (16, 0, None, None, "", "mit")]


def test_repeated_phrases_are_no_notice(spark):
    # Made up from pieces of notices: one phrase again and again, and a notice's words far apart.
    notice = "redistribution and use in source and binary forms with or without modification are permitted"
    apart = " ".join(f"{a} {b} and so on" for a, b in zip(notice.split()[::2], notice.split()[1::2]))
    texts = ["in source and " * 8, apart, notice + " provided that", "x " * 9 + notice.replace("binary ", "")]
    found = license_scan.scan_licenses(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["", "", "bsd", "bsd"] and found[0].score < 0.5 and found[2].score == 1


def test_addresses(spark):
    urls = [None, "no address", "http://Best-Casino.example.com/en/1", "https://a.example.net/en/x?y", "https://a.example.net/fr/#b", "http://x.org/fr/", "http://garden.example.com/de"]
    pages = spark.createDataFrame([(i, u, "<p>garden casino best</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert found == [("", "", None, "allow"), ("", "", None, "allow"), ("best-casino.example.com", "/en/1", None, "block"),
                     ("a.example.net", "/en/x", "example.net/en/", "allow"), ("a.example.net", "/fr/", "net/", "block"),
                     ("x.org", "/fr/", "org/fr/", "allow"), ("garden.example.com", "/de", None, "allow")]
    assert url_filter._best_split("cheappills", {(1, 5): 9, (6, 5): 4, (1, 1): 1}, 100) == ["cheap", "pills"]


def test_disguised_words_are_restored_and_scored(spark):
    texts = ["the weather is fine and the garden is green"] * 30 + ["you are an idiot and the garden is green"] * 30
    labels = spark.createDataFrame([(i, int(i >= 30)) for i in range(60)], "doc_id long, toxic int")
    model = toxicity.fit(_documents(spark, texts), labels)
    cases = [None, "", "the garden is fine", "what an IDIOT", "what an 1d10t", "what an i d i o t", "an idiiiiot"]
    found = [r.predicted for r in toxicity.score(_documents(spark, cases), model).orderBy("doc_id").collect()]
    assert found == [0, 0, 0, 1, 1, 1, 1]


def test_disguises_of_every_kind_are_seen_through(spark):
    texts = ["the weather is fine and the garden is green"] * 30 + ["you are an idiot and the garden is green"] * 30
    labels = spark.createDataFrame([(i, int(i >= 30)) for i in range(60)], "doc_id long, toxic int")
    model = toxicity.fit(_documents(spark, texts), labels)
    # Disguised spellings made up for this test.
    toxic = ["an i-d-i-o-t", "an iidiioott", "an !diot", "an idi" + "o" * 45 + "t", " ".join("youareanidiot"),
             " ".join("thegardenisgreenandtheweatherisfineandyouareanidiot")]
    clean = ["the garden is green!", " ".join("thegardenisgreenandtheweatherisfineandthegardenisgreen")]
    found = [r.predicted for r in toxicity.score(_documents(spark, toxic + clean), model).orderBy("doc_id").collect()]
    assert found == [1] * len(toxic) + [0] * len(clean)


def test_languages_of_held_out_documents(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    documents = spark.read.parquet(os.path.join(root, "sf0.01", "documents.parquet"))
    models = language_id.fit(documents.where("doc_id % 2 = 0"))
    found = language_id.identify(documents.where("doc_id % 2 = 1"), models).join(documents.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.where("lang is not null and lang_pred <> 'und'").count()
    odd = language_id.identify(_documents(spark, [None, "", "12 — 3!"]), models).collect()
    assert [(r.lang_pred, r.score, r.accepted) for r in odd] == [("und", 0.0, False)] * 3


def test_limits_for_acceptance_come_from_every_labelled_text(spark):
    texts = spark.range(25_000).selectExpr("'en' as lang", "concat('word ', translate(id, '0123456789', 'abcdefghij')) as text", "id as doc_id")
    models = language_id.fit(texts)
    mean, spread = language_id.identify(texts, models).selectExpr("avg(cross_entropy)", "stddev(cross_entropy)").first()
    assert models.limits["en"] == pytest.approx(mean + language_id.TOLERANCE * spread, rel=1e-9)


def test_revisits(spark):
    def record(number, kind, minute, etag, url="http://A.example/x#top", status=200):
        headers = {"ETag": etag, "Content-Type": "text/html"} if kind == "response" else {"etag": etag, "Server": "s"}
        return (number, kind, url, datetime(2025, 1, 1, minute // 60, minute % 60), status, headers)

    records = [record(1, "response", 0, "a"), record(2, "response", 100, "b"), record(3, "response", 130, "c", status=500),
               record(4, "revisit", 50, "a"), record(5, "revisit", 200, "W/b", url="http://a.example:80/x"), record(6, "revisit", 201, "z"),
               record(7, "revisit", 0, "a"), record(8, "revisit", 9, "a", url=None)]
    frame = spark.createDataFrame(records, "record_id long, kind string, url string, fetched timestamp, status int, headers map<string,string>")
    found = {r.record_id: (r.original_id, r.resolution, r.headers.get("content-type")) for r in revisits.resolve_revisits(frame).collect()}
    assert found == {4: (1, "resolved", "text/html"), 5: (2, "resolved", "text/html"), 6: (2, "changed", None), 7: (None, "missing", None), 8: (None, "missing", None)}


def test_revisits_equal_searching_all_responses(spark):
    # Made-up records: few addresses, times and ids, so that all of them repeat or are missing.
    rng, rows = random.Random(14), []
    for _ in range(600):
        response = rng.random() < 0.4
        headers = rng.choice([None, {}, {"ETag": rng.choice("ab")}, {"Last-Modified": rng.choice("xy"), "Server": "s"}])
        rows.append((rng.choice([None, *range(90)]), "response" if response else "revisit", rng.choice([None, "http://a.example/", "http://b.example/x"]),
                     None if rng.random() < 0.05 else datetime(2025, 1, 1 + rng.randrange(3), rng.randrange(24)), 200 if response and rng.random() < 0.8 else 304, headers, "kept"))
    expected = []
    for number, kind, url, at, _, headers, _ in rows:
        if kind == "revisit":
            sent = {k.lower(): v for k, v in (headers or {}).items()}
            earlier = [(r[3], -1 if r[0] is None else r[0], sorted((k.lower(), v) for k, v in (r[5] or {}).items()))
                       for r in rows if r[1] == "response" and r[4] == 200 and url and r[2] == url and at and r[3] and r[3] < at]
            if not earlier:
                expected.append((number, url, None, "missing", sorted(sent.items())))
                continue
            _, original, stored = max(earlier, key=lambda e: (e[0], e[1], [(k, v) for k, v in e[2]]))
            stored = dict(stored)
            same = next((sent[k] == stored[k] for k in ("etag", "last-modified") if k in sent and k in stored), True)
            merged = {**stored, **{k: v for k, v in sent.items() if k != "server"}} if same else sent
            expected.append((number, url, None if original < 0 else original, "resolved" if same else "changed", sorted(merged.items())))
    frame = spark.createDataFrame(rows, "record_id long, kind string, url string, fetched timestamp, status int, headers map<string,string>, address string")
    found = [(r.record_id, r.url, r.original_id, r.resolution, sorted(r.headers.items())) for r in revisits.resolve_revisits(frame).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and {r[3] for r in found} == {"missing", "changed", "resolved"}
    assert revisits.resolve_revisits(frame.limit(0)).count() == 0


def test_near_copies_leave_one_whole_document(spark, tmp_path):
    # Made-up pages: five near copies on five sites, and five texts that only share a footer.
    import corpus_pipeline

    shared = [" ".join(_words(50 + i, 25)) for i in range(5)]
    footer = "Read more on our partner pages today"
    texts = ["\n".join([*shared, f"seen {i} times"]) for i in range(5)] + ["\n".join([" ".join(_words(80 + i, 40)), footer]) for i in range(5)]
    left = _documents(spark, texts)
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_duplicates):
        left = stage(spark, left, str(tmp_path))
    found = {r.doc_id: r.text for r in left.collect()}
    assert found == {0: texts[0], 5: texts[5], **{i: texts[i].split("\n")[0] for i in range(6, 10)}}
