"""Judging web addresses by rules and, where no rule fits, by the words in them.

Names run together (``cheappills``) are split into words by a unigram Viterbi
search; word frequencies come from the pages' own text.  A multinomial naive
Bayes model then compares how often each word occurs in addresses that contain
a seed word and in all others.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrow_text import only, prepare_session
from authlens.session import checkpointed

#: (rule, verdict).  A rule fits its host and all subdomains where the path begins with the rule's.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Words that mark an address as unwanted; the model learns what else such addresses contain.
SEED_WORDS = ["ads", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "payday", "pharmacy",
              "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx"]
#: Longest word looked for: as long as a part of a host name can be.
LONGEST_WORD = 63
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_urls(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` (lower case) and ``path`` of each ``url``; both are empty without ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return only(pages, "page_id", "url").select(
        "page_id", F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(url, pattern, 2).alias("path"))


def word_counts(pages: DataFrame) -> DataFrame:
    """How often each word stands in the visible text of ``html``: ``piece``, ``n``."""
    text = F.regexp_replace(F.coalesce(F.col("html"), F.lit("")), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    return (pages.select(F.explode(F.split(F.lower(text), r"[^a-z]+")).alias("piece"))
            .where(F.length("piece").between(1, LONGEST_WORD)).groupBy("piece").agg(F.count("*").alias("n")))


def segment(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Split each distinct ``name`` (letters only) into its most probable ``words``.

    A part that never occurs as a word costs ten times more for each letter.
    """
    prepare_session(names.sparkSession)
    total = counts.agg(F.sum("n")).first()[0] or 1
    pieces = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")).select(
        "name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))).alias("size"))
    # Single letters stay even where unknown, so that every name keeps a row.
    known = (pieces.withColumn("piece", F.expr("substring(name, start, size)")).join(counts, "piece", "left")
             .where("n is not null or size = 1"))
    lattices = known.groupBy("name").agg(F.collect_list(F.struct("start", "size", "n")).alias("pieces"))

    def search(batches):
        for batch in batches:
            names, found = batch.column("name").to_pylist(), batch.column("pieces").to_pylist()
            words = [_best_split(name, {(p["start"], p["size"]): p["n"] for p in parts}, total) for name, parts in zip(names, found)]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return lattices.mapInArrow(search, "name string, words array<string>")


def _best_split(name: str, counts: dict[tuple[int, int], int | None], total: int) -> list[str]:
    """The cheapest words that make up ``name``; of equally cheap ways, the one with the shorter last word."""
    unknown = [math.log(total) + size * math.log(10) for size in range(LONGEST_WORD + 1)]
    costs, sizes = [0.0], [0]
    for end in range(1, len(name) + 1):
        ways = []
        for size in range(1, min(end, LONGEST_WORD) + 1):
            n = counts.get((end - size + 1, size))
            ways.append((costs[end - size] + (math.log(total / n) if n else unknown[size]), size))
        cost, size = min(ways)
        costs.append(cost)
        sizes.append(size)
    words, end = [], len(name)
    while end:
        words.append(name[end - sizes[end]:end])
        end -= sizes[end]
    return words[::-1]


def _fitting_rule(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """The longest fitting rule of each row, found by joining every ending of its host to the rules' hosts."""
    table = urls.sparkSession.createDataFrame([(r, r.split("/")[0], r[r.index("/"):], v) for r, v in rules],
                                              "rule string, ending string, start string, verdict string")
    labels = F.split("host", r"\.")
    endings = urls.select("row", "path", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("ending"))
    return (endings.join(table, "ending").where(F.expr("startswith(path, start)")).groupBy("row")
            .agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
            .select("row", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, seed_words: list[str] = SEED_WORDS) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``words``.

    ``verdict`` is that of the longest fitting rule, else ``block`` where the
    model's probability ``score`` reaches 0.5.  Addresses that are null or have
    no ``://`` have no words and are judged by how common unwanted ones are.
    Repeated rows come back as often as they came; further columns are ignored.
    """
    urls = checkpointed(split_urls(pages).withColumn("row", F.monotonically_increasing_id()))
    # The last label of a host (com, org) says nothing about its owner.
    text = F.concat_ws(" ", F.regexp_replace("host", r"\.?[^.]*$", ""), F.translate("path", _UPPER, _LOWER))
    runs = urls.select("row", F.explode(F.array_distinct(F.split(text, "[^a-z]+"))).alias("name")).where("name <> ''")
    segmented = segment(runs.select("name").distinct(), word_counts(pages))
    words = checkpointed(runs.join(segmented, "name").groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("words")))
    unwanted = F.arrays_overlap("words", F.array(*map(F.lit, seed_words)))
    counts = (words.select(unwanted.cast("int").alias("unwanted"), F.explode("words").alias("word")).groupBy("word")
              .agg(F.sum("unwanted").alias("bad"), F.count("*").alias("n")))
    sums = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).first()
    pages_seen = words.agg(F.coalesce(F.sum(unwanted.cast("int")), F.lit(0)).alias("bad"), F.count("*").alias("n")).first()
    prior = math.log((pages_seen.bad + 1) / (pages_seen.n - pages_seen.bad + 1))
    weight = (F.log((F.col("bad") + 1) / (sums.bad + sums.kinds + 1))
              - F.log((F.col("n") - F.col("bad") + 1) / (sums.n - sums.bad + sums.kinds + 1)))
    evidence = (words.select("row", F.explode("words").alias("word")).join(counts.select("word", weight.alias("weight")), "word")
                .groupBy("row").agg(F.sum("weight").alias("evidence")))
    score = 1 / (1 + F.exp(-(F.lit(prior) + F.coalesce("evidence", F.lit(0.0)))))
    return (urls.join(_fitting_rule(urls, rules), "row", "left").join(words, "row", "left").join(evidence, "row", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
                    score.alias("score"), F.coalesce("words", F.array().cast("array<string>")).alias("words")))
