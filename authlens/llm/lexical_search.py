"""Ranked search of many items over all documents, term by term.

Documents are indexed in blocks: one row per block and term lists the places
and counts of the documents that hold it.  Terms belong to owners by how
common they are.  The items' bundles, one per block of documents, visit the
owners one after the other, the rarest terms first.  At each owner a bundle
meets its block's lists (a cogroup) and adds whole-number contributions to its
sparse accumulators.  What can no longer reach a block's first ten leaves the
bundle, which loses no result: the terms still to come have a known highest
contribution.

Scores: w * ((1000000000 * tf) div (1000 * tf + 8 * m)) summed over an item's
terms, with w = floor(1000 * ln((2N + 2) / (2 df + 1))) and
m = 25 + (75 * length * N) div (all lengths).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlens.llm.arrow_text import WORD_CHARACTERS, chunks, encode_words, only, owners, prepare_session, split_words
from authlens.session import checkpointed, new_work_dir

#: Documents of one index block and items of one bundle: a task holds a score for each pair of them.
BLOCK_DOCUMENTS = 4096
BUNDLE_ITEMS = 256
#: Owners: terms found in up to this share of all documents, and a last one for all others.
OWNER_SHARES = (0.01, 0.05, 0.2)
#: No term adds more than this times its weight.
HIGHEST = 1_000_000
#: Pairs of item and term (about 30 bytes each) up to which they are sent to every executor.
MOST_SENT = 1_000_000

_INDEX = "block long, term string, places array<int>, counts array<int>, ids array<long>"
_BUNDLE = "block long, bundle long, ids array<long>, lengths array<int>, items array<int>, places array<int>, scores array<long>"


def _index_blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Per block one row for each term, then one without a term that holds the rows' ids and lengths."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for batch in chunks(batches):
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            offsets, words = split_words(part.column("text"), WORD_CHARACTERS)
            codes, distinct = encode_words(words)
            pairs, counts = np.unique(codes.astype(np.int64) * part.num_rows + owners(offsets), return_counts=True)
            term, place = np.divmod(pairs, max(part.num_rows, 1))
            ends = np.append(np.searchsorted(term, np.arange(len(distinct))), len(term))
            n = len(distinct)
            whole = pa.array(np.append(ends, len(term) + part.num_rows), pa.int32())
            lengths = np.concatenate([counts, np.diff(offsets)])
            places = np.concatenate([place, np.arange(part.num_rows)])
            ids = pa.ListArray.from_arrays(pa.array(np.append(np.zeros(n + 1), part.num_rows), pa.int32()), part.column("id").cast(pa.int64()))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n + 1, number), pa.int64()), pa.concat_arrays([distinct.cast(pa.string()), pa.nulls(1, pa.string())]),
                pa.ListArray.from_arrays(whole, pa.array(places, pa.int32())), pa.ListArray.from_arrays(whole, pa.array(lengths, pa.int32())), ids],
                ["block", "term", "places", "counts", "ids"])
            number += 1


def build_index(texts: DataFrame, id_column: str, rows: int = BLOCK_DOCUMENTS) -> DataFrame:
    """An inverted index of ``texts``, stored in the shared work folder.

    Terms are runs of digits, letters and anything outside ASCII, with A-Z
    lower-cased.  Rows with ``term`` list where in their ``block`` it stands
    and how often; one row per block without ``term`` lists ids and lengths.
    """
    spark = texts.sparkSession
    prepare_session(spark)
    path = new_work_dir(spark, "index")
    (only(texts, id_column, "text").withColumnRenamed(id_column, "id")
     .mapInArrow(partial(_index_blocks, rows=rows), _INDEX).write.parquet(path))
    return spark.read.parquet(path)


def _weigh(searched: DataFrame, index: DataFrame, n_documents: int) -> DataFrame:
    """Terms of the items (``bundle``, ``term``, ``owner``) with the ``wanted`` items.

    Each wanted item has its ``place`` in the bundle, the term's ``weight``
    times its occurrences there, and the ``rest`` that later owners' terms can add.
    """
    terms = searched.where("term is not null")
    found = (index.where("term is not null").join(terms.select("term").distinct(), "term", "left_semi")
             .groupBy("term").agg(F.sum(F.size("places")).alias("df")))
    weight = F.floor(1000 * F.log((2 * F.lit(n_documents) + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") > share * n_documents).cast("int") for share in OWNER_SHARES)
    pairs = (terms.join(found.select("term", weight.alias("weight"), owner.alias("owner")).where("weight > 0"), "term")
             .select("term", "owner", "weight", F.col("block").alias("bundle"), F.explode(F.arrays_zip("places", "counts")).alias("at"))
             .select("term", "owner", "bundle", F.col("at.places").alias("place"), (F.col("weight") * F.col("at.counts")).alias("weight")))
    later = Window.partitionBy("bundle", "place").orderBy("owner").rangeBetween(1, Window.unboundedFollowing)
    wanted = F.struct("place", "weight", (F.coalesce(F.sum("weight").over(later), F.lit(0)) * HIGHEST).alias("rest"))
    return checkpointed(pairs.select("term", "owner", "bundle", wanted.alias("wanted"))
                        .groupBy("term", "owner", "bundle").agg(F.collect_list("wanted").alias("wanted")))


def _visit_owner(bundle: pa.Table, lists: pa.Table, total: int, n_documents: int, best: int) -> pa.Table:
    """Add what one owner's terms contribute to the accumulators of one bundle."""
    ids, lengths = (np.asarray(bundle.column(c)[0].values) for c in ("ids", "lengths"))
    norms = 25 + np.array([75 * n * n_documents // total for n in lengths.tolist()], np.int64)
    scores: dict[int, np.ndarray] = {}
    items, places, values = (np.asarray(bundle.column(c)[0].values) for c in ("items", "places", "scores"))
    for start, end in _runs(items):
        scores[int(items[start])] = np.zeros(len(ids), np.int64)
        scores[int(items[start])][places[start:end]] = values[start:end]
    rest: dict[int, int] = {}
    for at, tf, wanted in zip(*(lists.column(c) for c in ("places", "counts", "wanted"))):
        at, tf = np.asarray(at.values), np.asarray(tf.values).astype(np.int64)
        added = 1_000_000_000 * tf // (1000 * tf + 8 * norms[at])
        for item, weight, later in zip(*(wanted.values.field(c).to_pylist() for c in ("place", "weight", "rest"))):
            if item not in scores:
                scores[item] = np.zeros(len(ids), np.int64)
            scores[item][at] += weight * added
            rest[item] = later
    columns: list[list[np.ndarray]] = [[], [], []]
    for item in sorted(scores):
        values = scores[item]
        if item in rest and len(values) > best:
            values = np.where(values + rest[item] >= np.partition(values, -best)[-best], values, 0)
        kept = np.flatnonzero(values)
        for column, part in zip(columns, (np.full(len(kept), item), kept, values[kept])):
            column.append(part)
    lists_of = [pa.array([np.concatenate([np.zeros(0, np.int64), *c])], pa.list_(t)) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64()))]
    return pa.table([*(bundle.column(c) for c in ("block", "bundle", "ids", "lengths")), *lists_of],
                    names=["block", "bundle", "ids", "lengths", "items", "places", "scores"])


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    edges = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return list(zip(edges, edges[1:])) if len(values) else []


def search(documents: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """Each item's ``best`` documents: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; further columns are ignored.  Only scores above 0 are listed,
    equal ones by ascending ``doc_id`` (null first).  Null and empty texts
    hold no terms: such items find nothing and such documents are not found.
    Repeated documents are all ranked; repeated items are searched once, and
    different texts of one ``item_id`` are ranked one by one.
    """
    index = build_index(documents, "doc_id")
    blocks = index.where("term is null").select("block", "ids", F.col("counts").alias("lengths"))
    n, total = blocks.select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    searched = build_index(only(items, "item_id", "text").distinct(), "item_id", BUNDLE_ITEMS)
    terms = _weigh(searched, index, n)
    pairs = terms.agg(F.sum(F.size("wanted"))).first()[0] or 0
    bundles = [r.bundle for r in terms.select("bundle").distinct().collect()]
    none = [F.array().cast(f"array<{t}>").alias(c) for c, t in (("items", "int"), ("places", "int"), ("scores", "long"))]
    state = blocks.select("block", F.explode(F.array(*map(F.lit, bundles)).cast("array<long>")).alias("bundle"), "ids", "lengths", *none)
    for owner in range(len(OWNER_SHARES) + 1):
        own = terms.where(F.col("owner") == owner).select("term", "bundle", "wanted")
        lists = (index.where("term is not null").select(F.col("block").alias("in_block"), "term", "places", "counts")
                 .join(F.broadcast(own) if pairs <= MOST_SENT else own, "term").drop("term"))

        def visit(bundle: pa.Table, lists: pa.Table) -> pa.Table:
            return _visit_owner(bundle, lists, total, n, best)

        state = state.groupBy("block", "bundle").cogroup(lists.groupBy("in_block", "bundle")).applyInArrow(visit, _BUNDLE)
    hits = (state.select("bundle", "ids", F.explode(F.arrays_zip("items", "places", "scores")).alias("hit"))
            .select("bundle", F.col("hit.items").alias("place"), F.get("ids", F.col("hit.places")).alias("doc_id"), F.col("hit.scores").alias("score")))
    ranked = hits.withColumn("rank", F.row_number().over(
        Window.partitionBy("bundle", "place").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= best)
    names = (searched.where("term is null").select(F.col("block").alias("bundle"), F.posexplode("ids").alias("place", "item_id")))
    return ranked.join(names, ["bundle", "place"]).select("item_id", "rank", "doc_id", "score")
