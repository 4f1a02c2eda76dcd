"""Near-duplicate documents: all pairs whose sets of word n-grams are similar enough.

1. Counters over all n-grams tell common ones from rare ones.  Two similar
   sets must share one of the rarest quarter of their n-grams, so documents
   that share none of these never meet.
2. Each set is also a point: its n-grams are hashed into groups and counted.
   Among the sets that share a rare n-gram, an R-tree over the points bounds
   the overlap of a set with a whole node by the sum of the smaller counts.
   Sets connected by pairs that pass the bound form a neighbourhood.
3. Inside a neighbourhood, pairs that pass the bound are compared exactly.

Documents with equal sets count as one throughout.  Neighbourhoods of more
than ``PART_ROWS`` sets are dealt into parts, and each pair of parts is
compared in a task of its own.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrow_text import (BETWEEN_SPACES, chunks, encode_words, group_bounds, hash_words, linked_groups, mix, only, owners,
                                     prepare_session, split_words, whole_groups)
from authlens.operators.components import connected_components
from authlens.session import checkpointed

WORDS = 5
#: Similarity from which two sets are linked, in hundredths.
LEAST_PERCENT = 75
COUNTERS = 1 << 22
#: Groups that n-grams are hashed into: the dimensions of the R-tree.
GROUPS = 512
NODE_ROWS = 16
PART_ROWS = 1000
#: A task takes about so many documents that share one n-gram; more are dealt to several.
SHARED_ROWS = 5_000
#: Neighbourhood members up to this number are sent to every executor (16 bytes each), more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's n-grams; a shorter text is one n-gram, an empty one none."""
    offsets, words = split_words(texts, BETWEEN_SPACES)
    places, distinct = encode_words(words)
    word = mix(hash_words(distinct))[places] if len(places) else np.zeros(0, np.uint64)
    grams = np.zeros(max(0, len(word) - size + 1), np.uint64)
    for i in range(size):
        grams = grams * _FACTOR + word[i:i + len(grams)]
    grams = mix(grams)
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= size:
            found = np.sort(grams[start:end - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for value in word[start:end]:
                whole = whole * _FACTOR + value
            sets.append(mix(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _name(found: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    with np.errstate(over="ignore"):
        total = np.array([mix(found + _FACTOR).sum(dtype=np.uint64) + np.uint64(len(found))])
    return int(mix(total).view(np.int64)[0])


def _count(batches):
    """Counters of this task's n-grams, in pieces."""
    total = np.zeros(COUNTERS, np.int64)
    for batch in chunks(batches):
        sets = shingle_sets(batch.column("text"))
        total += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    pieces = np.minimum(total, 2**31 - 1).astype("<i4").reshape(-1, 1 << 14)
    used = np.flatnonzero(pieces.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([zlib.compress(pieces[i].tobytes(), 1) for i in used], pa.binary())],
                                     ["piece", "counts"])


def _add_up(batches):
    piece, total = None, None
    for batch in batches:
        for at, packed in zip(batch.column("piece").to_pylist(), batch.column("counts").to_pylist()):
            if at != piece:
                if piece is not None:
                    yield _piece(piece, total)
                piece, total = at, np.zeros(1 << 14, np.int64)
            total += np.frombuffer(zlib.decompress(packed), "<i4")
    if piece is not None:
        yield _piece(piece, total)


def _piece(piece: int, total: np.ndarray) -> pa.RecordBatch:
    counts = np.minimum(total, 2**31 - 1).astype("<i4").tobytes()
    return pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([counts], pa.binary())], ["piece", "counts"])


def _counters(texts: DataFrame) -> np.ndarray:
    """How often n-grams of each counter occur in all texts; 16 MB whatever their number."""
    counts = np.zeros((COUNTERS >> 14, 1 << 14), np.int32)
    pieces = (texts.select("text").mapInArrow(_count, "piece int, counts binary").repartition("piece").sortWithinPartitions("piece")
              .mapInArrow(_add_up, "piece int, counts binary"))
    for row in pieces.toLocalIterator():
        counts[row.piece] = np.frombuffer(row.counts, "<i4")
    return counts.ravel()


def _names(batches):
    for batch in chunks(batches):
        sets = shingle_sets(batch.column("text"))
        points = [zlib.compress(p.astype("<i4").tobytes(), 1) for p in _points(sets)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_name(s) if len(s) else None for s in sets], pa.int64()),
             pa.array(points, pa.binary())], ["doc_id", "n_shingles", "name", "point"])


def _points(sets: list[np.ndarray]) -> np.ndarray:
    """How many members of each set fall into each group."""
    return np.stack([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets]).astype(np.int32)


def _neighbours(texts: DataFrame, points: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that connect the names of all sets that share a rare n-gram and may be similar."""
    shared = texts.sparkSession.sparkContext.broadcast(_counters(texts))

    def rarest(batches):
        for batch in chunks(batches):
            grams, names, done = [], [], set()
            for found in shingle_sets(batch.column("text")):
                name = _name(found) if len(found) else None
                if name is None or name in done:
                    continue
                done.add(name)
                # At least LEAST_PERCENT of the n-grams are shared, so one of the others and one more is.
                size = len(found) - -(-LEAST_PERCENT * len(found) // 100) + 1
                common = shared.value[(found % np.uint64(COUNTERS)).astype(np.int64)]
                grams.append(found[np.argsort(common, kind="stable")[:size]])
                names.append(np.full(size, name))
            if grams:
                gram, name = np.concatenate(grams), np.concatenate(names)
                often = shared.value[(gram % np.uint64(COUNTERS)).astype(np.int64)]
                part = (name.view(np.uint64) % (1 + often // SHARED_ROWS).astype(np.uint64)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(part), pa.array(name)], ["gram", "part", "name"])

    def share(batches):
        """Names that share an n-gram, as rows of a group named after its members.

        Where an n-gram's names are dealt into parts, each is an edge to the
        first of its part instead, and the firsts are passed on with the n-gram.
        """
        for table in whole_groups(batches, "gram"):
            gram, part, name = (table.column(c).to_numpy() for c in ("gram", "part", "name"))
            new = np.append(True, (gram[1:] != gram[:-1]) | (part[1:] != part[:-1]))
            once = new | np.append(True, name[1:] != name[:-1])
            gram, name, new = gram[once], name[once], new[once]
            start = np.flatnonzero(new)
            run = np.cumsum(new) - 1
            often = shared.value[(gram[start].view(np.uint64) % np.uint64(COUNTERS)).astype(np.int64)] >= SHARED_ROWS
            members = np.add.reduceat(mix(name), start).view(np.int64)
            several = np.diff(np.append(start, len(name))) > 1
            for kind, rows, other in ((0, (several & ~often)[run], members[run]), (1, (several & often)[run] & ~new, name[start][run]),
                                      (2, often[run] & new, gram)):
                yield pa.RecordBatch.from_arrays([pa.array(name[rows]), pa.array(other[rows]), pa.array(np.full(int(rows.sum()), kind, np.int32))],
                                                 ["name", "other", "kind"])

    def link(batches):
        for table in whole_groups(batches, "other"):
            other, name = table.column("other").to_numpy(), table.column("name").to_numpy()
            points = np.stack([np.frombuffer(zlib.decompress(p), "<i4") for p in table.column("point").to_pylist()])
            a, b = [], []
            for start, end in group_bounds(other):
                first = CountTree(points[start:end]).neighbourhoods()
                a.append(name[start:end])
                b.append(name[start:end][first])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    found = checkpointed(texts.select("text").mapInArrow(rarest, "gram long, part int, name long").repartition("gram", "part")
                         .sortWithinPartitions("gram", "part", "name").mapInArrow(share, "name long, other long, kind int").distinct())
    near = (found.where("kind = 0").join(points, "name").select("name", "other", "point")
            .repartition("other").sortWithinPartitions("other").mapInArrow(link, "a long, b long"))
    firsts = found.where("kind = 2")
    across = firsts.join(firsts.groupBy("other").agg(F.min("name").alias("b")), "other").select(F.col("name").alias("a"), "b")
    return near.unionByName(found.where("kind = 1").select(F.col("name").alias("a"), F.col("other").alias("b"))).unionByName(across)


class CountTree:
    """An R-tree over count vectors, packed by size: leaves of ``NODE_ROWS`` points and one level of boxes."""

    def __init__(self, points: np.ndarray):
        self.points, self.sizes = points, points.sum(axis=1)
        self.order = np.argsort(self.sizes, kind="stable")
        starts = np.arange(0, len(points), NODE_ROWS)
        self.boxes = np.maximum.reduceat(self.points[self.order], starts, axis=0)
        self.smallest = self.sizes[self.order][starts]

    def near(self, row: int, wanted: np.ndarray) -> np.ndarray:
        """Those of the ``wanted`` rows whose overlap with ``row`` may be large enough, judging by the counts."""
        point, size = self.points[row], self.sizes[row]
        nodes = np.flatnonzero(_enough(np.minimum(self.boxes, point).sum(axis=1), size + self.smallest))
        rows = (nodes[:, None] * NODE_ROWS + np.arange(NODE_ROWS)).ravel()
        rows = self.order[rows[rows < len(self.order)]]
        rows = rows[wanted[rows]]
        return rows[_enough(np.minimum(self.points[rows], point).sum(axis=1), size + self.sizes[rows])]

    def neighbourhoods(self) -> np.ndarray:
        """For each row the first one it is connected to by pairs that pass the bound."""
        first, left = np.arange(len(self.points)), np.ones(len(self.points), dtype=bool)
        for row in range(len(self.points)):
            if left[row]:
                left[row], waiting = False, [row]
                while waiting and left.any():
                    found = self.near(waiting.pop(), left)
                    first[found], left[found] = row, False
                    waiting.extend(found.tolist())
        return first


def _enough(shared: np.ndarray, both: np.ndarray) -> np.ndarray:
    """Whether ``shared`` of ``both`` sets' members together reach the similarity."""
    return 100 * shared >= LEAST_PERCENT * (both - shared)


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one it is connected to by links."""
    tree = CountTree(_points(sets))
    bounds = np.concatenate([[0], np.cumsum(tree.sizes)])
    distinct, member = np.unique(np.concatenate(sets), return_inverse=True)
    links, present = np.zeros((len(sets), len(sets)), dtype=bool), np.zeros(len(distinct), dtype=bool)
    for row in range(len(sets)):
        rows = tree.near(row, np.arange(len(sets)) > row)
        if len(rows):
            own = member[bounds[row]:bounds[row + 1]]
            present[own] = True
            shared = np.array([np.count_nonzero(present[member[bounds[r]:bounds[r + 1]]]) for r in rows.tolist()])
            present[own] = False
            good = rows[_enough(shared, tree.sizes[row] + tree.sizes[rows])]
            links[row, good] = links[good, row] = True
    return linked_groups(links)


def _compare(batches):
    for table in whole_groups(batches, "block"):
        blocks = table.column("block").to_numpy()
        sets = [s for b in chunks(iter(table.to_batches())) for s in shingle_sets(b.column("text"))]
        a, b = [], []
        for start, end in group_bounds(blocks):
            own = {_name(s): s for s in sets[start:end]}
            names = np.array(sorted(own))
            if len(names) > 1:
                first = linked_sets([own[n] for n in names.tolist()])
                a.append(names)
                b.append(names[first])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def similar_documents(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of five-word n-grams (words stand
    between white space, A-Z in lower case) have a Jaccard similarity of 0.75 or
    more.  ``component_id`` is the smallest ``doc_id`` reachable by links, the
    document's own without any.  Null and empty texts have no n-grams and no
    links.  Repeated rows come back as often as they came; further columns are
    ignored.  ``doc_id`` is a whole number.
    """
    prepare_session(documents.sparkSession)
    texts = only(documents, "doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    named = checkpointed(texts.mapInArrow(_names, f"doc_id {kind}, n_shingles long, name long, point binary"))
    points = named.where("name is not null").groupBy("name").agg(F.first("point").alias("point"))
    near = connected_components(_neighbours(texts, points))
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    members = (named.join(near.withColumnRenamed("node", "name"), "name").groupBy("name", "component").agg(F.min("doc_id").alias("doc_id"))
               .join(sizes, "component").select("doc_id", "component", "parts", F.pmod(F.hash("name"), F.col("parts")).alias("part")))
    members = checkpointed(members)
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    # Each set meets the sets of its own part and of every other part of its neighbourhood.
    blocks = texts.join(members, "doc_id").select("text", F.explode(F.expr(
        "transform(sequence(0, parts - 1), i -> xxhash64(component, least(i, part), greatest(i, part)))")).alias("block"))
    links = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "name")
    grouped = named.join(groups, "name", "left").withColumn("component", F.coalesce("component", "name"))
    firsts = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(firsts, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """One row of each group of linked documents, all columns kept: the one with the smallest id.

    Rows are told apart by a key of their own, so rows delivered twice and
    copies without an id go as well.  Null and empty texts have no links and stay.
    """
    rows = checkpointed(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")))
    linked = similar_documents(rows.select(F.col("row").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row"), "component_id")
    linked = checkpointed(linked.join(rows.select("row", "document.doc_id"), "row"))
    firsts = linked.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row")
    extra = checkpointed(linked.select("row").join(firsts, "row", "left_anti"))
    if extra.count() <= BROADCAST_ROWS:
        extra = F.broadcast(extra)
    return rows.join(extra, "row", "left_anti").select("document.*")
