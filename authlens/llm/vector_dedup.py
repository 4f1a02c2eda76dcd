"""Near-duplicate vectors, found through randomly rotated binary codes.

Vectors of one label are dealt into cells around sampled centres.  In a cell
each vector, seen from the centre, is rotated at random and kept as signs with
one correction factor: how well the signs match the vector itself.  Signs and
factor give an unbiased estimate of any inner product and bounds on its error.
Only pairs that the bounds leave open are computed exactly, in double precision.

A vector close to the border of a neighbouring cell is compared there as well,
so no pair is lost between cells.  Equal vectors count as one throughout, and
cells of more than ``PART_ROWS`` vectors are dealt into parts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrow_text import group_bounds, linked_groups, only, prepare_session, whole_groups
from authlens.operators.components import connected_components
from authlens.session import checkpointed

#: Vectors that a cell holds about, and cells of all labels together at most.
CELL_ROWS, MOST_CELLS = 2000, 20_000
PART_ROWS = 1000
#: Standard errors on either side of an estimate; at 6 about one pair in 10^9 lies outside.
CONFIDENCE = 6.0


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _usable(vector) -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class BinaryCodes:
    """Signs of rotated directions from a centre, with what is needed to estimate inner products."""

    def __init__(self, vectors: np.ndarray, centre: np.ndarray):
        width = vectors.shape[1]
        rotation = np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]
        away = vectors - centre
        self.distance = np.linalg.norm(away, axis=1)
        self.direction = (away / np.maximum(self.distance, 1e-300)[:, None]) @ rotation
        self.signs = np.where(self.direction >= 0, 1, -1).astype(np.int8)
        self.match = np.abs(self.direction).sum(axis=1) / np.sqrt(width)
        self.error = np.sqrt(np.maximum(0, 1 - self.match**2)) / np.maximum(self.match, 1e-12) / np.sqrt(max(1, width - 1))

    def least_distances(self, rows: slice) -> np.ndarray:
        """Lower bounds of the squared distances between ``rows`` and all vectors."""
        codes = self.signs.astype(np.float32) / np.float32(np.sqrt(self.signs.shape[1]))
        estimate = (self.direction[rows].astype(np.float32) @ codes.T) / np.maximum(self.match, 1e-12)
        most = np.minimum(1, estimate + CONFIDENCE * self.error + 1e-5)
        mine = self.distance[rows, None]
        return mine**2 + self.distance**2 - 2 * mine * self.distance * most


def links_between(vectors: np.ndarray, least_cosine: float) -> np.ndarray:
    """Which unit vectors have at least this cosine, as a yes/no matrix."""
    codes = BinaryCodes(vectors, vectors.mean(axis=0))
    links = np.zeros((len(vectors), len(vectors)), dtype=bool)
    for start in range(0, len(vectors), 256):
        a, b = np.nonzero(codes.least_distances(slice(start, start + 256)) <= 2 - 2 * least_cosine + 1e-6)
        a += start
        a, b = a[a < b], b[a < b]
        for at in range(0, len(a), 100_000):
            i, j = a[at:at + 100_000], b[at:at + 100_000]
            good = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= least_cosine
            links[i[good], j[good]] = links[j[good], i[good]] = True
    return links


class CellIndex:
    """Cell centres (unit vectors) in groups around some of them, so vectors only meet the groups they are near to."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        self.middles = centres[::max(1, math.isqrt(len(centres)))]
        away = _squared(centres, self.middles)
        group = away.argmin(axis=1)
        self.groups = [np.flatnonzero(group == g) for g in range(len(self.middles))]
        self.radius = np.array([math.sqrt(away[rows, g].max()) if len(rows) else -np.inf for g, rows in enumerate(self.groups)])

    def cells(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of unit ``vectors`` with a cell of theirs, and whether it is the nearest one.

        The others are earlier cells that hold vectors within ``reach`` of the row, or may do so.
        """
        rows, cells, homes = [], [], []
        for start in range(0, len(vectors), 1024):
            row, cell, home = self._cells(vectors[start:start + 1024], reach)
            rows.append(row + start)
            cells.append(cell)
            homes.append(home)
        return np.concatenate(rows), np.concatenate(cells), np.concatenate(homes)

    def _cells(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        to_group = np.sqrt(_squared(vectors, self.middles)) - self.radius
        nearest, own = np.full(len(vectors), 5.0), np.zeros(len(vectors), np.int64)
        for g in np.argsort(to_group.mean(axis=0)):
            rows = np.flatnonzero(to_group[:, g] <= np.sqrt(nearest) + 1e-6)
            if len(rows) and len(self.groups[g]):
                far = _squared(vectors[rows], self.centres[self.groups[g]])
                least = far.min(axis=1)
                nearer = least < nearest[rows]
                nearest[rows[nearer]], own[rows[nearer]] = least[nearer], self.groups[g][far.argmin(axis=1)[nearer]]
        row, cell = [np.arange(len(vectors))], [own]
        for g, members in enumerate(self.groups):
            # A cell that holds a vector within reach has its centre at most twice the reach further away than the nearest.
            rows = np.flatnonzero(to_group[:, g] <= np.sqrt(nearest) + 2 * reach + 1e-6)
            if len(rows) and len(members):
                far = _squared(vectors[rows], self.centres[members]) - nearest[rows, None]
                border = 2 * reach * np.sqrt(_squared(self.centres[own[rows]], self.centres[members]))
                a, b = np.nonzero((far <= border + 1e-9) & (members < own[rows, None]))
                row.append(rows[a])
                cell.append(members[b])
        home = np.arange(sum(map(len, row))) < len(vectors)
        return np.concatenate(row), np.concatenate(cell), home


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between unit vectors."""
    return np.maximum(0, 2 - 2 * a @ b.T)


def _centres(distinct: DataFrame, cell_rows: int) -> dict[tuple[int, int], CellIndex]:
    """For each label and length, sampled vectors as cell centres: one for about ``cell_rows`` vectors."""
    total = distinct.count()
    share = max(cell_rows, total / MOST_CELLS)
    chosen = distinct.where(F.pmod(F.xxhash64("vector", F.lit("centre")), F.lit(1_000_000)) < F.lit(1_000_000 / share))
    found: dict[tuple[int, int], list] = {}
    for row in chosen.select("label", "width", "vector").limit(2 * MOST_CELLS).toLocalIterator():
        found.setdefault((row.label, row.width), []).append(row.vector)
    return {key: CellIndex(_unit(np.array(rows, dtype=np.float64))) for key, rows in found.items()}


def similar_vectors(embeddings: DataFrame, least_cosine: float = 0.98, cell_rows: int = CELL_ROWS) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their labels are equal and their cosine is at least
    ``least_cosine``.  ``n_links`` counts the vectors linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the vector with that id.  A null label, and a vector that is null, empty,
    zero or holds a null or a non-finite number, links with nothing; so do
    vectors of different lengths.  Repeated rows count as further vectors;
    further columns are ignored.
    """
    spark = embeddings.sparkSession
    prepare_session(spark)
    rows = only(embeddings, "vec_id", "embedding", "label").withColumnRenamed("embedding", "vector")
    usable = rows.where(F.col("label").isNotNull() & _usable("vector")).withColumn("width", F.size("vector"))
    # Adding 0 makes -0.0 and 0.0 equal.
    same = F.transform("vector", lambda x: x + F.lit(0).cast("float")) if "float" in rows.schema["vector"].dataType.simpleString() else F.col("vector")
    distinct = checkpointed(usable.groupBy("label", "width", same.alias("vector")).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    shared = spark.sparkContext.broadcast(_centres(distinct, cell_rows))
    reach = float(np.sqrt(2 - 2 * least_cosine)) + 1e-6

    def deal(batches):
        """Each vector's own cell, and the earlier cells whose border it is close to."""
        for batch in batches:
            labels, widths = batch.column("label").to_pylist(), batch.column("width").to_pylist()
            groups: dict[tuple[int, int], list[int]] = {}
            for i, key in enumerate(zip(labels, widths)):
                groups.setdefault(key, []).append(i)
            for key, members in groups.items():
                centres = shared.value.get(key)
                if centres is None:
                    row, cell, home = np.array(members), np.zeros(len(members), np.int64), np.ones(len(members), bool)
                else:
                    row, cell, home = centres.cells(_unit(_matrix(batch.column("vector").take(pa.array(members)))), reach)
                    row = np.array(members)[row]
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(take) for c in ("label", "width", "node", "copies", "vector")] + [pa.array(cell), pa.array(home)],
                    ["label", "width", "node", "copies", "vector", "cell", "home"])

    item = distinct.schema["vector"].dataType.simpleString()
    label = distinct.schema["label"].dataType.simpleString()
    dealt = distinct.select("label", "width", "node", "copies", "vector").mapInArrow(
        deal, f"label {label}, width int, node long, copies long, vector {item}, cell long, home boolean")
    dealt = checkpointed(dealt)
    parts = dealt.groupBy("label", "width", "cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    placed = dealt.join(parts, ["label", "width", "cell"]).withColumn("part", F.pmod(F.hash("node"), F.col("parts")))
    blocks = placed.select("node", "copies", "vector", "home", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"),
                           "label", "width", "cell").select(
        "node", "copies", "vector", "home", "part", (F.col("part") == F.col("other")).alias("own_part"),
        F.xxhash64("label", "width", "cell", F.least("part", "other"), F.greatest("part", "other")).alias("block"))

    def compare(batches):
        for table in whole_groups(batches, "block"):
            block, node, copies, home, part = (table.column(c).to_numpy() for c in ("block", "node", "copies", "home", "part"))
            vectors = table.column("vector").chunk(0)
            for start, end in group_bounds(block):
                if end - start < 2:
                    continue
                links = links_between(_unit(_matrix(vectors.slice(start, end - start))), least_cosine)
                mine, parts = home[start:end], part[start:end]
                links &= mine[:, None] | mine  # two visitors meet in a cell of their own
                if parts.min() != parts.max():
                    links &= parts[:, None] != parts  # one part alone has a block of its own
                linked = np.flatnonzero(links.any(axis=1))
                if len(linked):
                    nodes = node[start:end]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes[linked]), pa.array(nodes[linked_groups(links)[linked]]), pa.array(links[linked] @ copies[start:end])],
                        ["a", "b", "n"])

    found = checkpointed(blocks.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long, n long"))
    groups = connected_components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    known = (distinct.join(counts.withColumnRenamed("a", "node"), "node", "left").join(groups, "node", "left")
             .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = known.where("n_links > 0").select(F.xxhash64("label", "vector").alias("key"), F.col("n_links").alias("n"), "component_id")
    key = F.when(F.col("label").isNotNull() & _usable("vector"), F.xxhash64("label", same))
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id", key.alias("key")).join(linked, "key", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))
