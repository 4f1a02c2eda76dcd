"""Whitening of embeddings: uncorrelated components of variance one.

Every task keeps the eigenvalues and eigenvectors of the rows it has seen and
adds further rows one by one.  Such a rank-one update solves the secular
equation for the new eigenvalues; entries that hardly change are left out
first (deflation).  A batch of rows first shrinks to as many rows as it has
columns, with the same products.  The tasks' spectra are added up the same way,
eigenvector by eigenvector, a few at a time.  A last pass over all rows projects
them on the vectors found and solves the small problem that remains
(Rayleigh-Ritz), which makes the result exact to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrow_text import only, prepare_session
from authlens.session import checkpointed, new_work_dir

SCALE, SHIFT = 64, 1_000_000
#: Partial results that one task merges.
FAN_IN = 16
#: Components with less than this share of the largest variance are left out: it can't be told from rounding.
LEAST_VARIANCE = 1e-12


@dataclass
class Whitening:
    """Number and sums of the distinct vectors, all variances (falling) and their directions (columns)."""
    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    identity_error: float = 0.0

    def factors(self, components: int) -> np.ndarray:
        """The matrix that turns centred vectors into whitened ones."""
        kept = self.variances[:components] > LEAST_VARIANCE * (self.variances[0] if len(self.variances) else 0)
        return self.directions[:, :components][:, kept] / np.sqrt(self.variances[:components][kept])

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; whole parts are subtracted as integers, so nothing is rounded away."""
        whole = self.sums // self.n
        return (x - whole) - (self.sums - whole * self.n) / self.n


# --- rank-one updates ---

def add_row(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of ``vectors diag(values) vectors' + row row'``."""
    z = row @ vectors
    length = np.linalg.norm(z)
    tolerance = 8 * np.finfo(float).eps * max(values[-1], length * length)
    if length * length <= tolerance * np.finfo(float).eps or length == 0:
        return values, vectors
    vectors = vectors.copy()
    moved = np.abs(z) * length > tolerance
    last = -1
    for i in np.flatnonzero(moved).tolist():
        if last >= 0:
            both = np.hypot(z[last], z[i])
            c, s = z[i] / both, z[last] / both
            if (values[i] - values[last]) * abs(c * s) <= tolerance:
                # Nearly equal eigenvalues: turn their vectors so that only one of them meets the row.
                vectors[:, last], vectors[:, i] = c * vectors[:, last] - s * vectors[:, i], s * vectors[:, last] + c * vectors[:, i]
                z[last], z[i], moved[last] = 0.0, both, False
        last = i
    poles, weights = values[moved], z[moved]
    new_values, turn = _secular(poles, weights)
    values = np.concatenate([values[~moved], new_values])
    vectors = np.concatenate([vectors[:, ~moved], vectors[:, moved] @ turn], axis=1)
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _secular(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors (columns) of ``diag(poles) + z z'`` for rising poles and no zero in ``z``.

    One eigenvalue lies behind each pole.  It is found as its distance from
    the nearer of the two poles around it, so that no digits are lost.
    """
    squares = z * z
    total = squares.sum()
    gaps = np.append(np.diff(poles), total)
    n = np.arange(len(poles))
    middle = poles + gaps / 2
    left = 1 + (squares / (poles - middle[:, None])).sum(axis=1) >= 0
    left[-1] = True
    origin = np.where(left, n, np.minimum(n + 1, len(poles) - 1))
    sign = np.where(left, 1.0, -1.0)
    far = poles - poles[origin][:, None]
    high = np.where(n == len(poles) - 1, total, gaps / 2) * (1 + 1e-15)
    low = np.where(left, squares[origin] / (1 + 2 * total / gaps), squares[origin] * gaps / (2 * total)) * (1 - 1e-12)
    low = np.minimum(low, high)
    for _ in range(62):
        guess = np.where(high > 4 * low, np.sqrt(low) * np.sqrt(high), (low + high) / 2)
        beyond = (1 + (squares / (far - (sign * guess)[:, None])).sum(axis=1)) * sign >= 0
        low, high = np.where(beyond, low, guess), np.where(beyond, guess, high)
    offset = sign * (low + high) / 2
    distance = far - offset[:, None]  # pole j less eigenvalue i
    # The row for which these eigenvalues are exact: with it the vectors are orthogonal.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1.0)
    exact = np.sqrt(np.abs(np.prod(-distance / between, axis=0)))
    turn = np.copysign(exact, z) / distance
    return poles[origin] + offset, (turn / np.linalg.norm(turn, axis=1)[:, None]).T


def _add_rows(spectrum: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Add rows to a spectrum, whose first row holds the values and the others the vectors."""
    if len(rows) > rows.shape[1]:
        rows = np.linalg.qr(rows, mode="r")
    values, vectors = spectrum[0], spectrum[1:]
    for row in rows:
        values, vectors = add_row(values, vectors, row)
    return np.vstack([values, vectors])


def _merge_spectra(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _add_rows(first, (second[1:] * np.sqrt(np.maximum(second[0], 0))).T)


# --- passes over all rows ---

def _folded(vectors: DataFrame, dimension: int, start: np.ndarray, add: Callable[[np.ndarray, np.ndarray], np.ndarray],
            merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """One array from all rows: each task folds its own, then a few results at a time are merged."""
    shape, kind = start.shape, start.dtype

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        state = start
        for batch in batches:
            if batch.num_rows:
                state = add(state, _matrix(batch.column("x"), dimension))
        yield _row(TaskContext.get().partitionId(), state)

    def combine(table: pa.Table) -> pa.Table:
        states = (np.frombuffer(s.as_py(), kind).reshape(shape) for s in table.column("state"))
        return pa.Table.from_batches([_row(table.column("part")[0].as_py() // FAN_IN, reduce(merge, states))])

    schema = "part long, state binary"
    states = checkpointed(vectors.mapInArrow(fold, schema))
    while states.count() > 1:
        states = checkpointed(states.groupBy(F.expr(f"part div {FAN_IN}")).applyInArrow(combine, schema))
    found = states.first()
    return start if found is None else np.frombuffer(bytes(found.state), kind).reshape(shape)


def _row(part: int, state: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([np.ascontiguousarray(state).tobytes()], pa.binary())], ["part", "state"])


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``: entries times 64, rounded down, plus 1,000,000; vectors with unusable entries are left out."""
    def usable(entry: Column) -> Column:
        return entry.isNotNull() & (F.abs(entry) < float("inf"))  # NaN counts as more than infinity

    rows = only(vectors, "vec_id", "embedding").where("size(embedding) > 0").where(F.forall("embedding", usable))
    return rows.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + SHIFT).alias("x"))


def fit(x: DataFrame, dimension: int, components: int) -> Whitening:
    """The whitening of the distinct vectors in ``x``."""
    path = new_work_dir(x.sparkSession, "vectors")
    x.select("x").distinct().write.parquet(path)
    rows = x.sparkSession.read.parquet(path)

    def count(state: np.ndarray, part: np.ndarray) -> np.ndarray:
        return state + np.append(part.sum(axis=0), len(part))

    totals = _folded(rows, dimension, np.zeros(dimension + 1, np.int64), count, np.add)
    model = Whitening(int(totals[-1]), totals[:-1], np.zeros(0), np.zeros((dimension, 0)))
    if not model.n:
        return model
    nothing = np.vstack([np.zeros(dimension), np.eye(dimension)])
    spectrum = _folded(rows, dimension, nothing, lambda s, part: _add_rows(s, model.centred(part)), _merge_spectra)
    # Rounding may have tilted the vectors a little; the refinement needs them at right angles.
    basis = np.linalg.qr(spectrum[1:][:, ::-1])[0]
    inner = _products(rows, model, basis)
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    model.variances, model.directions = np.maximum(values[::-1], 0), basis @ turn[:, ::-1]
    whitened = _products(rows, model, model.factors(components))
    model.identity_error = float(np.abs(whitened - np.eye(len(whitened))).max(initial=0.0))
    return model


def _products(rows: DataFrame, model: Whitening, factors: np.ndarray) -> np.ndarray:
    """Covariance of all rows after multiplying them with ``factors``."""
    def add(state: np.ndarray, part: np.ndarray) -> np.ndarray:
        projected = model.centred(part) @ factors
        return state + projected.T @ projected

    return _folded(rows, len(factors), np.zeros((factors.shape[1],) * 2), add, np.add) / model.n


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row per vector and component, the largest variance first.

    ``whitened`` is the value, ``explained`` the component's share of all
    variance, ``deviation`` the squared distance from the mean times ``n``
    squared (exact; null beyond 64 bits), ``n`` the number of distinct vectors
    and ``identity_error`` how far the whitened vectors' covariance is from the identity.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns are ignored.
    Left out are null and empty vectors, those with null or non-finite entries,
    and those whose length isn't the most common one (the greater of equally
    common ones).  Repeated vectors count once for the fit and all get their
    values.  Directions without variance give no component, so a single
    distinct vector gives no rows.
    """
    prepare_session(vectors.sparkSession)
    x = _whole_numbers(vectors)
    common = x.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    dimension = common.d if common else 1
    x = x.where(F.size("x") == dimension)
    model = fit(x, dimension, components)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return x.mapInArrow(partial(_whitened, model=model, components=components),
                        f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def _whitened(batches: Iterator[pa.RecordBatch], model: Whitening, components: int) -> Iterator[pa.RecordBatch]:
    factors = model.factors(components)
    k = factors.shape[1]
    share = model.variances[:k] / (model.variances.sum() or 1)
    for batch in batches:
        if not batch.num_rows or not k:
            continue
        x = _matrix(batch.column("x"), len(factors))
        values = model.centred(x) @ factors
        fits = ((model.n * model.centred(x)) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        deviation = pa.array(((model.n * x - model.sums) ** 2).sum(axis=1), pa.int64(), mask=~fits)
        each = np.repeat(np.arange(len(x)), k)
        yield pa.RecordBatch.from_arrays([
            batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
            pa.array(np.full(len(each), model.n), pa.int64()), deviation.take(pa.array(each)), pa.array(values.ravel()),
            pa.array(np.tile(share, len(x))), pa.array(np.full(len(each), model.identity_error))],
            ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
