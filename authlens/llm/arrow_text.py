"""Splitting whole Arrow batches of texts into words without a Python loop per word.

A byte table first lower-cases A-Z and turns every separator into a space;
Arrow then splits at white space.  Bytes of 0x80 and more are never changed,
so multi-byte characters stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from authlens.session import ship_package

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Words are runs of digits, letters and anything outside ASCII.
WORD_CHARACTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in _LOWER)
#: Words are whatever stands between ASCII white space.
BETWEEN_SPACES = bytes(32 if b in b" \t\n\r\x0b\x0c" else b for b in _LOWER)
#: As above, upper-case letters kept.
BETWEEN_SPACES_CASED = bytes(32 if b in b" \t\n\r\x0b\x0c" else b for b in range(256))

#: Text that one Python step holds at once.
CHUNK_BYTES = 4 << 20


def prepare_session(spark: SparkSession) -> None:
    """Let executors import this package and bound Arrow batches by bytes, not only by rows."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(CHUNK_BYTES))


def chunks(batches: Iterator[pa.RecordBatch], text_column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
    # The process lives on for other tasks; what this one needed goes back.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, table: bytes) -> tuple[np.ndarray, pa.Array]:
    """All words of ``texts`` in order, and the offsets at which each text's words begin.

    A null text has no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8) if n else np.zeros(1, np.int64)
    low = int(bounds[0])
    raw = data.slice(low, int(bounds[-1]) - low).to_pybytes().translate(table) if data is not None else b""
    plain = pa.LargeStringArray.from_buffers(n, pa.py_buffer(np.ascontiguousarray(bounds - low)), pa.py_buffer(raw))
    lists = pc.ascii_split_whitespace(plain)
    starts = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values
    full = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(full)])
    return before[starts], words.filter(pa.array(full))


def encode_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's place in the list of distinct words, and that list."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not len(distinct):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each word the number of the text it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def mix_one(value: int) -> int:
    """:func:`mix` for a single value."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor & (1 << 64) - 1
    return value ^ value >> 31


def only(frame: DataFrame, *columns: str) -> DataFrame:
    """The named columns alone, so that further columns of any name do no harm."""
    return frame.select(*[frame[c] for c in columns])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that all rows with one value of ``key`` (never null) come together."""
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(values, values[-1]))
        if waiting and waiting[0].column(key)[0].as_py() != values[0]:
            yield pa.concat_tables(waiting).combine_chunks()
            waiting = []
        table = pa.Table.from_batches([batch])
        if last:
            yield pa.concat_tables([*waiting, table.slice(0, last)]).combine_chunks()
            waiting = []
        waiting.append(table.slice(last))
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()


def group_bounds(values: np.ndarray) -> list[tuple[int, int]]:
    """First and end row of each run of equal values."""
    edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return list(zip(edges, edges[1:])) if len(values) else []


def linked_groups(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric yes/no matrix, the smallest row it is connected to."""
    label = np.arange(len(links))
    links = links | np.eye(len(links), dtype=bool)
    while True:
        nearest = np.where(links, label[None, :], len(links)).min(axis=1)
        nearest = nearest[nearest]
        if np.array_equal(nearest, label):
            return label
        label = nearest
