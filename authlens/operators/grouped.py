"""Sequential per-group processing over clustered, sorted partitions.

``applyInPandas`` builds one pandas frame per group, which costs about a
millisecond each; detectors with many small groups spend most of their time
there.  Here the rows are hash-clustered by the group columns and sorted
within each partition, and one ``mapInPandas`` pass hands whole Arrow batches
to a function that walks the groups inside them.  A group cut by a batch
boundary is carried into the next batch, so each call sees whole groups and
memory stays bounded by a batch plus one group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def group_starts(pdf: pd.DataFrame, group_cols: Sequence[str]) -> np.ndarray:
    """Row positions where a new group begins (the frame is sorted by ``group_cols``)."""
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    if n:
        change[0] = True
    for c in group_cols:
        v = pdf[c].to_numpy()
        change[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(change)


def map_sorted_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      process: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
                      schema: T.StructType) -> DataFrame:
    """Run ``process(frame, starts)`` over whole groups of ``df`` sorted by ``order_cols``.

    ``starts`` holds the first row of every group in ``frame``; groups are
    contiguous and each is complete.
    """
    group_cols = list(group_cols)
    clustered = df.repartition(*group_cols).sortWithinPartitions(*group_cols, *order_cols)

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            starts = group_starts(pdf, group_cols)
            last = int(starts[-1])
            if last > 0:
                yield process(pdf.iloc[:last].reset_index(drop=True), starts[:-1])
            carry = pdf.iloc[last:].reset_index(drop=True)
        if carry is not None and len(carry):
            yield process(carry, np.array([0]))

    return clustered.mapInPandas(run, schema)
