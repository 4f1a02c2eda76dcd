"""Exactly-once state for ``foreachBatch`` jobs, kept as one committed folder per micro-batch.

Each micro-batch writes its outputs to ``<root>/<name>/batch=<id>`` in
overwrite mode.  Structured Streaming re-runs a batch that was not committed
with the same id and the same input, so a retried batch replaces its own
partial output instead of adding to it.  Readers use only folders carrying
Spark's commit marker, and a batch reads only the state of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from authlens.sources import files as fsx

_PREFIX = "batch="


class BatchState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/{_PREFIX}{batch_id:012d}"

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def batches(self, name: str, before: int | None = None, after: int | None = None) -> list[str]:
        out = []
        for d in fsx.list_dirs(self.spark, f"{self.root}/{name}"):
            if not d.startswith(_PREFIX):
                continue
            bid = int(d[len(_PREFIX):])
            if (before is not None and bid >= before) or (after is not None and bid <= after):
                continue
            p = f"{self.root}/{name}/{d}"
            if fsx.is_complete(self.spark, p):
                out.append(p)
        return out

    def read(self, name: str, schema: T.StructType, before: int | None = None, after: int | None = None) -> DataFrame:
        """Union of the committed outputs of ``name`` (of batches between ``after`` and ``before``, both excluded)."""
        paths = self.batches(name, before, after)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def latest(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """The most recent committed output of ``name`` (of batches before ``before``)."""
        paths = self.batches(name, before)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(paths[-1])

    def newest(self, name: str) -> int | None:
        """The number of the last batch with a committed output of ``name``."""
        return max((int(p.rsplit("=", 1)[1]) for p in self.batches(name)), default=None)
