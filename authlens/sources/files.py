"""Small file-system helpers on the cluster's Hadoop file system (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """True when a written table's commit marker is present (Spark writes it last)."""
    return exists(spark, f"{table_path.rstrip('/')}/{SUCCESS_MARKER}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folder names of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
