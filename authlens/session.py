"""Session construction and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, adaptive execution with skew
# handling, and Arrow batches bounded by bytes, as a row may hold a whole log file.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
    "spark.ui.enabled": "false",
    # Remove checkpoint files of intermediate results once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "authlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job output.

    This is the cluster's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  When none is set, the SQL warehouse
    directory is used, which clusters place on shared storage as well.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared root for one job run."""
    return f"{shared_root(spark)}/authlens-{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Set the checkpoint directory only when the session has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or fallback)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession, folder: str | None = None) -> None:
    """Make this package importable on executors by adding it as a zip to the session.

    The archive carries only code; Spark's file server copies it to every
    executor.  It is written under the shared root when that is a local or
    mounted path, otherwise into a driver-side folder as ``--py-files`` would
    be.  Clusters that install the package on every node do not need this.
    """
    import os
    import shutil
    import tempfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if folder is None:
        root = shared_root(spark)
        local_root = root[len("file:"):] if root.startswith("file:") else root
        if "://" not in local_root:
            folder = os.path.join(local_root, f"authlens-code-{uuid.uuid4().hex[:12]}")
            os.makedirs(folder, exist_ok=True)
        else:
            folder = tempfile.mkdtemp(prefix="authlens-code-")
    archive = shutil.make_archive(os.path.join(folder, "authlens"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="authlens")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def checkpointed(df):
    """Materialise ``df`` in the session's checkpoint directory and cut its lineage.

    Used where an intermediate result feeds several later steps, so that it
    is computed once and survives lost executors.  When the session has no
    checkpoint directory, one is set under the shared root.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        ensure_checkpoint_dir(spark, f"{shared_root(spark)}/authlens-checkpoints")
    return df.checkpoint(eager=True)
