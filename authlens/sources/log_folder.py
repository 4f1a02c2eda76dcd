"""Read a folder of log files on any Hadoop file system into the log-folder table shape.

The result has the columns of the ``event_xml`` table: file_id, path (relative
to the folder), modified_at and content (decoded text).  Only the folder's own
files are listed (no recursion).  Spark's file sources skip names starting
with '_' or '.', so such files are not read from a folder on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens import schemas
from authlens.session import ship_package
from authlens.sources.encodings import document_text


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    raw = (spark.read.format("binaryFile")
           .option("recursiveFileLookup", "false")
           .load(folder.rstrip("/")))
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    out = raw.select(
        F.xxhash64("path").alias("file_id"),
        name.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        document_text("content").alias("content"))
    return out.select([F.col(f.name).cast(f.dataType) for f in schemas.EVENT_XML.fields])
