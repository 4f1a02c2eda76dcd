"""Removing lines that recur on many sites: menus, footers, notices, syndicated passages.

How many sites a line stands on is estimated with HyperLogLog sketches, which
are built where the documents are read and merged by the aggregation, so a line
found in a third of all documents costs no more than any other.  Lines whose
estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.session import checkpointed

#: A line on this many distinct sites is boilerplate.
MOST_SITES = 3
#: Shorter lines recur by chance more easily: at half the length, twice as many sites are needed.
SHORT_CHARACTERS = 20
#: Lines of so many words do not recur by chance, so two sites are enough.
LONG_WORDS = 50
#: Sketches have 2 ** LOG_BUCKETS buckets; their relative standard error is 1.04 / 2 ** (LOG_BUCKETS / 2).
LOG_BUCKETS = 10
#: Lines (a few numbers each) up to which they are sent to every executor.
MOST_SENT = 500_000
_NEAR = 5 * 1.04 / 2 ** (LOG_BUCKETS / 2)


def _lines(documents: DataFrame, most_sites: int) -> DataFrame:
    """Each line that is not blank: its hash, place, document and site, and how many sites make it boilerplate."""
    texts = documents.select(F.xxhash64("doc_id", "text").alias("copy"), F.col("doc_id").alias("document"),
                             F.xxhash64("source").alias("site"), F.col("source").isNotNull().alias("known"),
                             F.posexplode(F.split("text", "\n")).alias("place", "content"))
    content = F.lower(F.btrim("content", F.lit(" \t\r")))
    # Only a line of 2 * LONG_WORDS - 1 characters or more can hold so many words.
    long = (F.length(content) >= 2 * LONG_WORDS - 1) & (F.size(F.split(content, r"\s+")) >= LONG_WORDS)
    short = F.ceil(most_sites * SHORT_CHARACTERS / F.length(content))
    needed = F.when(long, min(2, most_sites)).otherwise(F.greatest(F.lit(most_sites).cast("long"), short))
    return texts.where(F.length(content) > 0).select(
        F.xxhash64(content).alias("line"), needed.alias("needed"), "place", "copy", "document",
        F.when(F.col("known"), F.col("site")).alias("site"))


def _sent_if_few(lines: DataFrame) -> DataFrame:
    """Stored ``lines``, marked to be sent to every executor if they are few: then no common line gathers in one task."""
    return F.broadcast(lines) if lines.count() <= MOST_SENT else lines


def shared_lines(documents: DataFrame, most_sites: int = MOST_SITES) -> DataFrame:
    """Lines on enough distinct sites to be boilerplate: ``line`` (hash), ``sites`` and the ``first`` document."""
    lines = _lines(documents, most_sites)
    order = F.struct(F.col("document").isNull(), F.col("document"), F.col("copy"))
    # Whether a line stands on one site or on several is known exactly, so most lines end here.
    several = (F.col("needed") < 2) | (F.col("lowest") < F.col("highest"))
    spread = checkpointed(lines.groupBy("line", "needed").agg(F.hll_sketch_agg("site", F.lit(LOG_BUCKETS)).alias("sketch"), F.min(order).alias("first"),
                                                              F.min("site").alias("lowest"), F.max("site").alias("highest"))
                          .where(several).select("line", "needed", F.hll_sketch_estimate("sketch").alias("sites"), "first.copy")
                          .where(F.col("sites") >= F.col("needed") * (1 - _NEAR) - 1))
    near = F.col("sites") <= F.col("needed") * (1 + _NEAR) + 1
    exact = (lines.select("line", "site").join(_sent_if_few(spread.where(near).select("line")), "line").groupBy("line", "site").agg(F.lit(1).alias("one"))
             .groupBy("line").agg(F.count("site").alias("sites")))
    counted = spread.where(near).drop("sites").join(exact, "line").select("line", "needed", "sites", "copy")
    return (spread.where(~near).unionByName(counted).where(F.col("sites") >= F.col("needed"))
            .select("line", "sites", F.col("copy").alias("first")))


def remove_shared_lines(documents: DataFrame, most_sites: int = MOST_SITES, most_removed: float = 1.0) -> DataFrame:
    """The documents without lines shared by ``most_sites`` or more sites (``source``).

    Two sites are enough for a line of ``LONG_WORDS`` words or more; one under
    ``SHORT_CHARACTERS`` needs more sites the shorter it is.  Blank lines stay.  Lines are compared without case and outer white space.  The document with
    the smallest id keeps a shared line, so nothing is lost altogether.  All
    columns are kept and ``n_lines`` and ``n_removed`` added (replacing columns
    of these names).  Null texts stay null, with no lines; a null site is none;
    texts without a shared line are unchanged, and no document is dropped.

    A text that would lose more than the share ``most_removed`` of its
    characters stays whole: it is a copy of other documents and not one with
    boilerplate, and only as a whole can it be recognised as such later.
    """
    shared = _sent_if_few(checkpointed(shared_lines(documents, most_sites).select("line", "first")))
    removed = (_lines(documents, most_sites).select("line", "place", "copy").join(shared, "line").where(F.col("copy") != F.col("first"))
               .groupBy("copy").agg(F.collect_set("place").alias("removed")))
    lines = F.split("text", "\n")
    kept = F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed")), lambda i: F.get(lines, i)), "\n")
    # The documents' own columns travel in a struct, so none of them can clash with a column used here.
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "text",
                            F.xxhash64("doc_id", "text").alias("copy"))
    others = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("text", "n_lines", "n_removed")]
    changed = rows.join(removed, "copy", "left").withColumn("rest", F.when(F.col("removed").isNotNull(), kept))
    if most_removed < 1:
        copied = F.length("rest") < (1 - most_removed) * F.length("text")
        changed = changed.withColumn("removed", F.when(~copied, F.col("removed")))
    return (changed
            .select(*others, F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.col("rest")).alias("text"),
                    F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed")))


def without_shared_lines(documents: DataFrame, most_removed: float = 1.0) -> DataFrame:
    """As :func:`remove_shared_lines`, with exactly the columns of ``documents``, whatever their names."""
    names = {c: f"own_{c}" for c in documents.columns if c in ("n_lines", "n_removed")}
    changed = remove_shared_lines(documents.withColumnsRenamed(names), most_removed=most_removed).drop("n_lines", "n_removed")
    return with_length(changed.withColumnsRenamed({own: c for c, own in names.items()}), documents)


def with_length(changed: DataFrame, documents: DataFrame) -> DataFrame:
    """The columns of ``documents``, with ``n_chars`` (where it is one of them) set to the length of the changed text."""
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(kind))
    return changed.select(*[F.col(f"`{c}`") for c in documents.columns])
