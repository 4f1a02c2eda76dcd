"""Giving "not modified" records of a web archive the response they refer to.

A crawler that asks for a page again and hears "304 Not Modified" stores a
revisit record without a body.  It stands for the latest earlier full response
of the same address, with some of that response's headers brought up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers that a "not modified" answer may bring up to date.
PERMITTED_HEADERS = ["age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
#: Seconds of one address's history that one task sorts.
BUCKET_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port, fragment and the slash of an empty path."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    head = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    head = F.regexp_replace(F.regexp_replace(head, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.concat(head, F.regexp_replace(F.substr(url, F.length(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1)) + 1), r"^/$", ""))


def _plain(headers: Column) -> Column:
    """Header fields with lower-case names; of a repeated name the last counts."""
    fields = F.transform(F.coalesce(F.map_entries(headers), F.array()), lambda e: F.struct(F.lower(e["key"]).alias("name"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(fields, lambda e: e["name"]))
    return F.transform(names, lambda n: F.struct(n.alias("name"), F.element_at(F.filter(fields, lambda e: e["name"] == n), -1)["value"].alias("value")))


def _value(fields: Column, name: str) -> Column:
    return F.get(F.filter(fields, lambda e: e["name"] == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per revisit record: ``record_id``, ``url``, ``original_id``, ``resolution`` and ``headers``.

    ``records`` has ``record_id``, ``kind`` (``response`` or ``revisit``), ``url``,
    ``fetched`` (timestamp), ``status`` and ``headers`` (a map).  The original is
    the latest response with status 200 fetched before the revisit, the larger
    id among several at one instant.  ``resolution`` is ``resolved``,
    ``changed`` when ETag, or else Last-Modified, stands in both and differs, or
    ``missing`` without an earlier response, address or time.  ``headers`` are the original's with
    the permitted ones of the revisit (its own alone unless resolved).

    Each revisit row is resolved by itself, so repeated ids and rows without an
    id do no harm; an original without an id gives a null ``original_id``.  Of
    responses equal in address, time and id, the one with the greatest headers
    counts.  Further columns are ignored.
    """
    known = records.select(
        "record_id", "url", canonical_url(F.col("url")).alias("address"), F.unix_micros(F.col("fetched").cast("timestamp")).alias("at"),
        (F.col("kind") == "revisit").alias("revisit"), ((F.col("kind") == "response") & (F.col("status") == 200)).alias("full"),
        _plain(F.col("headers")).alias("fields")).withColumn("bucket", F.floor(F.col("at") / (bucket_seconds * 1_000_000)))
    placed = F.col("address").isNotNull() & F.col("at").isNotNull()
    response = F.struct("at", "record_id")
    events = known.where(placed & F.expr("revisit or full")).select(
        "record_id", "url", "address", "at", "bucket", "revisit", F.when(F.col("full"), response).alias("response"), F.when(F.col("revisit"), F.col("fields")).alias("sent"))
    # Inside a bucket the latest response before each event; before the bucket the latest of all earlier buckets.
    within = Window.partitionBy("address", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("address").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (events.groupBy("address", "bucket").agg(F.max("response").alias("last"))
               .select("address", "bucket", F.max("last").over(earlier).alias("before")))
    revisits = (events.withColumn("own", F.max("response").over(within)).where("revisit").join(buckets, ["address", "bucket"], "left")
                .select("record_id", "url", "sent", "address", F.coalesce("own", "before").alias("original")))
    stored = known.where(placed & F.col("full")).groupBy("address", response.alias("original")).agg(F.max("fields").alias("stored"))
    without_place = known.where(F.col("revisit") & ~placed).select("record_id", "url", F.col("fields").alias("sent"))
    found = revisits.join(stored, ["address", "original"], "left").unionByName(without_place, allowMissingColumns=True)
    etags = [F.regexp_replace(_value(F.col(c), "etag"), "^W/", "") for c in ("sent", "stored")]
    dates = [_value(F.col(c), "last-modified") for c in ("sent", "stored")]
    changed = F.coalesce(etags[0] != etags[1], dates[0] != dates[1], F.lit(False))
    resolution = F.when(F.col("original").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    news = F.filter("sent", lambda e: e["name"].isin(PERMITTED_HEADERS))
    merged = F.concat(F.filter("stored", lambda e: ~F.exists(news, lambda x: x["name"] == e["name"])), news)
    return found.withColumn("resolution", resolution).select(
        "record_id", "url", F.col("original.record_id").alias("original_id"), "resolution",
        F.map_from_entries(F.when(F.col("resolution") == "resolved", merged).otherwise(F.col("sent"))).alias("headers"))
