"""Resolving "not modified" captures of a web archive.

A crawler that asks for a page again may be told that nothing changed.  Such a
capture has headers but no content.  It stands for the latest full response
that the same address gave before, if the validators agree: the entity tag if
both sides have one, else the time of last change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FULL, NOT_MODIFIED = 200, 304

#: Headers that a "not modified" answer may update; all others describe the stored content.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")

#: Length of a time slice in seconds.  One address's captures are ordered slice by slice.
SLICE = 86_400


def canonical_url(url: Column) -> Column:
    """Address without scheme, ``www.``, default port, fragment and the path's closing slash; the host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    rest = F.regexp_extract(bare, r"^[^/?]*(.*)$", 1)
    return F.concat(host, F.regexp_replace(rest, r"^([^?]*)/$", "$1"))


def _normal(headers: Column) -> Column:
    """Header names in lower case; of repeated names the last value counts."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda e: e["key"]))
    return F.map_from_entries(
        F.transform(names, lambda n: F.struct(n, F.element_at(F.filter(pairs, lambda e: e["key"] == n), -1)["value"]))
    )


def resolve_revisits(captures: DataFrame, slice_seconds: int = SLICE) -> DataFrame:
    """For every "not modified" capture, the earlier full response it stands for.

    ``captures`` has ``capture_id``, ``url``, ``captured_at``, ``status`` and a
    map ``headers``.  The result has ``capture_id``, ``url_key``,
    ``captured_at``, ``outcome``, ``full_capture_id`` and merged ``headers``.
    ``outcome`` is ``resolved``, ``changed`` if the validators disagree,
    ``unverified`` if no validator is on both sides, or ``missing`` if there is
    no earlier full response; only resolved rows name one.  Full responses at
    the very same time do not count as earlier; of several latest ones at one
    time, the greatest ``capture_id`` counts.  Captures without an address or a
    time are missing theirs.

    The latest response is found in two steps, within a time slice and then
    among the last responses of earlier slices.  So an address with a third of
    all captures is spread over as many tasks as it has slices.
    """
    rows = captures.where(F.col("status").isin(FULL, NOT_MODIFIED)).select(
        "capture_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "status", _normal(F.col("headers")).alias("headers")
    )
    rows = rows.withColumn("slice", F.floor(F.unix_micros("captured_at") / (slice_seconds * 1_000_000)))
    full = F.when((F.col("status") == FULL) & F.col("url_key").isNotNull(), F.struct("captured_at", F.col("capture_id").alias("id"), "headers"))
    before = Window.partitionBy("url_key", "slice").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    order = F.when(full.isNotNull(), F.struct("captured_at", "capture_id"))
    inside = rows.withColumn("near", F.max_by(full, order).over(before)).where(F.col("status") == NOT_MODIFIED)
    latest = (
        rows.where((F.col("status") == FULL) & F.col("captured_at").isNotNull())
        .groupBy("url_key", "slice")
        .agg(F.max_by(F.struct("captured_at", F.col("capture_id").alias("id"), "headers"), F.struct("captured_at", "capture_id")).alias("latest"))
    )
    asked = inside.select("url_key", "slice").distinct().withColumn("latest", F.lit(None).cast(latest.schema["latest"].dataType))
    earlier = Window.partitionBy("url_key").orderBy("slice").rangeBetween(Window.unboundedPreceding, -1)
    slices = (
        latest.unionByName(asked)
        .groupBy("url_key", "slice")
        .agg(F.first("latest", ignorenulls=True).alias("latest"))
        .select("url_key", "slice", F.last("latest", ignorenulls=True).over(earlier).alias("far"))
    )
    match = F.coalesce("near", "far")
    found = inside.join(slices, ["url_key", "slice"], "left").withColumn("match", match)
    own, other = F.col("headers"), F.col("match.headers")

    def agree(name: str) -> Column:
        return F.regexp_replace(own[name], r"^W/", "") == F.regexp_replace(other[name], r"^W/", "")

    outcome = (
        F.when(F.col("match").isNull(), "missing")
        .when(F.coalesce(agree("etag"), agree("last-modified")), "resolved")
        .when(F.coalesce(agree("etag"), agree("last-modified")).isNull(), "unverified")
        .otherwise("changed")
    )
    updates = F.map_filter(own, lambda k, v: k.isin(*UPDATED_HEADERS) & v.isNotNull())
    merged = F.map_concat(F.map_filter(other, lambda k, v: ~F.map_contains_key(updates, k)), updates)
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "capture_id",
        "url_key",
        "captured_at",
        "outcome",
        F.when(resolved, F.col("match.id")).alias("full_capture_id"),
        F.when(resolved, merged).otherwise(own).alias("headers"),
    )
