"""Type-2 history: versions with validity intervals from a replicated change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsmart.operators.survivorship import keep_first


def scd2_versions(
    log: DataFrame, key: str, sync: str, deleted: str, tracked: Sequence[str], bucket: str = "month"
) -> DataFrame:
    """Every version of each key, with ``valid_from``, ``valid_to`` and ``is_current``.

    Rows with a NULL tombstone flag are ignored.  A live row opens a version
    unless the row before it is live with equal tracked values (NULL equals
    NULL); a version ends at the next row that opens a version or deletes
    the key.  Verbatim repeated rows sort next to each other, so a repeat
    extends its own version and no separate de-duplication shuffle is needed.

    Each key's log is cut into time buckets (``bucket`` is a ``date_trunc``
    unit), and the row-to-row comparisons run per (key, bucket), so a key
    with a huge log is spread over many tasks.  The edges between buckets
    are stitched through one summary row per (key, bucket): the last row of
    the previous bucket, and the first boundary of the next.
    """
    order = [F.col(sync).asc(), F.col(deleted).asc(), *[F.col(c).asc_nulls_last() for c in tracked]]
    reverse = [F.col(sync).desc(), F.col(deleted).desc(), *[F.col(c).desc_nulls_first() for c in tracked]]
    rows = log.where(F.col(deleted).isNotNull()).select(
        key, sync, deleted, *tracked, F.date_trunc(bucket, F.col(sync)).alias("__b")
    )
    part = [key, "__b"]
    w = Window.partitionBy(*part).orderBy(*order)
    marked = rows.select(
        "*",
        F.row_number().over(w).alias("__rn"),
        F.lag(deleted).over(w).alias("__prev_deleted"),
        *[F.lag(c).over(w).alias(f"__prev_{c}") for c in tracked],
    )

    # The row before the first row of a bucket: the last row of the key's previous bucket.
    last = keep_first(rows, part, reverse)
    by_bucket = Window.partitionBy(key).orderBy("__b")
    carry = last.select(
        key,
        "__b",
        F.lag(deleted).over(by_bucket).alias("__carry_deleted"),
        *[F.lag(c).over(by_bucket).alias(f"__carry_{c}") for c in tracked],
    )
    first = F.col("__rn") == 1
    stitched = marked.join(carry, part, "left").select(
        key,
        sync,
        deleted,
        *tracked,
        "__b",
        F.when(first, F.col("__carry_deleted")).otherwise(F.col("__prev_deleted")).alias("__prev_deleted"),
        *[F.when(first, F.col(f"__carry_{c}")).otherwise(F.col(f"__prev_{c}")).alias(f"__prev_{c}") for c in tracked],
    )
    unchanged = F.lit(True)
    for c in tracked:
        unchanged = unchanged & F.col(c).eqNullSafe(F.col(f"__prev_{c}"))
    extends_previous = F.coalesce(F.col("__prev_deleted") == F.lit(False), F.lit(False)) & unchanged
    starts = (~F.col(deleted)) & ~extends_previous
    boundaries = stitched.withColumn("__starts", starts).where(F.col("__starts") | F.col(deleted))

    # The boundary after the last one of a bucket: the first boundary of the key's next bucket.
    wb = Window.partitionBy(*part).orderBy(*order)
    heads = keep_first(boundaries, part, order).select(
        key, "__b", F.lead(sync).over(by_bucket).alias("__next_bucket_start")
    )
    versions = (
        boundaries.withColumn("__next", F.lead(sync).over(wb))
        .join(heads, part, "left")
        .where(F.col("__starts"))
        .withColumn("valid_to", F.coalesce(F.col("__next"), F.col("__next_bucket_start")))
    )
    return versions.select(
        key,
        F.col(sync).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *tracked,
    )


def row_versions(states: DataFrame, at: str, times: Sequence[int]) -> DataFrame:
    """Versions of whole rows from a table's states at several times.

    ``states`` holds the rows of every state with its number ``at``; ``times`` are
    their instants in microseconds since 1970 UTC.  A version is one distinct row over an
    unbroken run of states, NULL equal to NULL.  ``valid_to`` is the first
    state without the row, or NULL.  No group has more rows than there are states.
    """
    row = [c for c in states.columns if c != at]
    run = F.col(at) - F.row_number().over(Window.partitionBy(*row).orderBy(at))
    runs = states.distinct().withColumn("__run", run).groupBy(*row, "__run").agg(F.min(at).alias("__first"), F.max(at).alias("__last"))
    instants = F.array(*[F.timestamp_micros(F.lit(t)) for t in times])
    return runs.select(
        *row,
        F.get(instants, F.col("__first")).alias("valid_from"),
        F.get(instants, F.col("__last") + 1).alias("valid_to"),
        (F.col("__last") == len(times) - 1).alias("is_current"),
    )
