"""Gapless positions inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str, parts: int = 256) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a new column ``name``.

    A group is split into ``parts`` by a hash of the order columns.  Each part
    is numbered on its own and starts where the parts before it end, so a
    group with a third of all rows is sorted by many tasks.  The start of each
    part comes from a table of at most ``parts`` counts per group.  Rows that
    are equal in the order columns get their numbers in any order.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int")
    keys = [*group, "_part"]
    split = df.withColumn("_part", part)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        split.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(*keys).orderBy(*order)
    numbered = split.withColumn("_inside", F.row_number().over(inside))
    return numbered.join(starts, keys).withColumn(name, (F.col("_start") + F.col("_inside") - 1).cast("long")).drop(
        "_part", "_start", "_inside"
    )
