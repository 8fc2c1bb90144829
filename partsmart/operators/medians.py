"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """``(*keys, median)`` of a whole-number column; of an even count, the mean of the middle two.

    Rows with a NULL key or value don't count.  Values are counted in ranges of
    ``width``, the counts tell which range holds the middle, and only that range
    is put in order.  So no task holds more than ``width`` distinct values,
    however many rows a group has.
    """
    given = df.select(*keys, value).dropna()
    counts = given.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")).withColumn("range", F.floor(F.col(value) / width))
    group = Window.partitionBy(*keys)
    before = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        counts.groupBy(*keys, "range")
        .agg(F.sum("n").alias("rows"))
        .select(*keys, "range", "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"), F.sum("rows").over(group).alias("total"))
        .withColumns({"low": F.expr("(total + 1) div 2"), "high": F.expr("total div 2 + 1")})
        .where("start < high AND start + rows >= low")
        .drop("rows", "total")
    )
    inside = Window.partitionBy(*keys, "range").orderBy(value)
    placed = counts.join(ranges, [*keys, "range"]).withColumn("rank", F.col("start") + F.sum("n").over(inside))
    middle = [F.min(F.when(F.col("rank") >= F.col(c), F.col(value))) for c in ("low", "high")]
    return placed.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).alias("median"))
