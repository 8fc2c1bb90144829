"""Entity consolidation: id universes from several systems, metrics, enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_keys(branches: Sequence[tuple[DataFrame, Column]], name: str) -> DataFrame:
    """Distinct non-NULL ids drawn from several ``(table, id expression)`` pairs."""
    parts = [df.select(expr.alias(name)) for df, expr in branches]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col(name).isNotNull()).distinct()


def entity_universe(left: DataFrame, right: DataFrame, key: str, left_flag: str, right_flag: str) -> DataFrame:
    """Every id found on either side, with one never-NULL origin flag per side.

    Both inputs must already be distinct on ``key``.
    """
    l = left.select(key).withColumn(left_flag, F.lit(True))
    r = right.select(key).withColumn(right_flag, F.lit(True))
    return l.join(r, key, "full").select(
        key,
        F.coalesce(F.col(left_flag), F.lit(False)).alias(left_flag),
        F.coalesce(F.col(right_flag), F.lit(False)).alias(right_flag),
    )


def count_members(df: DataFrame, key: str, member: str, outputs: dict[str, Column | None]) -> DataFrame:
    """Exact distinct non-NULL members per key, optionally under a condition.

    ``outputs`` maps an output column to a condition (``None`` counts all
    rows).  Partial aggregation on (key, member) runs map-side, so a hot key
    is combined before the shuffle.
    """
    aggs = []
    for out, cond in outputs.items():
        m = F.col(member) if cond is None else F.when(cond, F.col(member))
        aggs.append(F.count_distinct(m).alias(out))
    return df.groupBy(key).agg(*aggs)


def attach_metrics(entities: DataFrame, metrics: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Left-join counts onto entities, with 0 where an entity has none."""
    joined = entities.join(metrics, key, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in cols})


def enrich(entities: DataFrame, attrs: DataFrame, key: str) -> DataFrame:
    """Left-join one attribute row per key; entities without one keep NULLs."""
    return entities.join(attrs, key, "left")
