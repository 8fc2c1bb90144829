"""Survivorship: keep one row per group by an explicit total order.

``keep_first`` filters ``row_number() == 1`` over a window partitioned by the
group keys.  Catalyst turns that filter into a ``WindowGroupLimit`` on both
sides of the shuffle, so every map task forwards at most one row per group:
a hot key that holds a large share of the rows is reduced before it is
shuffled instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsmart.sources.specs import DELETED_COL, SYNC_COL

_RANK = "__survivor_rank"


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` group: the first under ``order`` (NULL keys group together)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def keep_top(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], n: int, rank_col: str) -> DataFrame:
    """Up to ``n`` rows per group, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Newest row per key; an undated row loses to a dated one."""
    return keep_first(df, keys, [F.col(ts).desc_nulls_last(), *tiebreak])


def best_record(
    df: DataFrame, keys: Sequence[str], ts: str, score: Column, tiebreak: Sequence[Column] = ()
) -> DataFrame:
    """Newest row per key; on equal times the most complete (highest score) wins."""
    return keep_first(df, keys, [F.col(ts).desc_nulls_last(), score.desc(), *tiebreak])


def latest_per_parent(df: DataFrame, key: str, out: str, width: int, ts: str, tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Newest row across all sub-keys of one parent id (the first ``width`` characters of ``key``)."""
    keyed = df.withColumn(out, F.substring(F.col(key), 1, width))
    return keep_first(keyed, [out], [F.col(ts).desc_nulls_last(), *tiebreak])


def prefer_matched(df: DataFrame, keys: Sequence[str], flag: Column, tiebreak: Sequence[Column] = ()) -> DataFrame:
    """One row per key, a row whose flag is true before one whose flag is not."""
    return keep_first(df, keys, [F.when(flag, 0).otherwise(1), *tiebreak])


def current_rows(
    raw: DataFrame,
    keys: Sequence[str],
    updated: str | None,
    sync: str = SYNC_COL,
    deleted: str = DELETED_COL,
) -> DataFrame:
    """The current version of each key in a replicated change log.

    Among rows whose tombstone flag is false, the one synced last; a tie on
    the sync time goes to the later business update (NULL last), if the table has one.
    """
    live = raw.where(F.col(deleted) == F.lit(False))
    return keep_first(live, keys, [F.col(sync).desc(), *([F.col(updated).desc_nulls_last()] if updated else [])])
