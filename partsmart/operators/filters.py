"""Row filters and projections shared by the models."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_all(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def require_any(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where at least one listed column is non-NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNotNull()
    return df.where(cond)


def filter_roles(df: DataFrame, col: str, codes: Iterable[int]) -> DataFrame:
    """Rows whose code is one of ``codes`` (a NULL code matches none)."""
    return df.where(F.col(col).isin(*codes))


def drop_sentinel(df: DataFrame, key: str, value: int = 0) -> DataFrame:
    """Remove the "unknown" sentinel row; NULL keys are removed with it."""
    return df.where(F.col(key) != F.lit(value))


def curate_columns(df: DataFrame, keep: Sequence[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """A fixed, ordered column list, some columns published under another name."""
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in keep])


def flag_presence(df: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Add never-NULL boolean flags, each computed from column nullness."""
    return df.withColumns({name: F.coalesce(cond, F.lit(False)) for name, cond in flags.items()})


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of a projection (NULLs compare equal)."""
    return (df.select(*cols) if cols else df).distinct()
