"""Join operators: code lookups and positional signature matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmart.functions.standardize import positional_signature


def decode_lookup(df: DataFrame, lookup: DataFrame, code: str) -> DataFrame:
    """Left-join the labels of a code; unknown codes keep NULL labels.

    Adaptive execution broadcasts the lookup if its measured size is small.
    Several label rows for one code multiply the row, as a relational lookup
    does.
    """
    return df.join(lookup, code, "left")


def signature_join(
    df: DataFrame,
    patterns: DataFrame,
    col: str,
    spans: Sequence[tuple[int, int]],
    pattern_keys: Sequence[str],
) -> DataFrame:
    """Left-join patterns whose key columns equal fixed spans of ``col`` (trimmed).

    Matching on extracted spans keeps this an equi-join (hash or sort-merge),
    never a pattern match per pair of rows.
    """
    keys = positional_signature(F.trim(F.col(col)), spans)
    names = [f"__sig{i}" for i in range(len(keys))]
    keyed = df.withColumns(dict(zip(names, keys)))
    pats = patterns.select(*[F.col(k).alias(n) for k, n in zip(pattern_keys, names)], *[
        c for c in patterns.columns if c not in pattern_keys
    ])
    return keyed.join(pats, names, "left").drop(*names)
