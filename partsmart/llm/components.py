"""Connected components, over tables of links and inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmart.llm.store import stored


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free digest of a table of links."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())


def component_labels(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``(a, b)`` links: the smallest id it reaches.

    Each step first ties an id's larger neighbours to the smallest one, then
    an id and its smaller neighbours to the smallest of them, until every
    component is a star around its smallest id.  That takes a number of steps
    that grows with the logarithm of the longest path, and never more links
    than at the start.  Each step is a grouped minimum and a join whose
    skewed parts Spark can split; its result is a written table.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.where(F.col("a") != F.col("b")).select(larger, smaller).distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(down.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches over the links ``a[i] - b[i]``."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == before).all() and (label[a] == label[b]).all():
            break
    return label
