"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  A budget beyond the source's own size is
filled with whole passes over it first.  What is left is drawn: each document
has an exponential key divided by its quality, so good documents tend to come
first, and documents are taken in the order of their keys until the budget is
spent.  One last document, the one that fits best, closes the gap.

The running totals of a source come from many tasks.  Its keys are cut into
ranges by their logarithm, which spreads exponential keys of any scale, and
each range starts where the ranges before it end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsmart.llm.store import stored, table

#: A source is repeated this often at most.
MOST_PASSES = 3

#: Ranges of keys per doubling: the fullest holds 0.4 % of its source's documents.
RANGES = 64

LEAST_QUALITY = 0.05

ADDED = ("source_size", "target", "passes", "drawn", "taken")


def measured(docs: DataFrame) -> DataFrame:
    """Adds ``size``, the words of the whole text, and ``quality``, which falls with its symbols per word.

    A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).cast("long")
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]"))
    quality = F.greatest(F.lit(LEAST_QUALITY), 1 - symbols / F.greatest(F.col("size"), F.lit(1)))
    return docs.withColumn("size", size).withColumn("quality", quality)


def source_targets(sources: DataFrame, most: int = MOST_PASSES) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size`` and ``weight``.

    The targets share the total size by weight.  None exceeds ``most`` times
    its source's size; what that leaves over is shared again by weight.  The
    share per weight that solves this is the largest that appears when the
    sources are capped one by one, those first whose cap is lowest for their
    weight.  The windows run over one row per source in one task.
    """
    cap = most * F.col("source_size")
    before = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    share = sources.withColumn("share", left / weights)
    return share.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.max("share").over(every))).drop("share")


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Adds ``weight``: the given weights in turn over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))


def mix(docs: DataFrame, weights: Sequence[float], seed: int = 0, most: int = MOST_PASSES) -> DataFrame:
    """How often the mix takes each document of ``(doc_id, source, size, quality)``; other columns stay.

    Adds ``source_size`` and ``target`` in words, ``passes`` (whole passes over
    the source), ``drawn`` (taken once more) and ``taken`` in words, and
    replaces columns of those names.  Documents without words take nothing.  A
    null source is a source of its own.  Rows that repeat are documents of
    their own, and a run with the same seed takes the same documents.
    """
    own = [c for c in docs.columns if c not in ADDED]
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cycled_weights(sizes, weights), most).select(
        F.col("source").alias("of"), "source_size", "target", F.floor(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))).alias("passes")
    )
    targets = stored(targets.withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size"))), "mix-targets")

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "size", "quality"), 11) + 0.5) / F.lit(float(2**53))
    keyed = docs.select(F.struct(*own).alias("row"), F.col("source").alias("of"), "size", (-F.log(uniform) / F.col("quality")).alias("key"))
    keyed = keyed.withColumn("range", F.floor(F.log2("key") * RANGES))
    earlier = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("of", "range").agg(F.sum("size").alias("words")).select(
        F.col("of").alias("_of"), F.col("range").alias("_range"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")
    )
    inside = F.sum("size").over(Window.partitionBy("of", "range").orderBy("key", F.col("row.doc_id")).rowsBetween(Window.unboundedPreceding, 0))
    # The end of a document's words in its source tells it from all others with words.
    ended = keyed.withColumn("inside", inside).join(starts, F.col("of").eqNullSafe(F.col("_of")) & (F.col("range") == F.col("_range")))
    ended = stored(ended.select("row", "of", "size", (F.col("start") + F.col("inside")).alias("end")), "mix-order")

    both = ended.join(targets.withColumnRenamed("of", "_of"), F.col("of").eqNullSafe(F.col("_of"))).drop("_of")
    fits = F.col("end") <= F.col("budget")
    spent = both.groupBy("of", "budget").agg(F.coalesce(F.max(F.when(fits, F.col("end"))), F.lit(0)).alias("spent"))
    gaps = spent.select(F.col("of").alias("_of"), (F.col("budget") - F.col("spent")).alias("gap"))
    miss = F.abs(F.col("gap") - F.col("size"))
    later = both.where(~fits & (F.col("size") > 0)).join(gaps, F.col("of").eqNullSafe(F.col("_of"))).where(miss < F.col("gap"))
    last = later.groupBy("of").agg(F.min(F.struct(miss.alias("miss"), "end")).alias("last")).select(F.col("of").alias("_of"), "last.end")

    drawn = (F.col("size") > 0) & (fits | F.coalesce(F.col("end") == F.col("last_end"), F.lit(False)))
    chosen = both.join(last.withColumnRenamed("end", "last_end"), F.col("of").eqNullSafe(F.col("_of")), "left").withColumn("drawn", drawn)
    taken = (F.col("size") * (F.col("passes") + F.col("drawn").cast("int"))).alias("taken")
    return chosen.select(*[F.col("row")[c].alias(c) for c in own], "source_size", "target", "passes", "drawn", taken)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all documents as large as their total, with the sources weighted 5, 2, 1 in turn."""
    docs = measured(table(spark, folder, "documents")).select("doc_id", "source", "size", "quality")
    return mix(stored(docs, "mix-sizes"), (5, 2, 1)).select("doc_id", "size", "source_size", "target", "taken")
