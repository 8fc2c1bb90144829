"""Placing documents on shards with a weighted hash tree.

The tree has three levels: regions hold racks, racks hold shards.  A document
descends from the root.  At each level every child draws a number from a hash
of the document key and the child's name, divided by the child's weight, and
the smallest draw wins.  A child's draw depends on nothing but the key, its
name and its weight.  So when a weight changes or a child is added, documents
move only into or out of that child's subtree, at each level in proportion to
the change.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmart.llm.positions import with_positions
from partsmart.llm.store import stored, table


#: Shards of a rack and racks of a region in ``uniform_tree``.
PER_RACK, RACKS = 4, 2


class Shard(NamedTuple):
    """One shard, the rack and region that hold it, and its share of the documents."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def uniform_tree(shards: int, per_rack: int = PER_RACK, racks_per_region: int = RACKS) -> list[Shard]:
    """Shards 0 to ``shards - 1`` of equal weight, filled rack by rack.

    With full regions, the next shard opens a region of its own, so growing by
    that shard moves documents into it alone.
    """
    per_region = per_rack * racks_per_region
    return [Shard(s // per_region, s // per_rack, s) for s in range(shards)]


def _children(tree: Sequence[Shard], parent: str | None, child: str) -> Column:
    """A map from each parent to its children as ``(id, weight)``, a weight summed from the child's shards."""
    weights: dict[tuple[int, int], float] = {}
    for s in tree:
        key = (getattr(s, parent) if parent else 0, getattr(s, child))
        weights[key] = weights.get(key, 0.0) + s.weight
    nodes: dict[int, list[Column]] = {}
    for (p, c), w in sorted(weights.items()):
        if w > 0:
            nodes.setdefault(p, []).append(F.struct(F.lit(c).alias("id"), F.lit(float(w)).alias("weight")))
    return F.create_map(*[part for p, children in nodes.items() for part in (F.lit(p), F.array(*children))])


def _descend(key: Column, level: str, nodes: Column, parent: Column) -> Column:
    """The child of ``parent`` with the smallest weighted draw for ``key``.

    ``parent`` is a draw itself.  Looking it up takes one evaluation a row;
    comparing every node with it would repeat it for every node.
    """

    def draw(node: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), node["id"]), 11)
        uniform = (bits + F.lit(1)) / F.lit(float(2**53))
        return F.struct((-F.log(uniform) / node["weight"]).alias("draw"), node["id"].alias("id"))

    return F.array_min(F.transform(nodes[parent], draw))["id"]


def place(df: DataFrame, key: str, tree: Sequence[Shard], name: str = "shard") -> DataFrame:
    """Add the shard of each row, decided by ``key`` and the tree alone.

    Rows with equal keys share a shard; a null key is a key like any other.
    Nothing is shuffled.  The tree is part of the plan, so it should hold
    thousands of shards at most.
    """
    column = F.col(key)
    return (
        df.withColumn("_region", _descend(column, "region", _children(tree, None, "region"), F.lit(0)))
        .withColumn("_rack", _descend(column, "rack", _children(tree, "region", "rack"), F.col("_region")))
        .withColumn(name, _descend(column, "shard", _children(tree, "rack", "shard"), F.col("_rack")))
        .drop("_region", "_rack")
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of each document, and its shard if there were one shard more.

    ``size`` is the text's length in UTF-8 bytes plus 8; a null text counts as
    no bytes.  Slots number the documents of a shard from 0 without gaps.

    ``shards`` must fill whole regions.  Only then does one shard more take
    documents into itself alone: it opens a region of its own.
    """
    if shards < 1 or shards % (PER_RACK * RACKS):
        raise ValueError(f"{shards} shards do not fill whole regions of {PER_RACK * RACKS}")
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    placed = place(place(rows, "doc_id", uniform_tree(shards)), "doc_id", uniform_tree(shards + 1), "grown_shard")
    placed = stored(placed, "shards")  # read twice below, and drawing costs most
    return with_positions(placed, ["shard"], ["doc_id", "size", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 24 shards."""
    return shard_documents(table(spark, folder, "documents"), 24)
