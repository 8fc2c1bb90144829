"""Near-duplicate vectors over overlapping cluster shards.

Each vector is at home in the shard of its nearest centre and a guest in those
of the next ones.  A shard compares its home vectors with all its members, so
two similar vectors meet if one is a guest, or at home, where the other is at
home.  How many shards that takes depends on the vectors and on the number of
centres.  So a sample of vectors is first compared with the whole table, and
every vector is dealt to twice as many shards as the farthest link of the
sample needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmart.llm.components import component_labels, local_labels
from partsmart.llm.store import stored, table

#: Vectors link at this cosine.
SIMILAR = 0.9

#: Vectors per shard on average, shards at most, and vectors per centre that the centres are fitted on.
SHARD = 1000
MOST_SHARDS = 20_000
SAMPLE_PER_CENTRE = 20
MOST_SAMPLED = 100_000

#: Vectors whose links are looked up in the whole table, and the fewest shards per vector whatever they show.
ASKED = 1000
OVERLAP = 3

#: Numbers that one step of a comparison holds at most, whatever the size of a group of similar vectors.
GATHERED = 4_000_000


def unit_vectors(rows: DataFrame, column: str) -> DataFrame:
    """``(vec_id, unit)`` of the vectors that have a direction: no null or non-finite part, and not all zero."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform("v", lambda x: x / F.array_max(F.transform("v", F.abs)))  # squares neither overflow nor vanish
    norm = F.sqrt(F.aggregate("s", F.lit(0.0), lambda total, x: total + x * x))
    return (
        rows.select("vec_id", F.col(column).cast("array<double>").alias("v"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
        .select("vec_id", scaled.alias("s"))
        .select("vec_id", F.transform("s", lambda x: x / norm).alias("unit"))
    )


def fit_centres(sample: np.ndarray, n: int, rounds: int = 5) -> np.ndarray:
    """Unit centres of ``n`` clusters of a sample, by a few rounds of spherical k-means."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:n]].copy()
    for _ in range(rounds):
        near = np.concatenate([np.argmax(part @ centres.T, axis=1) for part in np.array_split(sample, len(sample) * n // GATHERED + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        norms = np.linalg.norm(sums, axis=1)
        centres[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """All centres for each row of ``x``, the nearest first."""
    return np.argsort(-(x @ centres.T), axis=1, kind="stable")


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def in_range(x: np.ndarray, queries: np.ndarray, who: np.ndarray, node: np.ndarray, least: float) -> np.ndarray:
    """Does query ``who[i]`` have a cosine of ``least`` or more with row ``node[i]`` of ``x``?"""
    step = max(1, GATHERED // x.shape[1])
    parts = [np.einsum("ij,ij->i", queries[who[at : at + step]], x[node[at : at + step]]) >= least for at in range(0, len(who), step)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=bool)


def compare_all(x: np.ndarray, queries: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``x`` are in range of each query, by comparing them all."""
    value = queries @ x.T
    near = value >= least
    who, node = np.nonzero(np.abs(value - least) < 1e-9)  # the order of additions in the product must not decide
    near[who, node] = in_range(x, queries, who, node, least)
    return near


def shards_needed(vectors: DataFrame, asked: np.ndarray, centres: np.ndarray, least: float) -> int:
    """To how many shards vectors must be dealt so that every link of the vectors ``asked`` is found.

    They are compared with the whole table, across all shards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = nearest(asked, centres)
        home, rank = order[:, 0], np.argsort(order, axis=1).astype(np.int32)
        step = max(1, GATHERED // max(len(asked), len(centres)))
        for batch in batches:
            most = 0
            for at in range(0, batch.num_rows, step):
                x = _matrix(batch["unit"].slice(at, step))
                near = compare_all(asked, x, least)
                x, near = x[near.any(axis=1)], near[near.any(axis=1)]
                if len(x):
                    order = nearest(x, centres)
                    row, other = np.nonzero(near)
                    there = np.argsort(order, axis=1)[row, home[other]]
                    most = max(most, 1 + int(np.minimum(there, rank[other, order[row, 0]]).max()))
            yield pa.record_batch({"most": pa.array([most], pa.int32())})

    return vectors.select("unit").mapInArrow(run, "most int").agg(F.max("most")).first()[0]


def deal(vectors: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """Adds ``shards``, those of each vector's nearest centres; the first is its home."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, GATHERED // len(centres))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                near = nearest(_matrix(part["unit"]), centres)[:, :overlap].astype(np.int32)
                yield pa.record_batch({c: part[c] for c in ("id", "copies", "unit")} | {"shards": pa.array(list(near), pa.list_(pa.int32()))})

    return vectors.select("id", "copies", "unit").mapInArrow(run, "id long, copies long, unit array<double>, shards array<int>")


def shard_links(dealt: DataFrame, least: float, block: int) -> DataFrame:
    """``(id, links, root)`` per task: how many vectors each vector links to, and a vector of its component.

    Home vectors and members of a large shard are compared in blocks of about
    ``block``.  A link that two shards find is counted in the lower one alone.
    """

    def search(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        asks, ids, copies = (rows[c].to_numpy() for c in ("asks", "id", "copies"))
        x, shards = _matrix(rows["unit"]), _matrix(rows["shards"])
        names, at = np.unique(ids, return_inverse=True)
        asked, members = np.flatnonzero(asks), np.flatnonzero(~asks)
        links, root = np.zeros(len(names), dtype=np.int64), np.arange(len(names))
        step = max(1, GATHERED // (8 * max(1, len(members))))
        for start in range(0, len(asked), step):
            part = asked[start : start + step]
            a, b = np.nonzero(compare_all(x[members], x[part], least))
            a, b = part[a], members[b]
            home = shards[b, 0]
            mine = (ids[a] != ids[b]) & ((home >= shard) | ~(shards[a] == home[:, None]).any(axis=1))
            a, b = a[mine], b[mine]
            guest = shards[b, 0] != shard  # two home vectors ask for each other
            np.add.at(links, at[a], copies[b])
            np.add.at(links, at[b[guest]], copies[a[guest]])
            root = local_labels(len(names), np.append(np.arange(len(names)), at[a]), np.append(root, at[b]))
        linked = np.flatnonzero(links)
        return pa.table({"id": names[linked], "links": links[linked], "root": names[root[linked]]})

    def blocks(size: str) -> Column:
        return F.ceil(F.col(size) / block).cast("int")

    def numbered(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    members = dealt.select("*", F.explode("shards").alias("shard"))
    at_home = F.col("shard") == F.col("shards")[0]
    sizes = members.groupBy("shard").agg(F.count(F.lit(1)).alias("members"), F.count_if(at_home).alias("homes"))
    sizes = sizes.where("homes > 0").select("shard", blocks("members").alias("member_blocks"), blocks("homes").alias("home_blocks"))
    members = members.join(F.broadcast(sizes), "shard")  # MOST_SHARDS rows at most
    own = [F.pmod(F.xxhash64("id"), F.col(c)).cast("int") for c in ("home_blocks", "member_blocks")]
    columns = ["shard", "id", "copies", "unit", "shards"]
    asking = members.where(at_home).select(*columns, F.lit(True).alias("asks"), own[0].alias("home_block"), numbered("member_blocks").alias("member_block"))
    answering = members.select(*columns, F.lit(False).alias("asks"), numbered("home_blocks").alias("home_block"), own[1].alias("member_block"))
    tasks = asking.unionByName(answering).groupBy("shard", "home_block", "member_block")
    return tasks.applyInArrow(search, "id long, links long, root long")


def similar_vectors(rows: DataFrame, column: str = "embedding", least: float = SIMILAR, shard: int = SHARD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row.

    ``n_links`` counts the other vectors with a cosine of ``least`` or more,
    ``component_id`` is the smallest ``vec_id`` reachable over links, and
    ``kept`` marks that vector.  Vectors that are null, zero, or hold a null or
    non-finite part link with nothing.  Vectors link only with vectors of their
    own length.  Of rows that share a ``vec_id``, each gets the same result.
    """
    units = stored(unit_vectors(rows, column).withColumn("length", F.size("unit")), "unit-vectors")
    lengths = [r.length for r in units.select("length").distinct().collect()]
    every = rows.select("vec_id")
    if not lengths:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    linked = reduce(DataFrame.unionByName, [_links_and_components(units.where(F.col("length") == n), least, shard) for n in lengths])
    return (
        every.join(linked.dropDuplicates(["vec_id"]), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _links_and_components(units: DataFrame, least: float, shard: int) -> DataFrame:
    """``(vec_id, n_links, component_id)`` of unit vectors of one length.  Equal vectors are searched once."""
    units = units.select("vec_id", "unit", F.xxhash64("unit").alias("a"), F.xxhash64(F.lit(1), "unit").alias("b"))
    same = units.groupBy("a", "b").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    vectors = stored(units.join(same, ["a", "b"]).where("vec_id = id").dropDuplicates(["id"]).select("id", "copies", "unit", "a", "b"), "distinct-vectors")
    n = min(MOST_SHARDS, max(1, math.ceil(vectors.count() / shard)))
    size = min(MOST_SAMPLED, n * SAMPLE_PER_CENTRE)
    sample = vectors.select("unit", F.xxhash64("id").alias("h")).orderBy("h").limit(size).select("unit").toArrow()
    centres = fit_centres(_matrix(sample["unit"]), n)
    asked = vectors.select("unit", F.xxhash64(F.lit(1), "id").alias("h")).orderBy("h").limit(ASKED).select("unit").toArrow()
    overlap = max(OVERLAP, 2 * shards_needed(vectors, _matrix(asked["unit"]), centres, least))
    found = stored(shard_links(stored(deal(vectors, centres, overlap), "vector-shards"), least, 4 * shard), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = component_labels(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = same.join(links, "id", "left").join(labels, "id", "left").select(
        "a", "b", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return units.drop("unit").join(known, ["a", "b"]).select("vec_id", "n_links", "component_id")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return similar_vectors(table(spark, folder, "embeddings"))
