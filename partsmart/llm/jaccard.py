"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Three steps find every link and never write all pairs of a group:

1. **Candidates.**  Each distinct shingle set is sketched by its smallest
   hashes.  Two sets that link share most of their sketch, so documents meet
   in the lists of the shingles of their sketch that are rarest in the corpus.
   Those that meet are grouped if their sketches are similar.  One shared line
   is not enough: chains of such lines run through much of a large corpus.
2. **Signature trees.**  The documents of a group are the leaves of a tree.
   Each node holds the combined token bitmap of its documents and the range of
   their set sizes.  Two nodes are compared from the top down, and left as soon
   as the most that any of their documents can share is too little, or all of
   them are linked already.  What remains is compared exactly.
3. **Blocks.**  A group beyond what a task should hold is dealt out in blocks.
   A few of its documents stand in every block and tie the blocks together;
   then only the documents that are not in the group's main component are
   compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsmart.llm.components import component_labels
from partsmart.llm.store import stored, table
from partsmart.llm.words import chunks, mixed, shingle_sets

#: Documents link at this percentage of common shingles.
SIMILAR = 75

#: Shingles per sketch.  Each of the smallest hashes of two linked sets is common to both with
#: probability 0.75 or more, so fewer than SHARED of 48 are with probability below 1e-10.
SKETCH = 48
SHARED = 14

#: Sketches that share SHARED of SKETCH have this percentage in common.
SKETCH_SIMILAR = 100 * SHARED // (2 * SKETCH - SHARED)

#: Documents that share a shingle are paired up to this number; longer lists are compared by trees.
PAIRED = 15

#: Shingles that a task holds at once, about 32 MB.
BLOCK = 4_000_000

#: Documents of a split group that stand in every block.
PIVOTS = 8

FANOUT = 8
BITS = 2048


def sketches(docs: DataFrame) -> DataFrame:
    """Size, identity and sketch of every document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch["text"]):
                sets = shingle_sets(texts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(at, len(texts)),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "set_a": pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                        "set_b": pa.array([int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                        "sketch": pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    }
                )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, schema)


def shared_shingles(sets: DataFrame) -> DataFrame:
    """``(token, doc_id, first, sets)``: lists of the distinct sets in which any two that link meet.

    With ``m`` shingles sure to be common, two linked sets share one even
    without the ``m - 1`` most frequent shingles of each.  Shingles of one set
    alone count as its rarest and lead nowhere.  Of shingles with the same
    sets one stays.  ``first`` is the smallest id of a list, ``sets`` its length.
    """
    tokens = sets.select("doc_id", "n_shingles", F.explode("sketch").alias("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    share = F.ceil(F.col("n_shingles") * SIMILAR / 100)
    whole = F.col("n_shingles") <= SKETCH * SIMILAR // 100  # the sketches of such a set and of all that it links with are complete
    least = F.when(whole, share).otherwise(F.least(F.lit(SHARED), share)).cast("int")
    rarest = (
        tokens.join(common, "token")
        .groupBy("doc_id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("tokens"))  # at most SKETCH of them
        .withColumn("keep", F.size("tokens") - least + 1)
        .where("keep > 0")
        .select("doc_id", "n_shingles", F.explode(F.slice("tokens", F.lit(1), F.col("keep"))).alias("t"))
        .select("doc_id", "n_shingles", "t.token")
    )
    rarest = stored(rarest, "jaccard-tokens")
    digest = F.bit_xor(F.xxhash64("doc_id", "n_shingles")).alias("digest")
    lists = rarest.groupBy("token").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("sets"), digest).where("sets > 1")
    lists = lists.groupBy("first", "sets", "digest").agg(F.min("token").alias("token"))
    return rarest.join(lists, "token").select("token", "doc_id", "first", "sets")


def candidate_groups(sets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(id, component)`` of distinct sets that may link: they share a rare shingle and much of their sketches.

    A list too long for one task is grouped as a whole.
    """
    shared = stored(shared_shingles(sets), "jaccard-lists")
    short = shared.where(F.col("sets") <= PAIRED)
    other = short.select("token", F.col("doc_id").alias("b"))
    pairs = short.select("token", F.col("doc_id").alias("a")).join(other, "token").where("a < b").select("a", "b").distinct()
    one, two = (sets.select(F.col("doc_id").alias(i), F.col("n_shingles").alias(f"n_{i}"), F.col("sketch").alias(f"sketch_{i}")) for i in "ab")
    common = F.size(F.array_intersect("sketch_a", "sketch_b"))
    close = 100 * common >= SKETCH_SIMILAR * (F.size("sketch_a") + F.size("sketch_b") - common)
    sizes = 100 * F.least("n_a", "n_b") >= SIMILAR * F.greatest("n_a", "n_b")
    paired = pairs.join(one, "a").join(two, "b").where(sizes & close).select("a", "b")

    def run(rows: pa.Table) -> pa.Table:
        ids = rows["doc_id"].to_numpy()
        sketches = [np.array(s, dtype=np.int64).view(np.uint64) for s in rows["sketch"].to_pylist()]
        order = np.lexsort((ids, [int(s[0]) for s in sketches]))
        return _spanning(ids[order], traverse([sketches[i] for i in order], np.arange(len(ids)), similar=SKETCH_SIMILAR))

    long = shared.where((F.col("sets") > PAIRED) & (F.col("sets") * SKETCH <= block))
    compared = long.select("token", "doc_id").join(sets.select("doc_id", "sketch"), "doc_id").groupBy("token").applyInArrow(run, "a long, b long")
    longest = shared.where((F.col("sets") > PAIRED) & (F.col("sets") * SKETCH > block)).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return component_labels(paired.unionByName(compared).unionByName(longest))


class SignatureTree:
    """Sets as leaves under nodes of combined bitmaps and size ranges, in an order that puts like next to like."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        bitmaps = np.zeros((len(sets), BITS // 64), dtype=np.uint64)
        owner = np.repeat(np.arange(len(sets)), sizes)
        bit = mixed(np.concatenate(sets)) % np.uint64(BITS)
        np.bitwise_or.at(bitmaps, (owner, (bit >> np.uint64(6)).astype(int)), np.uint64(1) << (bit & np.uint64(63)))
        # Several shingles may share a bit: what a set has beyond its bits may be common without showing.
        hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1)
        self.levels = [(bitmaps, sizes, sizes, hidden)]
        while len(self.levels[-1][1]) > 1:
            bits, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append(
                (np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at))
            )

    def children(self, level: int, node: int) -> np.ndarray:
        return np.arange(node * FANOUT, min((node + 1) * FANOUT, len(self.levels[level - 1][1])))

    def leaves(self, level: int, node: int) -> slice:
        return slice(node * FANOUT**level, (node + 1) * FANOUT**level)


def _may_link(one: SignatureTree, other: SignatureTree, level: int, x: np.ndarray, y: np.ndarray, similar: int) -> np.ndarray:
    """For each node of ``x`` and ``y``: can any two of their sets share enough?"""
    bits, low, high, hidden = (part[x] for part in one.levels[level])
    bits2, low2, high2, hidden2 = (part[y] for part in other.levels[level])
    most = np.bitwise_count(bits[:, None] & bits2[None]).sum(axis=2) + np.minimum(hidden[:, None], hidden2[None])
    most = np.minimum(most, np.minimum(high[:, None], high2[None]))
    # common >= similar % of (size + size - common)
    return (100 + similar) * most >= similar * (low[:, None] + low2[None])


def linked(a: np.ndarray, b: np.ndarray, similar: int = SIMILAR) -> bool:
    """Do two sorted sets of distinct shingles have ``similar`` percent in common?"""
    if 100 * min(len(a), len(b)) < similar * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= similar * (len(both) - common)


def traverse(sets: list[np.ndarray], labels: np.ndarray, split: int | None = None, similar: int = SIMILAR) -> np.ndarray:
    """Labels after linking all similar sets, or only those on either side of ``split``.

    Sets with equal labels count as linked.  Near neighbours come first, so
    that groups of copies merge early and are skipped as whole nodes later.
    """
    left = slice(0, split)
    right = slice(split or 0, None)
    one = SignatureTree(sets[left])
    other = one if split is None else SignatureTree(sets[right])
    shift = split or 0
    top = max(len(one.levels), len(other.levels)) - 1
    for tree in (one, other):
        while len(tree.levels) <= top:
            tree.levels.append(tree.levels[-1])
    stack = [(top, 0, 0)]
    while stack:
        level, i, j = stack.pop()
        own = labels[left][one.leaves(level, i)]
        far = labels[right][other.leaves(level, j)]
        if own.min() == own.max() == far.min() == far.max():
            continue
        if level == 0:
            if linked(sets[i], sets[shift + j], similar):
                a, b = sorted((labels[i], labels[shift + j]))
                labels[labels == b] = a
            continue
        x, y = one.children(level, i), other.children(level, j)
        pairs = np.argwhere(_may_link(one, other, level - 1, x, y, similar))
        below = [(level - 1, int(x[p]), int(y[q])) for p, q in pairs if one is not other or i != j or p <= q]
        stack += sorted(below, key=lambda n: (n[0], -abs(n[1] - n[2]))) if one is other else below
    return labels


def _spanning(ids: np.ndarray, labels: np.ndarray) -> pa.Table:
    """Links ``(a, b)`` from each id to the smallest one of its label."""
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, labels, ids)
    return pa.table({"a": ids, "b": least[labels]})


def _tree_links(groups: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect the similar sets of each group of ``(group, block, side, label, id, shingles)`` rows."""

    def run(rows: pa.Table) -> pa.Table:
        ids, side, known = (rows[c].to_numpy() for c in ("id", "side", "label"))
        sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in rows["shingles"]]
        order = np.lexsort((ids, [int(s[0]) for s in sets], side))
        sets, ids = [sets[i] for i in order], ids[order]
        start = np.unique(known[order], return_inverse=True)[1]
        split = int((side == 0).sum())
        if split == len(sets):
            labels = traverse(sets, start.copy())
        else:
            labels = traverse(sets, start.copy(), split) if split else start
        return _spanning(ids, labels)

    return groups.groupBy("group", "block").applyInArrow(run, "a long, b long")


def shingles_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` (with a ``doc_id``) with the whole shingle set of each document's text, as bytes."""
    joined = docs.select(docs["doc_id"].cast("long"), "text").join(members, "doc_id")
    kept = [c for c in joined.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch["text"]):
                rows = {c: batch[c].slice(at, len(texts)) for c in kept}
                yield pa.record_batch(rows | {"shingles": pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())})

    schema = ", ".join(f"`{c}` {joined.schema[c].dataType.simpleString()}" for c in kept)
    return joined.mapInArrow(run, schema + ", shingles binary")


def _stray_links(docs: DataFrame, members: DataFrame, labels: DataFrame, block: int) -> DataFrame:
    """Links between the blocks of split groups: documents outside a group's main component against all of it.

    ``members`` has the id, size, group and number of blocks of each document.
    """
    label = F.coalesce("component", "id").alias("label")  # a document without links is its own component
    known = members.join(labels, "id", "left").select("id", "n_shingles", "group", "blocks", label)
    largest = known.groupBy("group", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("group").agg(F.max(F.struct("n", "label")).alias("main"))
    known = known.join(largest, "group").withColumn("stray", F.col("label") != F.col("main.label")).drop("main")
    strays = known.where("stray").groupBy("group").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    as_one = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.lit(1).alias("side"), (own * F.col("parts") + p).alias("block")))
    as_stray = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.lit(0).alias("side"), (b * F.col("parts") + part).alias("block")))
    dealt = known.join(strays, "group").select(
        F.col("id").alias("doc_id"), "group", "label", F.when(F.col("stray"), F.concat(as_one, as_stray)).otherwise(as_one).alias("places")
    )
    rows = shingles_of(docs, dealt).withColumn("place", F.explode("places"))
    return _tree_links(rows.select(F.col("doc_id").alias("id"), "group", "place.block", "place.side", "label", "shingles"))


def set_components(docs: DataFrame, sets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(id, component)`` of the distinct shingle sets that have a candidate."""
    groups = candidate_groups(sets, block).withColumnRenamed("component", "group")
    members = groups.join(sets.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    blocks = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks"))
    members = stored(members.join(blocks, "group"), "jaccard-groups")
    split = members.where("blocks > 1")
    first = Window.partitionBy("group").orderBy(F.xxhash64("id"), "id")
    pivots = split.withColumn("n", F.row_number().over(first)).where(F.col("n") <= PIVOTS).select("id", F.lit(True).alias("pivot"))
    places = F.when(F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    dealt = members.join(pivots, "id", "left").select(F.col("id").alias("doc_id"), "group", places.alias("places"))
    rows = shingles_of(docs, dealt).select(
        F.col("doc_id").alias("id"), "group", F.explode("places").alias("block"), F.lit(0).alias("side"), F.col("doc_id").alias("label"), "shingles"
    )
    links = stored(_tree_links(rows), "jaccard-links")
    if split.isEmpty():
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    between = _stray_links(docs, split, component_labels(links), block)
    return component_labels(links.unionByName(stored(between, "jaccard-links")))


def similar_documents(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts
    without words, and null texts, link with nothing.  Documents with equal
    shingle sets are compared once, so copies add no work.  Rows without a
    ``doc_id`` are returned without a component.
    """
    sketched = stored(sketches(docs), "jaccard-sketches")
    identity = ["n_shingles", "set_a", "set_b"]
    same = sketched.where("n_shingles > 0").groupBy(*identity).agg(F.min("doc_id").alias("first"))
    distinct = sketched.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "n_shingles", "sketch")
    found = set_components(docs, distinct, block).withColumnRenamed("id", "first")
    return (
        sketched.drop("sketch")
        .join(same, identity, "left")
        .join(found, "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )


def keep_first_similar(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; all columns stay.

    Of rows with equal ``doc_id`` and text one stays.  Different texts under one
    ``doc_id`` count as one document and stay or go together.  Rows without a
    ``doc_id`` stay.
    """
    later = similar_documents(docs).where("component_id != doc_id").select("doc_id").distinct()
    kept = docs.join(later, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.select("doc_id").dropna().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similar_documents(table(spark, folder, "documents").select("doc_id", "text"))
