"""Removing lines that an earlier line of the corpus says already.

Two lines count as the same if one word at most was inserted, removed or
replaced.  Every line of enough words emits its deletion neighbourhood: itself
and each variant with one word left out, as hashes.  Lines within one edit
share a variant, so equal variants lead to them without comparing lines
pairwise:

* equal variants with the word left out at the same place: one word replaced;
* a variant that equals a whole line: one word inserted or removed.

Most lines have no such partner.  One half of a line survives any single edit,
so lines whose halves occur nowhere else are set aside before variants are
written.

In a short line one word is much of what it says, so short lines count as the
same only if all their words are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmart.llm.store import stored, table
from partsmart.llm.words import chunks, mixed, powers, word_hashes

#: Shorter lines, such as headings and greetings, repeat an earlier line only word for word.
FEWEST_WORDS = 8

_INVERSE = pow(0x9E3779B97F4A7C15, -1, 2**64)
HALVES = ["half_1", "half_2", "half_3", "half_4"]


class Runs:
    """Hashes of any run of words in a flat array of word hashes, each in constant time."""

    def __init__(self, words: np.ndarray):
        self.weights = powers(len(words) + 1)
        self.sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(words * self.weights[:-1], dtype=np.uint64)))
        inverse = np.full(len(words) + 1, _INVERSE, dtype=np.uint64)
        inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)

    def hash(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hash of the words from ``a`` up to ``b``, the same wherever the run stands."""
        return (self.sums[b] - self.sums[a]) * self.inverse[a]

    def without(self, a: np.ndarray, b: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Hash of the words from ``a`` up to ``b`` with word ``i`` left out."""
        return self.hash(a, i) + self.hash(i + 1, b) * self.weights[i - a]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def line_hashes(texts: list[str]) -> np.ndarray:
    """The hash that ``line_table`` gives each of these lines."""
    words, bounds = word_hashes(texts)
    return mixed(Runs(words).hash(bounds[:-1], bounds[1:]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def line_table(docs: DataFrame, fewest: int) -> DataFrame:
    """One row per line with words: its place, its hash and, from ``fewest`` words on, the hashes of its halves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for at, texts in chunks(batch["text"]):
                lines = [t.split("\n") for t in texts]
                counts = np.array([len(x) for x in lines])
                words, bounds = word_hashes([line for x in lines for line in x])
                runs, n = Runs(words), np.diff(bounds)
                doc = np.repeat(np.arange(len(texts)), counts)
                number = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                keep = n > 0
                a, b, n = bounds[:-1][keep], bounds[1:][keep], n[keep]
                half = []
                for size in (n // 2, (n - 1) // 2):  # a line and one with a word more or less share one of these sizes
                    salt = size.astype(np.uint64) * np.uint64(2)
                    half += [mixed(runs.hash(a, a + size) + salt), mixed(runs.hash(b - size, b) + salt + np.uint64(1))]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(ids[at + doc[keep]], pa.int64()),
                        "line": pa.array(number[keep], pa.int32()),
                        "hash": _signed(mixed(runs.hash(a, b) + n.astype(np.uint64))),
                    }
                    | {name: pa.array(h.view(np.int64), mask=n < fewest) for name, h in zip(HALVES, half)}
                )

    schema = "doc_id long, line int, hash long, " + ", ".join(f"{h} long" for h in HALVES)
    return docs.where("doc_id is not null").select(docs["doc_id"].cast("long"), "text").mapInArrow(run, schema)


def _texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The text of each line of ``(doc_id, line, hash)``, as ``(hash, doc_id, line, text)``."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("line", "hash")).alias("wanted"))
    return (
        docs.select(docs["doc_id"].cast("long"), F.split("text", "\n").alias("lines"))
        .join(wanted, "doc_id")
        .select("doc_id", "lines", F.explode("wanted").alias("w"))
        .select("w.hash", "doc_id", "w.line", F.get("lines", F.col("w.line")).alias("text"))
    )


def variants(lines: DataFrame) -> DataFrame:
    """The deletion neighbourhood of each line: ``left_out`` is the place of the missing word, -1 for the whole line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch["text"], 200_000):
                words, bounds = word_hashes(texts)
                runs, n = Runs(words), np.diff(bounds)
                row = np.repeat(np.arange(len(texts)), n)
                every = np.arange(len(words))
                whole = mixed(runs.hash(bounds[:-1], bounds[1:]) + n.astype(np.uint64))
                short = mixed(runs.without(bounds[row], bounds[row + 1], every) + (n[row] - 1).astype(np.uint64))
                rows = np.concatenate((np.arange(len(texts)), row))
                own = batch.slice(at, len(texts)).select(["hash", "doc_id", "line"]).take(pa.array(rows))
                left_out = np.concatenate((np.full(len(texts), -1), every - bounds[row]))
                columns = {c: own[c] for c in own.schema.names}
                out = pa.record_batch(columns | {"variant": _signed(np.concatenate((whole, short))), "left_out": pa.array(left_out, pa.int32())})
                meant = whole.view(np.int64) == batch["hash"].slice(at, len(texts)).to_numpy()  # not the line of another text with this doc_id
                yield out if meant.all() else out.filter(pa.array(meant[rows]))

    return lines.mapInArrow(run, "hash long, doc_id long, line int, variant long, left_out int")


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Is at most one word inserted, removed or replaced between two lists of words?"""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _verified(pairs: DataFrame) -> DataFrame:
    """The ``hash`` of each pair of texts that truly lie within one edit."""
    upper = bytes(range(65, 91))
    lower = bytes.maketrans(upper, upper.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [[t.encode().translate(lower).split() for t in batch[c].to_pylist()] for c in ("text", "earlier_text")]
            near = np.array([within_one_edit(a, b) for a, b in zip(*texts)], dtype=bool)
            meant = line_hashes(batch["text"].to_pylist()) == batch["hash"].to_numpy()
            yield pa.record_batch({"hash": batch["hash"].filter(pa.array(near & meant))})

    return pairs.select("hash", "text", "earlier_text").mapInArrow(run, "hash long")


def near_lines(docs: DataFrame, first: DataFrame) -> DataFrame:
    """The ``hash`` of each distinct line within one edit of a line that occurs earlier.

    ``first`` has the first place of each distinct line, and the halves of those that may differ by an edit.
    """
    halves = first.select("hash", F.explode(F.array_distinct(F.array(*HALVES))).alias("half")).where("half is not null")
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    likely = halves.join(shared, "half", "left_semi").select("hash").distinct()
    lines = stored(_texts(docs, first.join(likely, "hash", "left_semi").select("doc_id", "line", "hash")), "line-texts")
    near = stored(variants(lines), "line-variants")
    place = F.struct("doc_id", "line")
    short, whole = near.where("left_out >= 0"), near.where("left_out < 0")

    def earlier(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
        """Rows with an earlier row among ``others`` of equal keys, and the earliest such place."""
        least = others.groupBy(*keys).agg(F.min(place).alias("earliest"))
        return rows.join(least, keys).where(F.col("earliest") < place).select("hash", "earliest")

    found = (
        earlier(short, short, ["variant", "left_out"])
        .unionByName(earlier(short, whole, ["variant"]))
        .unionByName(earlier(whole, short, ["variant"]))
        .distinct()
    )
    partner = lines.select(F.col("doc_id").alias("d"), F.col("line").alias("n"), F.col("text").alias("earlier_text"))
    pairs = found.select("hash", F.col("earliest.doc_id").alias("d"), F.col("earliest.line").alias("n")).join(partner, ["d", "n"])
    return _verified(pairs.join(lines.select("hash", "text"), "hash")).distinct()


def repeated_lines(docs: DataFrame, fewest: int = FEWEST_WORDS) -> DataFrame:
    """``(doc_id, lines)``: the number, from 0, and the hash of each line that repeats an earlier line of the corpus.

    Earlier means a smaller ``doc_id``, then a smaller line number.  Letters A
    to Z count as lower case, and white space between words does not count.
    Lines of fewer than ``fewest`` words repeat only equal lines; lines without
    words never do.  A line goes even if the earlier line that it is near to
    goes as well, so a chain of small edits leaves only its first line.
    """
    lines = stored(line_table(docs, fewest), "lines")
    first = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("place"), *[F.max(h).alias(h) for h in HALVES])
    first = stored(first.select("hash", "place.doc_id", "place.line", *HALVES), "first-lines")
    near = near_lines(docs, first).withColumn("near", F.lit(True))
    known = first.select("hash", F.col("doc_id").alias("d"), F.col("line").alias("n")).join(near, "hash", "left")
    later = (F.col("doc_id") != F.col("d")) | (F.col("line") != F.col("n")) | F.col("near")
    return lines.select("hash", "doc_id", "line").join(known, "hash").where(later).groupBy("doc_id").agg(F.collect_set(F.struct("line", "hash")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, fewest: int = FEWEST_WORDS) -> DataFrame:
    """Documents without repeated lines; adds ``n_dropped_lines``.

    All columns and rows stay, also documents that lose every line.  Null
    texts stay null.  Rows without a ``doc_id`` are left as they are.  If rows
    share a ``doc_id``, each loses only lines of its own; a line that stands at
    the same place in several of them stays in all.
    """

    @F.pandas_udf("text string, n int")
    def remaining(text, lines):
        import pandas as pd

        out = []
        for t, repeats in zip(text, lines):
            if t is None or repeats is None:
                out.append((t, 0))
                continue
            kept = t.split("\n")
            asked = [r for r in repeats if r["line"] < len(kept)]
            hashes = line_hashes([kept[r["line"]] for r in asked])
            gone = {r["line"] for r, h in zip(asked, hashes.tolist()) if r["hash"] == h}
            out.append(("\n".join(x for i, x in enumerate(kept) if i not in gone), len(gone)))
        return pd.DataFrame(out, columns=["text", "n"])

    # A filter on the results would otherwise cut every text twice, in two Python workers at once.
    remaining = remaining.asNondeterministic()
    repeated = repeated_lines(docs, fewest).withColumnRenamed("doc_id", "repeating")
    joined = docs.join(repeated, docs["doc_id"] == repeated["repeating"], "left")
    left = remaining(docs["text"], repeated["lines"])
    columns = [left["text"].alias("text") if c == "text" else docs[c] for c in docs.columns if c != "n_dropped_lines"]
    return joined.select(*columns, left["n"].alias("n_dropped_lines"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that an earlier document, or an earlier line, says already."""
    return drop_repeated_lines(table(spark, folder, "documents"))
