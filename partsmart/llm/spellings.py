"""Spelling variants: frequent words and the rare words one edit away from them.

Two words one edit apart agree in their first half or, read backwards, in the
rest.  So words are dealt out twice, by a shared beginning and by a shared
ending, and compared only inside such a group.  There the sorted words form a
tree of common prefixes.  Each word runs down that tree with one row of the
edit matrix, three cells wide, that all words under a prefix share.  A row
whose cells all exceed one edit ends the whole range below it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmart.llm.store import stored, table
from partsmart.llm.words import chunks

#: Letters of words: A to Z in either case, and the accented letters of Latin-1.
RUN = re.compile("[a-zÀ-ÿ]+")
SHORTEST = 5
FEWEST = 3

#: One in so many words of a document loses a letter, which plants known misspellings.
TYPO = 97

#: Characters of a text that are split at once, distinct words a task counts before it hands them on.
STRETCH = re.compile("(?s).{1,1000000}[a-zÀ-ÿ]*")
HELD = 200_000

#: Words of a group that a task compares at once, and rows per task on average.
BLOCK = 20_000
PER_TASK = 100_000

#: Searching words that run down the tree together.
TOGETHER = 5_000


def counted_words(docs: DataFrame, typo: int | None = None) -> DataFrame:
    """``(word, n)`` of the words with at least 5 letters and 3 occurrences in all texts.

    Words are runs of letters with A to Z in lower case.  With ``typo``, a word
    loses one letter throughout a document if the hash of both is divisible by
    that number.  Null texts have no words, and a null id counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def handed_on() -> pa.RecordBatch:
            out = pa.record_batch({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})
            held.clear()
            return out

        for batch in batches:
            ids = batch["doc_id"]
            for at, texts in chunks(batch["text"]):
                for doc_id, text in zip(ids.slice(at, len(texts)).to_pylist(), texts):
                    words: Counter[str] = Counter()
                    for stretch in STRETCH.finditer(text.encode().lower().decode()):  # bytes: A to Z alone change
                        words.update(w for w in RUN.findall(stretch.group()) if len(w) >= SHORTEST)
                    for word, n in words.items():
                        if typo and not (h := zlib.crc32(f"{doc_id or ''}:{word}".encode())) % typo:
                            word = word[: h % len(word)] + word[h % len(word) + 1 :]
                        if len(word) >= SHORTEST:
                            held[word] += n
                if len(held) > HELD:
                    yield handed_on()
        yield handed_on()

    parts = docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def code_points(words: np.ndarray, width: int) -> np.ndarray:
    """The characters of each word as numbers, in rows filled up with zeros."""
    return np.ascontiguousarray(words.astype(f"U{width}")).view(np.uint32).reshape(len(words), width)


def one_edit_apart(asked: np.ndarray, words: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of ``asked`` and ``words`` that agree in ``shared`` characters and differ by one edit.

    ``words`` are distinct and sorted.  A node of their tree is a range of
    words with a common prefix.  A row of the edit matrix after ``d``
    characters of the prefix has three cells: the edits to the first ``d - 1``,
    ``d`` and ``d + 1`` characters of the searching word.
    """
    lengths, sizes = np.char.str_len(words), np.char.str_len(asked)
    width = int(max(lengths.max(), sizes.max())) + 3
    tree, rows = code_points(words, width), code_points(asked, width)
    # Neighbours in the list part at this character: they have the rows of the matrix before it in common.
    parting = np.append(-1, np.argmax(tree[1:] != tree[:-1], axis=1))
    begins = [np.append(np.flatnonzero(parting <= d), len(words)) for d in range(width)]
    heads = words.astype(f"U{shared}")
    found_a, found_b = [], []
    for start in range(0, len(asked), TOGETHER):
        who = np.arange(start, min(start + TOGETHER, len(asked)))
        low, high = (np.searchsorted(heads, asked[who].astype(f"U{shared}"), side=side) for side in ("left", "right"))
        cells = np.tile(np.array([1, 0, 1], dtype=np.int8), (len(who), 1))
        who, low, high, cells = who[low < high], low[low < high], high[low < high], cells[low < high]
        depth = shared
        while len(who):
            ends = lengths[low] == depth  # the first word of a range may end here
            beside = sizes[who] - depth
            hit = ends & (np.abs(beside) <= 1)
            hit[hit] = cells[hit, beside[hit] + 1] == 1
            found_a.append(who[hit])
            found_b.append(low[hit])
            low = low + ends
            first = np.searchsorted(begins[depth], low)
            count = np.searchsorted(begins[depth], high) - first
            owner = np.repeat(np.arange(len(who)), count)
            nth = np.arange(len(owner)) + np.repeat(first - np.cumsum(count) + count, count)
            who, low, high, old = who[owner], begins[depth][nth], begins[depth][nth + 1], cells[owner]
            letter = tree[low, depth]
            cells = np.empty_like(old)
            cells[:, 0] = np.minimum(old[:, 0] + (rows[who, depth - 1] != letter), old[:, 1] + 1)
            cells[:, 1] = np.minimum(np.minimum(old[:, 1] + (rows[who, depth] != letter), old[:, 2] + 1), cells[:, 0] + 1)
            cells[:, 2] = np.minimum(old[:, 2] + (rows[who, depth + 1] != letter), cells[:, 1] + 1)
            alive = cells.min(axis=1) <= 1
            who, low, high, cells = who[alive], low[alive], high[alive], cells[alive]
            depth += 1
    return np.concatenate([np.zeros(0, dtype=int), *found_a]), np.concatenate([np.zeros(0, dtype=int), *found_b])


NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def _search(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Near words inside the groups of one task, counted for each word, with the most frequent one."""
    short, ending = key[0].as_py(), key[1].as_py()
    words = np.array(rows["word"].to_pylist())
    half = short // 2
    turned = np.array([w[::-1] for w in words]) if ending else words
    order = np.argsort(turned)
    words, turned, n = words[order], turned[order], rows["n"].to_numpy()[order]
    asks, answers = (np.flatnonzero(rows[c].to_numpy(zero_copy_only=False)[order]) for c in ("asks", "answers"))
    if not len(asks) or not len(answers):
        return NEAR.empty_table()
    # A word of a split group may ask and answer in two rows.
    a, b = one_edit_apart(turned[asks], turned[answers], short - half if ending else half)
    a, b = asks[a], answers[b]
    if ending:  # the groups by beginning find the pairs that agree there too
        heads = words.astype(f"U{half}")
        a, b = a[heads[a] != heads[b]], b[heads[a] != heads[b]]
    longer = np.char.str_len(words[b]) > short  # these do not ask here
    word, near = np.append(a, b[longer]), np.append(b, a[longer])
    place = np.argsort(np.argsort(words))
    best = np.lexsort((place[near], -n[near], word))
    word, near = word[best], near[best]
    each, first, count = np.unique(word, return_index=True, return_counts=True)
    return pa.table({"word": words[each].tolist(), "n_near": count.astype(np.int64), "near_n": n[near[first]], "near": words[near[first]].tolist()}, NEAR)


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(word, n_near, best)`` of the distinct words ``(word, n)`` that have others one edit away.

    ``best`` holds the count, negated, and the text of the most frequent near
    word, the first in code-point order among equals.  Groups of more than
    ``block`` words are searched in blocks.
    """
    tasks = max(1, 4 * words.count() // PER_TASK)
    size = F.length("word")
    half = F.floor(F.col("short") / 2).cast("int")
    rows = (
        words.select("word", "n", F.explode(F.array(size, size - 1)).alias("short"))
        .where("short > 1")
        .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("ending"))
        .withColumn("part", F.when(F.col("ending"), F.right("word", F.col("short") - half)).otherwise(F.left("word", half)))
    )
    group = ["short", "ending", "part"]
    large = rows.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")

    def place(ask: Column, answer: Column, asks: Column, answers: bool) -> Column:
        return F.struct(ask.alias("ask"), answer.alias("answer"), asks.alias("asks"), F.lit(answers).alias("answers"))

    asks = size == F.col("short")
    own, every = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    split = F.concat(F.transform(every, lambda i: place(own, i, asks, False)), F.transform(every, lambda i: place(i, own, F.lit(False), True)))
    dealt = rows.join(large, group, "left").select(
        "word", "n", "short", "ending", F.pmod(F.xxhash64("part"), F.lit(tasks)).alias("task"),
        F.inline(F.when(F.col("blocks").isNull(), F.array(place(F.lit(0), F.lit(0), asks, True))).otherwise(split)),
    )
    found = dealt.groupBy("short", "ending", "task", "ask", "answer").applyInArrow(_search, "word string, n_near long, near_n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))


def group_spellings(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """The usual form of every distinct word ``(word, n)``, as ``(word, n, n_near, form, form_n, root)``.

    A word's form is its most frequent near word if that is at least twice as
    frequent, else null.  ``root`` follows the forms to the last one.  Counts
    double from form to form, so a few rounds that each double the steps reach
    every root.
    """
    near = near_words(words, block)
    usual = -F.col("best.less") >= 2 * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
        ),
        "word-forms",
    )
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stored(roots.join(onward, "root", "left"), "word-roots")
        moved = not stepped.where("next is not null").isEmpty()
        roots = stepped.select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Usual forms of all words of the documents, with misspellings planted in some."""
    words = stored(counted_words(table(spark, folder, "documents"), TYPO), "word-counts")
    return group_spellings(words).select("word", "form", "root", "n", "n_near", "form_n")
