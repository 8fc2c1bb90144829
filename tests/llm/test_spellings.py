"""Spelling variants against a comparison of all pairs, on texts made up for the tests."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from partsmart.llm import spellings


def one_edit(a, b):
    """Whether two different words become equal by one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_groups(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in counts}


def made_up_words(n, seed):
    rng = random.Random(seed)
    words = set()
    while len(words) < n:
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(5, 9)))
        words |= {word, word[::-1], word[:2] + "ÿ" + word[2:]}
    return {w: rng.choice([3, 5, 8, 17, 40, 100, 300]) for w in words}


@pytest.mark.parametrize("shared", [1, 2, 3])
def test_pairs_with_a_common_beginning(shared):
    words = sorted(made_up_words(300, shared))
    a, b = spellings.one_edit_apart(np.array(words), np.array(words), shared)
    want = {(x, y) for x in words for y in words if x[:shared] == y[:shared] and one_edit(x, y)}
    got = [(words[i], words[j]) for i, j in zip(a, b)]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("block", [spellings.BLOCK, 7])  # whole groups, and groups in blocks
def test_groups_equal_all_pairs(spark, block):
    counts = made_up_words(500, 4) | {"x" * 400: 3, "x" * 401: 9}
    rows = spellings.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"), block).collect()
    assert len(rows) == len(counts)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == brute_groups(counts)


def test_counted_words_with_planted_typos(spark):
    rng = random.Random(8)
    pool = ["Straße", "ÉCOLE", "école", "bonjour", "Bonjour", "don't-stop", "wordy123words", "tiny", "größere", "x" * 30]
    texts = [" ".join(rng.choice(pool) for _ in range(40)) for _ in range(60)] + [None, "", "   ", "lonely"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, word int").repartition(4)
    for typo in (None, 3):
        want = Counter()
        for i, text, _ in rows:
            for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                word = re.sub("[A-Z]", lambda m: m.group().lower(), run)
                h = zlib.crc32(f"{i}:{word}".encode())
                if typo and h % typo == 0:
                    word = word[: h % len(word)] + word[h % len(word) + 1 :]
                want[word] += 1
        got = {r.word: r.n for r in spellings.counted_words(table, typo).collect()}
        assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}


def test_no_words(spark):
    empty = spellings.counted_words(spark.createDataFrame([], "doc_id long, text string"))
    assert spellings.group_spellings(empty).collect() == []
