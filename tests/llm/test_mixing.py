"""Mixes of sources against budgets computed by hand, on documents made up for the tests."""

import random

import pytest

from partsmart.llm import mixing

SCHEMA = "doc_id long, text string, source string, taken string"


def brute_targets(sizes, weights, most=3):
    """Share by weight, cap, and share the rest again until no target is above its cap."""
    total, capped = sum(sizes.values()), {}
    while True:
        rest = total - sum(capped.values())
        free = {s: weights[s] for s in sizes if s not in capped}
        targets = capped | {s: rest * w / sum(free.values()) for s, w in free.items()}
        above = {s: most * sizes[s] for s in free if targets[s] > most * sizes[s]}
        if not above:
            return targets
        capped |= above


def mixed(spark, rows, **options):
    docs = mixing.measured(spark.createDataFrame(rows, SCHEMA).repartition(5))
    return mixing.mix(docs, (5, 2, 1), **options)


def corpus():
    rng = random.Random(1)
    sources = ["a"] * 600 + ["b", "c", "d", None] * 60 + ["e"] * 3  # one hot source, one tiny source
    return [(i, " ".join(["word"] * rng.randrange(0, 60)) or None, s, "x") for i, s in enumerate(sources)]


def test_sources_meet_their_targets(spark):
    rows = corpus()
    got = {r.doc_id: r for r in mixed(spark, rows).collect()}
    assert len(got) == len(rows)
    order = sorted({r[2] for r in rows}, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    sizes = {s: sum(len((t or "").split()) for _, t, x, _ in rows if x == s) for s in order}
    targets = brute_targets(sizes, weights)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for s in order:
        own = [got[i] for i, _, x, _ in rows if x == s]
        assert {r.source_size for r in own} == {sizes[s]}
        assert all(r.target == pytest.approx(targets[s]) for r in own)
        assert abs(sum(r.taken for r in own) - targets[s]) <= 30
        assert max(r.taken - r.size * r.passes for r in own) <= max(r.size for r in own)
        assert all(r.taken <= 3 * r.size and r.taken in (r.size * r.passes, r.size * (r.passes + 1)) for r in own)


def test_reruns_agree_and_seeds_differ(spark):
    rows = corpus()
    one, again, other = ({r.doc_id: r.taken for r in mixed(spark, rows, seed=s).collect()} for s in (1, 1, 2))
    assert one == again and one != other


def test_poor_documents_come_last(spark):
    # both sources weigh 5 and 2; of the large one's documents half are full of symbols
    rows = [(i, "word " * 20 if i % 2 else "w#rd " * 20, "b", "") for i in range(1000)] + [(5000 + i, "word " * 20, "a", "") for i in range(400)]
    taken = {r.doc_id: r.taken for r in mixed(spark, rows).collect() if r.source == "b"}
    good, poor = (sum(n > 0 for i, n in taken.items() if i % 2 == k) for k in (1, 0))
    assert good > 5 * poor


def test_repeated_rows_and_odd_sources(spark):
    twice = mixed(spark, [(1, "a b c", "s", "")] * 4 + [(None, "a b c d", None, "")]).collect()
    assert len(twice) == 5 and sum(r.taken for r in twice if r.source == "s") in (9, 12)
    assert {r.taken for r in mixed(spark, [(1, None, "s", ""), (2, " ", None, "")]).collect()} == {0}
    assert mixed(spark, []).count() == 0
