"""Operators on addresses, shards, vectors and captures, on rows made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from partsmart.llm import captures, sharding, url_rules, vectors
from partsmart.llm.components import component_labels
from partsmart.llm.positions import with_positions


def test_components_of_a_long_chain(spark):
    ids = list(range(1, 301))
    random.Random(1).shuffle(ids)
    chain = list(zip(ids, ids[1:])) + [(900, 901), (5, 5)]
    got = dict(component_labels(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {i: 1 for i in ids} | {900: 900, 901: 900}


def test_positions_are_gapless_in_hot_groups(spark):
    rows = spark.createDataFrame([(i % 10 // 9, i) for i in range(1000)], "g int, i long")
    got = with_positions(rows, ["g"], ["i"], "n", parts=7).collect()
    for group in (0, 1):
        numbers = sorted(r.n for r in got if r.g == group)
        assert numbers == list(range(len(numbers)))


def test_growing_by_a_shard_moves_documents_into_it_alone(spark):
    docs = spark.createDataFrame([(i, None if i % 7 == 0 else "é" * (i % 5)) for i in range(3000)], "doc_id long, text string")
    rows = sharding.shard_documents(docs, 24).collect()
    assert {r.shard for r in rows} == set(range(24))
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert moved and all(r.grown_shard == 24 for r in moved)
    assert all(r.size == 8 + (0 if r.doc_id % 7 == 0 else 2 * (r.doc_id % 5)) for r in rows)


    assert sharding.shard_documents(docs.where("false"), 24).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_documents(docs, 20)


def test_shards_equal_draws_in_plain_python(spark):
    tree = [sharding.Shard(0, 0, 0, 2.0), sharding.Shard(0, 0, 1), sharding.Shard(0, 1, 2, 0.5), sharding.Shard(1, 2, 3)]
    keys = spark.range(300)
    levels = [("region", 0), ("region", 1), *[("rack", i) for i in range(3)], *[("shard", i) for i in range(4)]]
    hashes = keys.select("id", *[F.xxhash64("id", F.lit(level), F.lit(node)).alias(f"{level}{node}") for level, node in levels]).collect()

    def draw(row, level, shards):
        weights = {}
        for s in shards:
            weights[getattr(s, level)] = weights.get(getattr(s, level), 0) + s.weight
        uniform = {n: (((row[f"{level}{n}"] & (2**64 - 1)) >> 11) + 1) / 2**53 for n in weights}
        chosen = min(weights, key=lambda n: -math.log(uniform[n]) / weights[n])
        return [s for s in shards if getattr(s, level) == chosen]

    want = {r.id: draw(r, "shard", draw(r, "rack", draw(r, "region", tree)))[0].shard for r in hashes}
    assert {r.id: r.shard for r in sharding.place(keys, "id", tree).collect()} == want


def test_a_parent_is_drawn_once_for_a_row_and_not_for_each_node(spark):
    tree = [sharding.Shard(5, 7, 3, 0.0), sharding.Shard(5, 7, 9, 2.0), sharding.Shard(-1, 2, 4), sharding.Shard(-1, 3, 8), sharding.Shard(2, 6, 1, 0.0)]
    keys = spark.createDataFrame([(None if i % 10 == 0 else i // 2,) for i in range(400)], "k long")
    placed = sharding.place(keys, "k", tree)
    assert "filter(" not in placed._jdf.queryExecution().optimizedPlan().toString()
    found = {}
    for r in placed.collect():
        found.setdefault(r.k, set()).add(r.shard)
    assert all(len(shards) == 1 for shards in found.values())  # null and repeated keys included
    assert set.union(*found.values()) == {9, 4, 8}  # shards without weight get nothing


def test_weight_changes_stay_in_their_subtree(spark):
    tree = sharding.uniform_tree(16)
    heavier = [s._replace(weight=3.0) if s.shard == 5 else s for s in tree]
    keys = spark.range(4000).withColumnRenamed("id", "k")
    rows = sharding.place(sharding.place(keys, "k", tree, "before"), "k", heavier, "after").collect()
    regions = {s.shard: s.region for s in tree}
    assert all(regions[r.after] == 0 for r in rows if r.before != r.after)


def test_url_rules(spark):
    cases = {
        "https://a.b.net/x": ("a.b.net", "/x", "net/", "block"),
        "http://Example.NET/en/1?q#f": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"),
        "http://m.example.com/de": ("m.example.com", "/de", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/fr/a/b": ("x.org", "/fr/a/b", "org/fr/", "allow"),
        "http://spam-farm.example.org/en/": ("spam-farm.example.org", "/en/", "spam host", "block"),
        "http://free-bets.example.com/en/": ("free-bets.example.com", "/en/", "betting: bets", "block"),
        "http://m.ads-server.example.com/x": ("m.ads-server.example.com", "/x", "advertising: ads", "block"),
        "http://stats.telemetry.example.com:80/": ("stats.telemetry.example.com:80", "/", "tracking: telemetry", "block"),
        "http://lucky.poker": ("lucky.poker", "", "betting: poker", "block"),
        "http://alphabets.example.com/bets/": ("alphabets.example.com", "/bets/", None, "allow"),
        "http://b.net": ("b.net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1, "x") for u in [*cases, *cases]], "url string, host int, _url string")
    rows = url_rules.judge_urls(pages, url_rules.SITE_RULES + url_rules.SPAM_RULES).collect()
    assert len(rows) == 2 * len(cases)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url] and r._url == "x", r
    assert url_rules.judge_urls(pages.where("false"), url_rules.SITE_RULES).count() == 0


def test_similar_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    near = centres[rng.integers(0, 40, 400)] + 0.12 * rng.normal(size=(400, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(near)] + [(1000 + i, near[0].tolist()) for i in range(30)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    rows += [(2000 + i, v) for i, v in enumerate(odd)]
    schema = "vec_id long, embedding array<float>"
    table = spark.createDataFrame(rows, schema)
    good = {r.vec_id: np.array(r.embedding, dtype=float) for r in table.collect() if r.vec_id < 2000}
    ids = np.array(sorted(good))
    x = np.stack([good[i] / np.linalg.norm(good[i]) for i in ids])
    close = x @ x.T >= 0.9
    np.fill_diagonal(close, False)
    label = ids[vectors.local_labels(len(ids), *np.nonzero(close))]
    want = {int(i): (int(n), int(c)) for i, n, c in zip(ids, close.sum(axis=1), label)} | {2000 + i: (0, 2000 + i) for i in range(5)}
    for shard in (1000, 20):  # one shard, and hot shards in several blocks
        got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.similar_vectors(table, shard=shard).collect()}
        wrong = [i for i in want if got[i] != want[i]]
        assert len(got) == len(want) and not wrong
    assert vectors.similar_vectors(spark.createDataFrame([], schema)).count() == 0


def test_vectors_link_within_their_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.1]), (5, [1.0]), (6, [])]
    got = vectors.similar_vectors(spark.createDataFrame([*rows, rows[0]], "vec_id long, embedding array<double>"))
    assert {(r.vec_id, r.component_id) for r in got.collect()} == {(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 6)}


def test_links_cross_the_borders_of_many_shards(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(2000, 32))
    x = np.concatenate((x, x + 0.45 * rng.normal(size=x.shape)))
    x /= np.linalg.norm(x, axis=1)[:, None]
    want = (x @ x.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vectors.similar_vectors(table, shard=4).collect()}  # 1000 shards
    assert want.sum() > 1000 and sum(got.values()) == want.sum()
    assert all(got[i] == n for i, n in enumerate(want))


def test_revisits_equal_a_sequential_pass(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        tag = {} if rng.random() < 0.2 else {"ETag": rng.choice(["a", 'W/a', "b"])}
        url = rng.choice(["http://www.X.org/p/", "https://x.org/p#top", "http://y.org/?q=1", "http://y.org/?q=1/", None])
        rows.append((i, url, start + dt.timedelta(hours=rng.randrange(400)), rng.choice([200, 304, 304, 404]), tag | {"Date": str(i)}))
    table = spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    got = {r.capture_id: r for r in captures.resolve_revisits(table).collect()}
    assert set(got) == {r[0] for r in rows if r[3] == 304}
    keys = {"http://www.X.org/p/": "x.org/p", "https://x.org/p#top": "x.org/p", "http://y.org/?q=1": "y.org/?q=1", "http://y.org/?q=1/": "y.org/?q=1/"}
    for i, url, at, status, headers in rows:
        if status != 304:
            continue
        before = [r for r in rows if r[3] == 200 and url and r[1] and keys[r[1]] == keys[url] and r[2] < at]
        latest = max((r[2] for r in before), default=None)
        full = max((r for r in before if r[2] == latest), key=lambda r: r[0], default=None)
        a, b = headers.get("ETag"), full and full[4].get("ETag")
        outcome = "missing" if full is None else "unverified" if a is None or b is None else "resolved" if a.removeprefix("W/") == b.removeprefix("W/") else "changed"
        assert got[i].outcome == outcome
        if outcome == "resolved":
            assert got[i].headers["date"] == str(i) and got[i].full_capture_id == full[0]
    assert captures.resolve_revisits(table.where("false")).count() == 0
