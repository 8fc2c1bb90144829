"""Plan shape: every model stays in built-in operators and partitions its work."""

import contextlib
import io
import re

import pytest
from partsmart.operators.joins import decode_lookup


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_decode_lookup_keeps_unknown_codes_and_repeats_labels(spark):
    rows = spark.createDataFrame([(1,), (2,), (3,)], "code bigint")
    labels = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "code bigint, label string")
    assert sorted(tuple(r) for r in decode_lookup(rows, labels, "code").collect()) == [(1, "a"), (1, "b"), (2, "c"), (3, None)]


def test_spread_adds_no_shuffle_to_a_well_split_scan(spark):
    from partsmart.sources.sinks import spread

    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, 1, numPartitions=cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, 1, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == cores
