"""Streaming staging over appended files: late rows, tombstones, restart from the checkpoint."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from partsmart.sources import specs
from partsmart.streaming.stage_stream import dealer_oem_counts, staged_table, stream_dealer_oem_counts, stream_stage

UTC = dt.timezone.utc


def _rows(spark, rows):
    schema = specs.ENROLLMENT.raw_schema()
    return spark.createDataFrame(rows, schema)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_stream_keeps_newest_live_row_across_batches_and_restart(spark):
    def ts(h):
        return dt.datetime(2024, 1, 1, h, tzinfo=UTC)

    def u(h):
        return dt.datetime(2024, 1, 1, h)

    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, table = os.path.join(root, "landing"), os.path.join(root, "table")
    spec = specs.ENROLLMENT
    # made-up enrollment changes, delivered as separate files
    _rows(spark, [(1, 1, "DL1", "v2", True, None, u(5), ts(5), False), (2, 1, "DL2", "a", True, None, None, ts(1), False)]).coalesce(1).write.mode("append").parquet(landing)
    _run(stream_stage(spark, landing, spec, table, os.path.join(root, "ckpt"), max_files_per_trigger=1))
    # later file: an older version of id 1 arrives late, a tombstone for 2, a NULL flag for 3, a tie on sync for 4
    _rows(
        spark,
        [
            (1, 1, "DL1", "v1", True, None, u(4), ts(4), False),
            (2, 1, "DL2", "a", True, None, None, ts(2), True),
            (3, 1, "DL3", "a", True, None, None, ts(2), None),
            (4, 1, "DL4", "old", True, None, u(1), ts(3), False),
            (4, 1, "DL4", "new", True, None, u(2), ts(3), False),
        ],
    ).coalesce(1).write.mode("append").parquet(landing)
    _run(stream_stage(spark, landing, spec, table, os.path.join(root, "ckpt"), max_files_per_trigger=1))
    got = {r.dealer_oem_enrollment_id: r.oem_name for r in staged_table(spark, table, spec).collect()}
    assert got == {1: "v2", 2: "a", 4: "new"}  # deletes are not propagated; NULL flags are ignored


def test_a_replayed_batch_overwrites_what_it_left_half_written(spark):
    """The stream dies after writing part of a batch and before its checkpoint notes it."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, table, checkpoint = (os.path.join(root, n) for n in ("landing", "table", "ckpt"))
    spec, moment = specs.ENROLLMENT, dt.datetime(2024, 1, 1, 1, tzinfo=UTC)
    holds = lambda want: sorted((r.dealer_oem_enrollment_id, r.oem_name) for r in staged_table(spark, table, spec).collect()) == want
    # made-up enrollments
    _rows(spark, [(1, 1, "DL1", "a", True, None, None, moment, False)]).coalesce(1).write.mode("append").parquet(landing)
    _run(stream_stage(spark, landing, spec, table, checkpoint))
    assert holds([(1, "a")])
    # the next batch left rows of its own before the machine went away
    spark.read.parquet(f"{table}/batch=0").withColumn("dealer_oem_enrollment_id", F.lit(99).cast("bigint")).write.parquet(f"{table}/batch=1")
    _rows(spark, [(2, 1, "DL1", "b", True, None, None, moment, False)]).coalesce(1).write.mode("append").parquet(landing)
    _run(stream_stage(spark, landing, spec, table, checkpoint))
    assert holds([(1, "a"), (2, "b")])
    _run(stream_stage(spark, landing, spec, table, checkpoint))  # nothing new
    assert holds([(1, "a"), (2, "b")])


def test_counts_follow_dealers_that_lose_enrollments(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    paths = [os.path.join(root, n) for n in ("landing", "changes", "counts", "ckpt")]
    ts = lambda h: dt.datetime(2024, 1, 1, h, tzinfo=UTC)
    # made-up enrollments: one moves to another dealer, one is deleted, one has no maker
    batches = [
        [(1, 1, "DL1", "a", True, None, None, ts(1), False), (2, 2, "DL1", "b", False, None, None, ts(1), False), (3, 1, "DL2", "a", True, None, None, ts(1), False)],
        [(2, 2, "DL3", "b", True, None, None, ts(2), False), (3, 1, "DL2", "a", True, None, None, ts(3), True), (4, None, "DL4", None, True, None, None, ts(1), False)],
        [(1, 9, "DL1", "late", True, None, None, ts(0), False)],
    ]
    wants = [{("DL1", 2, 1), ("DL2", 1, 1)}, {("DL1", 1, 1), ("DL3", 1, 1), ("DL4", 0, 0)}, {("DL1", 1, 1), ("DL3", 1, 1), ("DL4", 0, 0)}]
    for rows, want in zip(batches, wants):
        _rows(spark, rows).coalesce(1).write.mode("append").parquet(paths[0])
        _run(stream_dealer_oem_counts(spark, paths[0], specs.ENROLLMENT, *paths[1:]))
        assert {tuple(r) for r in dealer_oem_counts(spark, paths[2]).collect()} == want
