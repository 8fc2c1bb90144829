"""Type-2 histories: the versions valid at a time equal the state rebuilt from the log up to it."""

import datetime as dt

from partsmart import jobs
from partsmart.operators.history import scd2_versions
from partsmart.sources import specs

UTC = dt.timezone.utc


def test_history_of_empty_tables_is_empty(spark, tmp_path):
    for spec in (specs.CONTACT, specs.DEALER_TRIAL, specs.DEALER_LINK, specs.ENROLLMENT):
        spark.createDataFrame([], spec.raw_schema()).write.parquet(f"{tmp_path}/{spec.raw_table}.parquet")
    assert jobs.dealer_history_scd2(spark, str(tmp_path)).count() == 0


def _brute_force_versions(rows):
    """Type-2 versions by walking each key's sorted log in plain Python."""
    def order(r):
        k, sync, deleted, v = r
        return (sync, deleted, v is None, v or "")

    out = []
    for key in sorted({r[0] for r in rows}):
        log = sorted((r for r in rows if r[0] == key and r[2] is not None), key=order)
        starts = []
        for i, (_, sync, deleted, v) in enumerate(log):
            prev = log[i - 1] if i else None
            extends = prev is not None and prev[2] is False and prev[3] == v
            starts.append((not deleted) and not extends)
        boundaries = [i for i, r in enumerate(log) if starts[i] or r[2]]
        for j, i in enumerate(boundaries):
            if starts[i]:
                nxt = log[boundaries[j + 1]][1] if j + 1 < len(boundaries) else None
                out.append((key, log[i][1], nxt, log[i][3]))
    return sorted(out, key=lambda t: (t[0], t[1], t[3] or ""))


def test_bucketed_history_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for key in range(6):
        for _ in range(rnd.randint(1, 40)):
            day = rnd.randint(0, 200)  # about seven months, so versions cross month buckets
            sync = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=day, hours=rnd.choice([0, 6]))
            rows.append((key, sync, rnd.choice([False, False, False, True, None]), rnd.choice([None, "a", "b"])))
    rows += rows[:5]  # verbatim repeats
    log = spark.createDataFrame(rows, "k bigint, synced timestamp, deleted boolean, v string")
    got = sorted(
        ((r.k, r.valid_from, r.valid_to, r.v) for r in scd2_versions(log, "k", "synced", "deleted", ["v"]).collect()),
        key=lambda t: (t[0], t[1], t[3] or ""),
    )
    want = _brute_force_versions(rows)
    def norm(ts):
        return ts.astimezone(UTC).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts

    assert [(k, norm(a), norm(b), v) for k, a, b, v in got] == [(k, norm(a), norm(b), v) for k, a, b, v in want]
