"""Approximate jobs stay within their error bounds of the exact answer."""

import duckdb

from partsmart import jobs
from tests.conftest import data_dir


def _within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_profile_approx_close_to_exact(spark):
    folder = data_dir("sf0.001")
    exact = {(r.table_name, r.column_name): r for r in jobs.profile_staged_columns(spark, folder).collect()}
    approx = {(r.table_name, r.column_name): r for r in jobs.profile_staged_columns_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a.row_count, a.null_count, a.is_all_null) == (e.row_count, e.null_count, e.is_all_null)
        assert _within(a.distinct_values, e.distinct_values), k
        if e.distinct_values <= 1:
            assert a.is_constant == e.is_constant, k


def test_distinct_vins_close_to_exact(spark):
    folder = data_dir("sf0.01")
    got = {r.make: (r.records, r.approx_vins) for r in jobs.distinct_vins_per_make_approx(spark, folder).collect()}
    con = duckdb.connect()
    want = con.sql(
        f"SELECT upper(trim(vehiclemake)), count(*), count(DISTINCT upper(trim(vinnumber)))"
        f" FROM '{folder}/vehicle.parquet' WHERE _fivetran_deleted = false GROUP BY 1"
    ).fetchall()
    assert len(got) == len(want)
    for make, records, exact in want:
        assert got[make][0] == records and _within(got[make][1], exact), make


def test_line_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    rows = jobs.line_amount_quantiles_approx(spark, folder).collect()
    lines = jobs.lineitem_detail(spark, folder).where("amt_ext_final IS NOT NULL").select("document_type_id", "amt_ext_final").collect()
    by_type = {}
    for r in lines:
        by_type.setdefault(r.document_type_id, []).append(r.amt_ext_final)
    assert {r.document_type_id for r in rows} == set(by_type)
    for r in rows:
        values = sorted(by_type[r.document_type_id])
        n = len(values)
        assert r.lines == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
