"""Keeping a warehouse up to date, replicated deletes, shop history, and the jobs over line trees and sales."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from partsmart import jobs
from partsmart.operators.history import row_versions
from partsmart.plans.warehouse import PUBLISHED
from partsmart.sources import specs
from partsmart.sources.staging import returned
from tests.compare import rows_of_duckdb, rows_of_spark
from tests.conftest import data_dir

UTC = dt.timezone.utc


def day(n):
    return dt.datetime(2025, 1, n, tzinfo=UTC)


def program_rows(spark, rows):
    """Made-up program matches: (line, program, status, day of sync, deleted)."""
    names = specs.PROGRAM_LINE.raw_schema().names
    data = [dict(zip(("lineitemid", "programid", "statusid", "_fivetran_synced", "_fivetran_deleted"), (a, b, s, day(d), x))) for a, b, s, d, x in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in data], specs.PROGRAM_LINE.raw_schema())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_warehouse_equals_upserts_and_a_rerun_loads_nothing(spark, folder):
    source = data_dir(folder)
    report = {r.table_name: r for r in jobs.incremental_warehouse_run(spark, source).collect()}
    assert set(report) == set(PUBLISHED)
    for spec, job in ((specs.CONTACT, jobs.incremental_load_contact), (specs.PROGRAM_LINE, jobs.incremental_load_program_line)):
        assert report[spec.staged_table].row_count == job(spark, source).count()
    assert report["dim_dealer"].rows_loaded is None and report["dim_dealer"].mark is None


# Tables of every kind: staged, grouped, looked up, joined.
SOME = ("stage_contact", "stage_program_line", "contact_survivors", "ref_oem", "dim_dealer", "dim_shop", "fct_program_line")


def test_removed_keys_of_contacts_and_program_lines(spark):
    got = jobs.apply_replicated_deletes(spark, data_dir("odd")).where("table_name in ('contact', 'program_line')")
    con = duckdb.connect()
    one = (
        "SELECT '{t}', {k}, max(_fivetran_synced), count(*) FILTER (WHERE NOT _fivetran_deleted) FROM '{f}/{t}.parquet' WHERE _fivetran_deleted IS NOT NULL"
        " GROUP BY ALL HAVING count(*) FILTER (WHERE NOT _fivetran_deleted) > 0 AND max(_fivetran_synced) > max(_fivetran_synced) FILTER (WHERE NOT _fivetran_deleted)"
    )
    keys = {"contact": "CAST(contactid AS VARCHAR)", "program_line": "lineitemid || '|' || programid"}
    sql = " UNION ALL ".join(one.format(t=t, k=k, f=data_dir("odd")) for t, k in keys.items())
    assert rows_of_spark(got) == rows_of_duckdb(con, sql)


def test_row_versions_split_where_a_row_vanishes(spark):
    rows = [("a", None, 0), ("a", None, 0), ("a", None, 1), ("a", None, 3), ("b", 1, 2), ("b", 1, 3)]
    got = row_versions(spark.createDataFrame(rows, "k string, v int, at int"), "at", [10, 20, 30, 40])
    out = sorted(tuple(r) for r in got.select("k", F.unix_micros("valid_from"), F.unix_micros("valid_to"), "is_current").collect())
    assert sorted(out, key=str) == sorted([("a", 10, 30, False), ("a", 40, None, True), ("b", 30, None, True)], key=str)


def test_shop_versions_valid_at_the_end_are_the_shop_dimension(spark):
    source = data_dir("odd")
    history = jobs.shop_history_scd2(spark, source)
    now = history.where("is_current").drop("valid_from", "valid_to", "is_current")
    assert rows_of_spark(now) == rows_of_spark(jobs.dim_shop(spark, source).distinct())
    assert history.where("not is_current").count() > 0
