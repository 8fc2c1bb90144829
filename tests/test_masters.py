"""Jobs over the replicated masters, read from the source folder like the change logs."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pytest

from partsmart import jobs
from partsmart.sources import specs
from tests.conftest import RAW_TABLES, data_dir

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="masters-")
    for t in set(RAW_TABLES) - {"program_line", "countrymaster", "currencymaster", "manufacturer"}:
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{t}.parquet"), os.path.join(out, f"{t}.parquet"))

    def write(spec, rows):
        spark.createDataFrame(rows, spec.raw_schema()).coalesce(1).write.parquet(os.path.join(out, f"{spec.raw_table}.parquet"))

    # made-up master rows for the test
    write(specs.COUNTRY, [(0, "Unknown", "XX", "XXX", T0, False), (1, "United States", "US", "USA", T0, False),
                          (2, "Canada", "CA", "CAN", T0, None)])
    write(specs.CURRENCY, [(0, "Unknown", "XXX", T0, False), (1, "Dollar", "USD", T0, False), (2, "Dollar", "CAD", T0, False)])
    write(specs.MANUFACTURER, [(0, 0, "Unknown", "UNK", "U", "M0", None, False, T0, False),
                               (1, 1, "Maker One", "ONE", "M1", "MFR-1", "MF1", True, T0, False)])
    write(specs.PROGRAM_LINE, [(1, 10, 5, 1, 1, 1, 1, Decimal("0.5000"), "  ok ", " shown ", "X", True, "u", "u", None, None, T0, False),
                               (999999, 11, None, 1, 1, 1, 1, Decimal("2.0000"), "orphan", None, None, False, None, None, None, None, T0, False)])
    write(specs.SHOP_USER, [(1, "u1", "SH1", "a", "b", None, None, T0, False)])
    write(specs.SUPPLIER_MAP, [(1, 100, "DL000000001-000", T0, False)])
    return out


def test_lookups_drop_sentinels_and_tombstones(spark, folder):
    assert {r.country_id for r in jobs.ref_country(spark, folder).collect()} == {1}
    assert {r.currency_id for r in jobs.ref_currency(spark, folder).collect()} == {1, 2}
    mfr = jobs.dim_manufacturer(spark, folder).collect()
    assert [(r.manufacturer_id, r.manufacturer_business_key) for r in mfr] == [(1, "MFR-1")]


def test_program_lines_are_trimmed_and_orphans_kept(spark, folder):
    rows = {r.line_item_id: r for r in jobs.fct_program_line(spark, folder).collect()}
    assert rows[1].program_match_message == "ok" and rows[1].program_display_text == "shown"
    assert 999999 in rows
    assert jobs.stage_shop_user(spark, folder).count() == 1
    assert jobs.stage_supplier_map(spark, folder).count() == 1


def test_line_programs_never_repeat(spark, folder):
    rows = jobs.lineitem_programs(spark, folder).collect()
    pairs = [(r.line_item_id, r.program_id) for r in rows]
    assert len(pairs) == len(set(pairs))
    current = spark.read.parquet(f"{folder}/line_item.parquet").where("_fivetran_deleted = false").select("lineitemid").distinct()
    assert {r.line_item_id for r in rows} == {r.lineitemid for r in current.collect()}
    assert len({r.line_item_id for r in rows if not r.has_program}) == sum(not r.has_program for r in rows)


def test_resolve_country_flags_unknown_codes(spark, folder):
    rows = jobs.resolve_country(spark, folder).collect()
    assert rows
    for r in rows:
        if r.country_code is not None and r.country_code.strip().upper() == "US":
            assert r.country_id == 1 and not r.is_invalid_country_code
        if r.country_code is not None and r.country_code.strip().upper() not in ("US",):
            assert r.is_invalid_country_code
