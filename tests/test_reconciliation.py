"""Document totals, part offers and program reach against DuckDB over the current rows."""

import duckdb
import pytest

from partsmart import jobs
from tests.compare import assert_same
from tests.conftest import data_dir

CURRENT = """(SELECT * FROM '{folder}/{table}.parquet' WHERE _fivetran_deleted = false
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY _fivetran_synced DESC, updatedon DESC NULLS LAST) = 1)"""

TOTALS = """SELECT d.documentid AS document_id, d.transactionid AS transaction_id, d.documenttypeid AS document_type_id,
    d.amtdocsubtotal AS amt_doc_subtotal, count(l.lineitemid) AS lines, coalesce(sum(l.amtextfinal), 0) AS lines_total,
    d.amtdocsubtotal - coalesce(sum(l.amtextfinal), 0) AS difference
    FROM {documents} d LEFT JOIN {lines} l USING (documentid) WHERE d.amtdocsubtotal IS NOT NULL
    GROUP BY 1, 2, 3, 4 HAVING d.amtdocsubtotal <> coalesce(sum(l.amtextfinal), 0)"""

PROGRAMS = """SELECT p.programid AS program_id, count(*) AS matches, count(*) - count(l.lineitemid) AS orphan_matches,
    sum(l.amtextfinal) AS matched_amount, count(DISTINCT left(nullif(upper(trim(t.orgkeyseller)), ''), 11)) AS dealers,
    min(p.programvalue) AS min_value, max(p.programvalue) AS max_value
    FROM {programs} p LEFT JOIN {lines} l USING (lineitemid) LEFT JOIN {transactions} t ON t.transactionid = p.transactionid GROUP BY 1"""

OFFERS = """SELECT upper(trim(p.partno)) AS part_no, count(*) AS offers, count(DISTINCT p.transactionid) AS transactions,
    count(*) FILTER (p.partpoolid IN (SELECT partpoolid FROM {lines})) AS chosen_offers,
    count(*) FILTER (p.partpoolid IN (SELECT partpoolid FROM {lines})) / count(*) AS chosen_share, max(p.createdon) AS last_offered
    FROM {parts} p WHERE p.partno IS NOT NULL GROUP BY 1"""


@pytest.mark.parametrize(
    "job, sql",
    [(jobs.reconcile_document_totals, TOTALS), (jobs.program_summary, PROGRAMS), (jobs.part_offer_conversion, OFFERS)],
)
def test_equals_sql(spark, job, sql):
    folder = data_dir("sf0.001")
    keys = {
        "documents": ("trx_document", "documentid"), "lines": ("line_item", "lineitemid"), "parts": ("part_pool", "partpoolid"),
        "transactions": ("trx", "transactionid"), "programs": ("program_line", "lineitemid, programid"),
    }
    tables = {n: CURRENT.format(folder=folder, table=t, key=k) for n, (t, k) in keys.items()}
    assert_same(job(spark, folder), duckdb.connect(), sql.format(**tables), job.__name__)
