"""Purchases on small tables made up for the tests."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from partsmart.operators.medians import exact_medians
from partsmart.plans import purchases


def test_medians_equal_sorted_values(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaab"), rng.randrange(-50, 3000) if rng.random() < 0.9 else None) for _ in range(1001)]
    rows += [("one", 7), ("two", -3), ("two", 4000), ("none", None), (None, 1)]
    got = dict(exact_medians(spark.createDataFrame(rows, "k string, v bigint"), ["k"], "v", 100).collect())
    values = {k: [v for g, v in rows if g == k and v is not None] for k in ("a", "b", "one", "two")}
    assert got == {k: statistics.median(v) for k, v in values.items()}


def test_parts_that_meet(spark):
    lines = spark.createDataFrame([(1, 1), (1, 2), (1, 1), (2, 2), (3, 3), (None, 1), (4, 1), (9, 1)], "document_id long, part_pool_id long")
    documents = spark.createDataFrame([(1, 10), (2, 20), (3, 10), (4, None)], "document_id long, transaction_id long")
    parts = spark.createDataFrame([(1, "A"), (2, "B"), (3, ""), (4, None)], "part_pool_id long, part_no string")
    bought = purchases.parts_bought(lines, documents, parts)
    assert {tuple(r) for r in bought.collect()} == {(10, "A"), (10, "B"), (20, "B")}
    assert [tuple(r) for r in purchases.parts_bought_together(bought).collect()] == [("A", "B", 1, 1, 2, 1.0)]
    assert purchases.parts_bought_together(bought.where("false")).count() == 0

    visits = spark.createDataFrame([(10, "v1"), (10, "v1"), (10, "v2"), (20, "v2"), (20, None), (30, "v1")], "transaction_id long, vin string")
    cars = spark.createDataFrame([("v1", "M ", None, 0), ("v2", "M", None, 2020)], "vin string, vehicle_make string, vehicle_model string, vehicle_year long")
    got = {tuple(r) for r in purchases.parts_by_vehicle_model(bought, visits, cars).collect()}
    assert got == {("M", None, "A", 1, 2, 2020, 2020), ("M", None, "B", 2, 2, 2020, 2020)}


def test_documents_follow_each_other_across_months(spark):
    def at(month, day, hour=0):
        return dt.datetime(2024, month, day, hour)

    rows = [
        (1, 10, 1, at(1, 1)), (2, 10, 2, at(1, 1, 3)), (3, 10, 2, at(3, 1)), (4, 20, 1, at(1, 1)), (5, 20, 2, at(1, 1, 6)),
        (6, 30, 1, at(1, 1)), (7, 30, None, at(1, 2)), (8, None, 1, at(1, 2)), (9, 40, 1, None),
    ]
    documents = spark.createDataFrame(rows, "document_id long, transaction_id long, document_type_id long, doc_opened_at timestamp_ntz")
    got = {tuple(r) for r in purchases.document_flow(purchases.document_steps(documents)).collect()}
    assert got == {(None, 1, 3, 3, None), (1, 2, 2, 2, 4.5), (2, 2, 1, 1, 59 * 24 + 21.0), (2, None, 2, 2, None), (1, None, 1, 1, None)}


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        ("SH000000001-1", "DL000000001", 1, Decimal("1.5"), dt.datetime(2024, 1, 1)),
        ("sh000000001", "DL000000001-2", 1, None, dt.datetime(2024, 1, 3)),
        ("SH000000002", "DL000000002", 1, Decimal("2"), None),
        ("SH000000002", " ", None, Decimal("4"), None),
        (None, "DL000000003", 1, None, None),
    ]
    return spark.createDataFrame(rows, "org_key_buyer string, org_key_seller string, currency_id long, amt_trx_total decimal(38,4), trx_opened_at timestamp_ntz")


def test_shops_that_share_addresses(spark, sales):
    rows = [
        ("SH000000001", "a@x ", 100), ("SH000000001-7", "b@x", 103), ("SH000000003", "B@X", 100), ("SH000000003", "c@x", 100),
        ("SH000000002", "c@x", 103), ("SH000000004", "a@x", 101), ("SH000000005", "d@x", 100), ("SH000000006", " ", 100), (None, "a@x", 100),
    ]
    contacts = spark.createDataFrame(rows, "org_key string, email string, contact_type_id long")
    got = {tuple(r) for r in purchases.buying_groups(contacts, sales).collect()}
    one = "SH000000001"
    assert got == {
        (one, one, 3, 2, 2, 4, 2), ("SH000000002", one, 3, 1, 2, 4, 2), ("SH000000003", one, 3, 2, 0, 4, 2),
        ("SH000000005", "SH000000005", 1, 1, 0, 0, 0),
    }


def test_sales_count_for_every_supplier_number(spark, sales):
    rows = [("DL000000001-9", 7), ("DL000000001", 7), ("DL000000001", 8), ("DL000000002", 8), ("DL000000003", None), (None, 9)]
    suppliers = spark.createDataFrame(rows, "seller_org_key string, supplier_number long")
    got = {tuple(r) for r in purchases.supplier_sales(sales, suppliers).collect()}
    first, last = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3)
    assert got == {
        (7, 1, 1, 1, 2, Decimal("1.5"), first, last), (8, 1, 2, 2, 3, Decimal("3.5"), first, last),
        (None, None, 0, 1, 1, Decimal("4"), None, None), (None, 1, 1, 0, 1, None, None, None),
    }
