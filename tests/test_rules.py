"""Hand-built cases for the cleaning, survivorship and loading rules."""

import datetime as dt
from decimal import Decimal, localcontext

from pyspark.sql import functions as F

from partsmart.functions import standardize as S
from partsmart.operators.quality import Rule, quality_report
from partsmart.plans import contacts, facts
from partsmart.sources import specs

UTC = dt.timezone.utc


def test_address_line_rule(spark):
    df = spark.createDataFrame([("STE. #4-B",), ("Ste 4",), ("STE4",), ("STE-4",), ("#",), ("a\t\tb",), (None,)], "a string")
    got = [r[0] for r in df.select(S.address_line("a")).collect()]
    assert got == ["SUITE 4B", "STE 4", "STE4", "SUITE4", "", "A B", None]


def test_name_case_breaks_after_punctuation(spark):
    df = spark.createDataFrame([("mARY-jane o'neil",), ("  jean.luc ",), ("",), (None,)], "n string")
    got = [r[0] for r in df.select(S.name_case("n")).collect()]
    assert got == ["Mary-Jane O'neil", "Jean.Luc", "", None]


def test_code_trims_spaces_only(spark):
    df = spark.createDataFrame([("  dl000000001-000 ",), ("\tab",)], "k string")
    assert [r[0] for r in df.select(S.code("k")).collect()] == ["DL000000001-000", "\tAB"]


def _contacts(spark, rows):
    cols = [c.name for c in specs.CONTACT.staged_columns]
    base = {c: None for c in cols}
    data = [tuple({**base, **r}[c] for c in cols) for r in rows]
    return spark.createDataFrame(data, specs.CONTACT.staged_schema())


def test_survivor_prefers_newest_then_most_complete_then_highest_id(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = _contacts(
        spark,
        [
            # made-up contacts for the test
            {"contact_id": 1, "org_key": " dl1-000", "contact_type_id": 101, "last_name": "a", "email": "x", "updated_at": t1},
            {"contact_id": 2, "org_key": "DL1-000", "contact_type_id": 101, "last_name": "b", "updated_at": t1},
            {"contact_id": 3, "org_key": "DL1-000", "contact_type_id": 101, "last_name": "c", "updated_at": None},
            {"contact_id": 4, "org_key": "DL2", "contact_type_id": None, "first_name": "z", "updated_at": t2},
            {"contact_id": 5, "org_key": "DL2", "contact_type_id": None, "first_name": "y", "updated_at": t2},
            {"contact_id": 6, "org_key": "  ", "contact_type_id": 100, "org_name": "shop"},
            {"contact_id": 7, "org_key": "DL3", "contact_type_id": 100},
        ],
    )
    out = {(r.org_key, r.contact_type_id): r for r in contacts.contact_survivors(df).collect()}
    assert out[("DL1-000", 101)].last_name == "A"  # same time, more complete wins
    assert out[("DL2", None)].first_name == "Y"  # full tie on time and score: highest id
    assert ("", 100) in out  # a blank key with a name survives as ''
    assert not any(k[0] == "DL3" for k in out)  # no name at all: dropped


def _raw_enrollments(spark, rows):
    schema = specs.ENROLLMENT.raw_schema()
    return spark.createDataFrame(rows, schema)


def test_reconcile_is_exact_to_eight_decimals(spark):
    lines = spark.createDataFrame(
        [(1, Decimal("3.0000"), Decimal("1.2345"), Decimal("3.7035"), Decimal("0.3333"), Decimal("1.0000"))],
        "line_item_id bigint, qty decimal(38,4), amt_unit_net decimal(38,4), amt_ext_net decimal(38,4),"
        " amt_unit_final decimal(38,4), amt_ext_final decimal(38,4)",
    )
    out = facts.reconcile_extended_price(lines).collect()
    assert len(out) == 1 and out[0].price_kind == "final"
    assert out[0].expected == Decimal("0.99990000") and out[0].difference == Decimal("0.00010000")


def test_wide_amounts_are_multiplied_exactly(spark):
    values = ["0.0001", "-0.3333", "999999999.9999", "1000000000.0000", "-123456789012345.6789", "98765432109876543210.1234", "100000000000000.0000", "1e29", "9e33", "3.0000"]
    pairs = [(Decimal(a), Decimal(b)) for a in values for b in values]
    table = spark.createDataFrame(pairs, "a decimal(38,4), b decimal(38,4)")
    with localcontext() as wide:
        wide.prec = 90
        for r in table.select("a", "b", facts.exact_product(F.col("a"), F.col("b")).alias("p")).collect():
            want = r.a * r.b
            if max(abs(r.a), abs(r.b)) < 10**29 and abs(want) < 10**28:
                assert r.p == want, (r.a, r.b)
            else:
                assert r.p is None or r.p == want, (r.a, r.b)


def test_quality_report_counts_planted_faults(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    child = spark.createDataFrame([(1, 1), (2, 1), (2, 9), (None, None)], "cid bigint, pid bigint")
    tables = {"p": parent, "c": child}
    rules = [
        Rule("c", "not_null", ("cid",)),
        Rule("c", "unique", ("cid",)),
        Rule("c", "relationship", ("pid",), ("p", "id")),
        Rule("p", "unique", ("id",)),
    ]
    got = {(r.table_name, r.rule): r.failures for r in quality_report(rules, tables.__getitem__).collect()}
    assert got == {("c", "not_null"): 1, ("c", "unique"): 1, ("c", "relationship"): 1, ("p", "unique"): 0}


def test_contact_history_versions(spark):
    def ts(h):
        return dt.datetime(2024, 1, 1, h, tzinfo=UTC)

    schema = specs.CONTACT.raw_schema()
    names = [f.name for f in schema.fields]

    def row(cid, email, h, deleted):
        # made-up change log of one contact
        base = {n: None for n in names}
        base.update(contactid=cid, email=email, _fivetran_synced=ts(h), _fivetran_deleted=deleted)
        return tuple(base[n] for n in names)

    raw = spark.createDataFrame(
        [row(1, "a", 1, False), row(1, "a", 1, False), row(1, "a", 2, False), row(1, "b", 3, False),
         row(1, "b", 4, True), row(1, "b", 5, False), row(1, "b", 6, None)],
        schema,
    )
    got = sorted((r.valid_from.hour, r.valid_to.hour if r.valid_to else None, r.email) for r in contacts.contact_history_scd2(raw).collect())
    assert got == [(1, 3, "a"), (3, 4, "b"), (5, None, "b")]


def test_history_first_row_with_all_tracked_values_null_opens_a_version(spark):
    from partsmart.operators.history import scd2_versions

    rows = [(1, None, dt.datetime(2024, 1, 1, 1, tzinfo=UTC), False), (1, "a", dt.datetime(2024, 1, 1, 2, tzinfo=UTC), False)]
    log = spark.createDataFrame(rows, "k bigint, v string, synced timestamp, deleted boolean")
    got = sorted((r.valid_from.hour, r.v) for r in scd2_versions(log, "k", "synced", "deleted", ["v"]).collect())
    assert got == [(1, None), (2, "a")]
