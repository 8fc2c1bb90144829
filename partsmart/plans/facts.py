"""Transaction, document, line item, part pool and program facts.

Each fact is its staged table with codes standardised and a fixed column
list.  The "current" variants reduce a raw change log to the live version
of each id before cleaning, for analytics that must not double count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsmart.functions import standardize as S
from partsmart.operators.survivorship import current_rows
from partsmart.sources import specs
from partsmart.sources.specs import SourceSpec
from partsmart.sources.staging import conform_schema


@dataclass(frozen=True)
class FactSpec:
    """A published fact: its source, cleaning rules and column list."""

    source: SourceSpec
    codes: tuple[str, ...]
    texts: tuple[str, ...]
    columns: tuple[str, ...]


def _names(s: str) -> tuple[str, ...]:
    return tuple(x.strip() for x in s.split(","))


TRANSACTION_FACT = FactSpec(
    specs.TRANSACTION,
    _names(
        "transaction_no, org_key_buyer, org_key_seller, org_key_initiator, org_key_responder,"
        " org_key_integrator, repair_order_number, external_id"
    ),
    _names("external_field_1, external_field_2, external_field_3, external_field_4, external_field_5"),
    _names(
        "transaction_id, transaction_no, transaction_type_id, transaction_subtype_id,"
        " transaction_state_id, transaction_substate_id, transmission_type_id, status_id,"
        " org_key_buyer, org_key_seller, org_key_initiator, org_key_responder, org_key_integrator,"
        " amt_trx_subtotal, amt_trx_tax, amt_trx_total, currency_id, trx_opened_at,"
        " repair_order_number, external_id, external_field_1, external_field_2, external_field_3,"
        " external_field_4, external_field_5, created_by, updated_by, created_at, updated_at,"
        " ingested_at"
    ),
)

DOCUMENT_FACT = FactSpec(
    specs.DOCUMENT,
    _names(
        "document_no, org_key_doc_source, org_key_doc_target, external_id, external_field_1,"
        " external_field_2, external_field_3"
    ),
    _names("external_xml"),
    _names(
        "document_id, document_no, transaction_id, document_type_id, document_subtype_id,"
        " document_state_id, document_substate_id, status_id, org_key_doc_source,"
        " org_key_doc_target, manufacturer_id, amt_doc_subtotal, amt_doc_tax, amt_doc_adjustment,"
        " amt_doc_core_total, amt_doc_total, doc_opened_at, external_id, external_xml,"
        " external_field_1, external_field_2, external_field_3, created_by, updated_by, created_at,"
        " updated_at, ingested_at"
    ),
)

LINEITEM_FACT = FactSpec(
    specs.LINEITEM,
    _names("line_item_no, item_name, item_description, part_pool_data_source, external_id"),
    _names("external_xml"),
    _names(
        "line_item_id, line_item_no, line_item_parent_id, document_id, part_pool_id,"
        " line_item_type_id, line_item_sort, line_item_state_id, line_item_substate_id, status_id,"
        " item_name, item_description, manufacturer_id, unit_of_measure_id, qty, qty_on_hand,"
        " qty_each_per_unit, amt_unit_cost, amt_unit_list, amt_unit_wholesale, amt_unit_trade,"
        " amt_unit_core, amt_unit_net, amt_unit_final, amt_ext_net, amt_ext_final,"
        " part_pool_data_source, part_avail_at, external_id, external_xml, created_by, updated_by,"
        " created_at, updated_at, ingested_at"
    ),
)

PARTPOOL_FACT = FactSpec(
    specs.PARTPOOL,
    _names("part_no, part_description, locale_code, part_no_apm, part_description_apm, part_description_epc"),
    _names("external_xml"),
    _names(
        "part_pool_id, transaction_id, part_pool_type_id, part_no, part_description,"
        " manufacturer_id, part_type_external_id, part_type_internal_id, status_id, locale_code,"
        " part_no_apm, part_description_apm, part_description_epc, amt_unit_cost_apm,"
        " amt_unit_list_apm, amt_unit_wholesale_apm, amt_unit_trade_apm, amt_unit_core_apm,"
        " external_xml, created_by, updated_by, created_at, updated_at, ingested_at"
    ),
)

PROGRAM_LINE_FACT = FactSpec(
    specs.PROGRAM_LINE,
    (),
    _names("program_match_message, program_display_text"),
    _names(
        "line_item_id, program_id, transaction_id, comparison_result_id, qualification_type_id,"
        " qualification_status_id, status_id, program_value, program_match_message,"
        " program_display_text, is_show_columns, created_by, updated_by, created_at, updated_at,"
        " ingested_at"
    ),
)


def clean(staged: DataFrame, fact: FactSpec) -> DataFrame:
    """Apply a fact's cleaning rules in place, keeping every staged column."""
    out = S.standardize_codes(staged, fact.codes)
    return S.trim_text(out, fact.texts)


def publish(staged: DataFrame, fact: FactSpec) -> DataFrame:
    """The published fact: one row per staged row, cleaned, fixed columns."""
    return clean(staged, fact).select(*fact.columns)


def current_version(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Live version of each id from a raw change log, staged."""
    names = {c.name: c.raw_name for c in spec.columns}
    return conform_schema(current_rows(raw, [names[k] for k in spec.key], names.get("updated_at")), spec)


def current_staged(raw: DataFrame, fact: FactSpec) -> DataFrame:
    """Live version of each id from a raw change log, staged and cleaned (all columns)."""
    return clean(current_version(raw, fact.source), fact)


def orphans(child: DataFrame, child_key: str, fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL foreign key names no parent row."""
    parents = parent.select(F.col(parent_key).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    return child.where(F.col(fk).isNotNull()).join(parents, fk, "left_anti").select(child_key, fk)


_EXACT = "decimal(38,8)"
# Adding two of these gives the exact type above.
_PART = "decimal(37,8)"
# Amounts are split here, so that products of their parts keep all 8 decimals.
_SPLIT = 10**9


def exact_product(a: Column, b: Column) -> Column:
    """The product of two ``decimal(38,4)`` columns with all 8 decimals; NULL if it has 30 digits or more before the point.

    A plain product of two wide decimals would be rounded.  So both factors
    are cut into billions and a rest, and the products of these parts are
    added up.
    """
    high = [F.try_divide(F.round(x - x % _SPLIT, 0), F.lit(_SPLIT)).try_cast("decimal(21,0)") for x in (a, b)]
    low = [(x % _SPLIT).cast("decimal(13,4)") for x in (a, b)]
    billions = F.lit(_SPLIT).cast("decimal(10,0)")
    parts = [
        F.try_multiply(F.try_multiply(high[0], high[1]), billions * billions),
        F.try_multiply(high[0] * low[1], billions),
        F.try_multiply(high[1] * low[0], billions),
        low[0] * low[1],
    ]
    total = parts[0].try_cast(_PART)
    for part in parts[1:]:
        total = F.try_add(total, part.try_cast(_PART)).try_cast(_PART)
    return total.cast(_EXACT)


def reconcile_extended_price(lines: DataFrame) -> DataFrame:
    """Line rows whose carried extended net or final price differs from unit price times qty.

    A product too large to be stored differs from every price; it is reported as NULL.
    """
    kinds = F.array(
        *[
            F.struct(
                F.lit(kind).alias("price_kind"),
                F.col(f"amt_unit_{kind}").alias("amt_unit"),
                F.col(f"amt_ext_{kind}").alias("amt_ext"),
            )
            for kind in ("net", "final")
        ]
    )
    rows = lines.select("line_item_id", "qty", F.inline(kinds))
    operands = rows.where(F.col("qty").isNotNull() & F.col("amt_unit").isNotNull() & F.col("amt_ext").isNotNull())
    expected = exact_product(F.col("amt_unit"), F.col("qty"))
    with_expected = operands.withColumn("expected", expected)
    return with_expected.where(~F.col("amt_ext").eqNullSafe(F.col("expected"))).select(
        "line_item_id",
        "price_kind",
        "qty",
        "amt_unit",
        "amt_ext",
        "expected",
        F.try_subtract(F.col("amt_ext").try_cast(_PART), F.col("expected").try_cast(_PART)).cast(_EXACT).alias("difference"),
    )


def lineitem_detail(lines: DataFrame, documents: DataFrame, transactions: DataFrame, parts: DataFrame) -> DataFrame:
    """Each current line widened with its document, transaction and candidate part.

    All joins are left joins on unique (current) parents, so the line grain
    is kept and a missing parent only leaves NULLs.
    """
    doc = documents.select(
        F.col("document_id").alias("__doc_id"),
        "document_type_id",
        "org_key_doc_source",
        F.col("transaction_id").alias("transaction_id"),
    )
    trx = transactions.select(
        F.col("transaction_id").alias("__trx_id"), "org_key_seller", "org_key_buyer", "currency_id"
    )
    part = parts.select(F.col("part_pool_id").alias("__part_id"), "part_no", "part_description", "manufacturer_id")
    base = lines.select("line_item_id", "document_id", "part_pool_id", "qty", "amt_ext_final", "item_name")
    out = (
        base.join(doc, base["document_id"] == doc["__doc_id"], "left")
        .join(trx, F.col("transaction_id") == F.col("__trx_id"), "left")
        .join(part, F.col("part_pool_id") == F.col("__part_id"), "left")
    )
    return out.select(
        "line_item_id", "document_id", "part_pool_id", "qty", "amt_ext_final", "item_name",
        "document_type_id", "org_key_doc_source", "transaction_id", "org_key_seller", "org_key_buyer",
        "currency_id", "part_no", "part_description", "manufacturer_id",
    )


def lineitem_programs(lines: DataFrame, programs: DataFrame) -> DataFrame:
    """Line items with their optional allowance programs, at line and program grain.

    A program value is a rate or an amount depending on the program, so it
    is carried per program and never summed across them.
    """
    prog = programs.select(
        "line_item_id",
        "program_id",
        "program_value",
        "qualification_status_id",
        "program_match_message",
    )
    return lines.select("line_item_id", "document_id", "part_pool_id", "qty", "amt_ext_final").join(
        prog, "line_item_id", "left"
    ).withColumn("has_program", F.col("program_id").isNotNull())


# --- reference SQL (DuckDB) ------------------------------------------------

def fact_select_sql(fact: FactSpec, source: str) -> str:
    """SELECT publishing a fact from a staged relation named ``source``."""
    items = []
    for c in fact.columns:
        if c in fact.codes:
            items.append(f"upper(trim({c})) AS {c}")
        elif c in fact.texts:
            items.append(f"trim({c}) AS {c}")
        else:
            items.append(c)
    return f"SELECT {', '.join(items)} FROM {source}"


def published_cte(fact: FactSpec, name: str) -> str:
    from partsmart.sources.staging import staged_cte

    return f"{staged_cte(fact.source)}, {name} AS ({fact_select_sql(fact, fact.source.staged_table)})"


def current_cte(fact: FactSpec, name: str) -> str:
    """Live version per id of a raw change log, staged and cleaned (all staged columns)."""
    from partsmart.sources.staging import staging_select_sql

    spec = fact.source
    key = spec.columns[0].raw_name
    staged = staging_select_sql(spec, returned_only=False).replace(
        f"FROM {spec.raw_table}",
        f"FROM (SELECT * FROM {spec.raw_table} WHERE _fivetran_deleted = false QUALIFY row_number() OVER"
        f" (PARTITION BY {key} ORDER BY _fivetran_synced DESC, updatedon DESC NULLS LAST) = 1)",
    )
    cleaned = ", ".join(
        [f"upper(trim({c})) AS {c}" for c in fact.codes] + [f"trim({c}) AS {c}" for c in fact.texts]
    )
    return f"{name} AS (SELECT * REPLACE ({cleaned}) FROM ({staged}))"


FCT_TRANSACTION_SQL = f"WITH {published_cte(TRANSACTION_FACT, 'f')} SELECT * FROM f"
FCT_DOCUMENT_SQL = f"WITH {published_cte(DOCUMENT_FACT, 'f')} SELECT * FROM f"
FCT_LINEITEM_SQL = f"WITH {published_cte(LINEITEM_FACT, 'f')} SELECT * FROM f"
FCT_PARTPOOL_SQL = f"WITH {published_cte(PARTPOOL_FACT, 'f')} SELECT * FROM f"

ORPHAN_DOCUMENTS_SQL = (
    f"WITH {published_cte(DOCUMENT_FACT, 'c')}, {published_cte(TRANSACTION_FACT, 'p')}"
    " SELECT document_id, transaction_id FROM c WHERE transaction_id IS NOT NULL"
    " AND transaction_id NOT IN (SELECT transaction_id FROM p WHERE transaction_id IS NOT NULL)"
)
ORPHAN_LINEITEMS_SQL = (
    f"WITH {published_cte(LINEITEM_FACT, 'c')}, {published_cte(DOCUMENT_FACT, 'p')}"
    " SELECT line_item_id, document_id FROM c WHERE document_id IS NOT NULL"
    " AND document_id NOT IN (SELECT document_id FROM p WHERE document_id IS NOT NULL)"
)
ORPHAN_PARTPOOL_SQL = (
    f"WITH {published_cte(PARTPOOL_FACT, 'c')}, {published_cte(TRANSACTION_FACT, 'p')}"
    " SELECT part_pool_id, transaction_id FROM c WHERE transaction_id IS NOT NULL"
    " AND transaction_id NOT IN (SELECT transaction_id FROM p WHERE transaction_id IS NOT NULL)"
)

RECONCILE_EXTENDED_PRICE_SQL = (
    f"WITH {published_cte(LINEITEM_FACT, 'f')},"
    " k AS (SELECT line_item_id, 'net' AS price_kind, qty, amt_unit_net AS amt_unit, amt_ext_net AS amt_ext FROM f"
    "  UNION ALL SELECT line_item_id, 'final', qty, amt_unit_final, amt_ext_final FROM f),"
    " e AS (SELECT *, CAST(CAST(amt_unit AS DECIMAL(18,4)) * CAST(qty AS DECIMAL(18,4)) AS DECIMAL(38,8)) AS expected"
    "  FROM k WHERE qty IS NOT NULL AND amt_unit IS NOT NULL AND amt_ext IS NOT NULL)"
    " SELECT line_item_id, price_kind, qty, amt_unit, amt_ext, expected,"
    " CAST(CAST(amt_ext AS DECIMAL(38,8)) - expected AS DECIMAL(38,8)) AS difference FROM e WHERE amt_ext <> expected"
)

LINEITEM_DETAIL_SQL = (
    f"WITH {current_cte(LINEITEM_FACT, 'l')}, {current_cte(DOCUMENT_FACT, 'd')},"
    f" {current_cte(TRANSACTION_FACT, 't')}, {current_cte(PARTPOOL_FACT, 'p')}"
    " SELECT l.line_item_id, l.document_id, l.part_pool_id, l.qty, l.amt_ext_final, l.item_name,"
    " d.document_type_id, d.org_key_doc_source, d.transaction_id, t.org_key_seller, t.org_key_buyer,"
    " t.currency_id, p.part_no, p.part_description, p.manufacturer_id"
    " FROM l LEFT JOIN d ON d.document_id = l.document_id LEFT JOIN t ON t.transaction_id = d.transaction_id"
    " LEFT JOIN p ON p.part_pool_id = l.part_pool_id"
)
