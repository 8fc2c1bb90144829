"""Declared quality rules of the warehouse, and the staging-layer profiles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmart.operators import profiling
from partsmart.operators.quality import Rule, not_null, quality_report, relationship, unique
from partsmart.sources import specs

STAGING_RULES: list[Rule] = [
    *not_null("stage_dealer_trial", "dealer_trial_id", "dealer_id"),
    *unique("stage_dealer_trial", "dealer_trial_id"),
    *not_null("stage_shop_config", "shop_config_id", "shop_id"),
    *unique("stage_shop_config", "shop_config_id"),
    *not_null("stage_vehicle", "vehicle_id"),
    *unique("stage_vehicle", "vehicle_id"),
    *not_null("stage_contact", "contact_id"),
    *unique("stage_contact", "contact_id"),
    *not_null("stage_enrollment", "dealer_oem_enrollment_id", "dealer_id", "oem_id"),
    *unique("stage_enrollment", "dealer_oem_enrollment_id"),
    *not_null("stage_dealer_link", "fivetran_id", "dealer_id", "connected_dealer_id"),
    *unique("stage_dealer_link", "fivetran_id"),
    *not_null("stage_contact_type", "contact_type_id"),
    *unique("stage_contact_type", "contact_type_id"),
    *not_null("stage_transaction", "transaction_id"),
    *unique("stage_transaction", "transaction_id"),
    *not_null("stage_document", "document_id", "transaction_id"),
    *unique("stage_document", "document_id"),
    *not_null("stage_lineitem", "line_item_id", "document_id"),
    *unique("stage_lineitem", "line_item_id"),
    *not_null("stage_partpool", "part_pool_id", "transaction_id"),
    *unique("stage_partpool", "part_pool_id"),
]

PUBLISHED_RULES: list[Rule] = [
    *not_null("ref_contact_type", "contact_type_id"),
    *not_null("ref_oem", "oem_id"),
    *unique("ref_oem", "oem_id"),
    *not_null("contact_survivors", "org_key"),
    *not_null("dim_dealer", "dealer_id"),
    *unique("dim_dealer", "dealer_id"),
    *not_null("dim_shop", "shop_id"),
    *unique("dim_shop", "shop_id"),
    *not_null("dim_vehicle", "vin", "vehicle_id", "vehicle_make"),
    *unique("dim_vehicle", "vin", "vehicle_id"),
    *not_null("fct_transaction", "transaction_id", "transaction_type_id", "trx_opened_at", "created_at"),
    *unique("fct_transaction", "transaction_id"),
    *not_null("fct_document", "document_id", "transaction_id", "document_type_id", "created_at"),
    *unique("fct_document", "document_id"),
    *relationship("fct_document", "transaction_id", "fct_transaction", "transaction_id"),
    *not_null("fct_lineitem", "line_item_id", "document_id", "part_pool_id", "created_at"),
    *unique("fct_lineitem", "line_item_id"),
    *relationship("fct_lineitem", "document_id", "fct_document", "document_id"),
    *not_null("fct_partpool", "part_pool_id", "transaction_id", "created_at"),
    *unique("fct_partpool", "part_pool_id"),
    *relationship("fct_partpool", "transaction_id", "fct_transaction", "transaction_id"),
]


def unique_combination(table: str, *cols: str) -> list[Rule]:
    return [Rule(table, "unique_combination", tuple(cols))]


# Every rule the warehouse declares, layer by layer: staging, lookups,
# intermediate tables, dimensions and facts.  The intermediate contact table
# is the survivor table.
ALL_RULES: list[Rule] = [
    *not_null("stage_dealer_trial", "dealer_trial_id", "dealer_id"),
    *unique("stage_dealer_trial", "dealer_trial_id"),
    *not_null("stage_shop_config", "shop_config_id", "shop_id"),
    *unique("stage_shop_config", "shop_config_id"),
    *not_null("stage_supplier_map", "supplier_mapper_id", "seller_org_key", "supplier_number"),
    *unique("stage_supplier_map", "supplier_mapper_id"),
    *not_null("stage_shop_user", "shop_user_mapper_id"),
    *unique("stage_shop_user", "shop_user_mapper_id"),
    *not_null("stage_manufacturer", "manufacturer_id", "manufacturer_key"),
    *unique("stage_manufacturer", "manufacturer_id", "manufacturer_key"),
    *not_null("stage_country", "country_id"),
    *unique("stage_country", "country_id"),
    *not_null("stage_currency", "currency_id"),
    *unique("stage_currency", "currency_id"),
    *not_null("stage_vehicle", "vehicle_id"),
    *unique("stage_vehicle", "vehicle_id"),
    *not_null("stage_contact", "contact_id"),
    *unique("stage_contact", "contact_id"),
    *not_null("stage_enrollment", "dealer_oem_enrollment_id", "dealer_id", "oem_id"),
    *unique("stage_enrollment", "dealer_oem_enrollment_id"),
    *not_null("stage_dealer_link", "fivetran_id", "dealer_id", "connected_dealer_id"),
    *unique("stage_dealer_link", "fivetran_id"),
    *not_null("stage_contact_type", "contact_type_id"),
    *unique("stage_contact_type", "contact_type_id"),
    *not_null("stage_transaction", "transaction_id"),
    *unique("stage_transaction", "transaction_id"),
    *not_null("stage_document", "document_id", "transaction_id"),
    *unique("stage_document", "document_id"),
    *not_null("stage_lineitem", "line_item_id", "document_id"),
    *unique("stage_lineitem", "line_item_id"),
    *not_null("stage_partpool", "part_pool_id", "transaction_id"),
    *unique("stage_partpool", "part_pool_id"),
    *not_null("stage_program_line", "line_item_id", "program_id"),
    *unique_combination("stage_program_line", "line_item_id", "program_id"),
    *not_null("ref_country", "country_id"),
    *unique("ref_country", "country_id"),
    *not_null("ref_currency", "currency_id", "currency_name", "currency_code"),
    *unique("ref_currency", "currency_id"),
    *not_null("ref_oem", "oem_id"),
    *unique("ref_oem", "oem_id"),
    *not_null("ref_contact_type", "contact_type_id"),
    *not_null("int_dealer", "dealer_id"),
    *unique("int_dealer", "dealer_id"),
    *not_null("int_shop", "shop_id"),
    *unique("int_shop", "shop_id"),
    *not_null("int_manufacturer", "manufacturer_id", "manufacturer_name_long", "manufacturer_key"),
    *unique("int_manufacturer", "manufacturer_id", "manufacturer_key"),
    *not_null("int_vehicle", "vehicle_id", "vin", "vehicle_make"),
    *unique("int_vehicle", "vehicle_id", "vin"),
    *not_null("contact_survivors", "org_key"),
    *not_null("int_transaction", "transaction_id", "transaction_type_id", "trx_opened_at", "created_at"),
    *unique("int_transaction", "transaction_id"),
    *not_null("int_document", "document_id", "transaction_id", "document_type_id", "created_at"),
    *unique("int_document", "document_id"),
    *relationship("int_document", "transaction_id", "int_transaction", "transaction_id"),
    *not_null("int_lineitem", "line_item_id", "document_id", "part_pool_id", "created_at"),
    *unique("int_lineitem", "line_item_id"),
    *relationship("int_lineitem", "document_id", "int_document", "document_id"),
    *not_null("int_partpool", "part_pool_id", "transaction_id", "created_at"),
    *unique("int_partpool", "part_pool_id"),
    *relationship("int_partpool", "transaction_id", "int_transaction", "transaction_id"),
    *not_null("int_program_line", "line_item_id", "program_id", "created_at"),
    *unique_combination("int_program_line", "line_item_id", "program_id"),
    *not_null("dim_dealer", "dealer_id"),
    *unique("dim_dealer", "dealer_id"),
    *not_null("dim_vehicle", "vin"),
    *unique("dim_vehicle", "vin"),
    *not_null("dim_shop", "shop_id"),
    *unique("dim_shop", "shop_id"),
    *not_null("dim_manufacturer", "manufacturer_id"),
    *unique("dim_manufacturer", "manufacturer_id"),
    *not_null("fct_transaction", "transaction_id", "transaction_type_id", "trx_opened_at", "created_at"),
    *unique("fct_transaction", "transaction_id"),
    *not_null("fct_document", "document_id", "transaction_id", "document_type_id", "created_at"),
    *unique("fct_document", "document_id"),
    *relationship("fct_document", "transaction_id", "fct_transaction", "transaction_id"),
    *not_null("fct_lineitem", "line_item_id", "document_id", "part_pool_id", "created_at"),
    *unique("fct_lineitem", "line_item_id"),
    *relationship("fct_lineitem", "document_id", "fct_document", "document_id"),
    *not_null("fct_partpool", "part_pool_id", "transaction_id", "created_at"),
    *unique("fct_partpool", "part_pool_id"),
    *relationship("fct_partpool", "transaction_id", "fct_transaction", "transaction_id"),
    *not_null("fct_program_line", "line_item_id", "program_id", "created_at"),
    *unique_combination("fct_program_line", "line_item_id", "program_id"),
]


def rule_tables(rules: list[Rule]) -> list[str]:
    names: list[str] = []
    for r in rules:
        for t in (r.table, *((r.parent[0],) if r.parent else ())):
            if t not in names:
                names.append(t)
    return names


def duplicate_key_report(table: Callable[[str], DataFrame]) -> DataFrame:
    """Every key value repeated within a staged change-log table (rows as staging returns them)."""
    parts = [
        profiling.duplicate_keys(table(s.staged_table).select(*s.returned_names), s.key[0], s.staged_table)
        for s in specs.CHANGE_LOGS
    ]
    return _union(parts)


def profile_staged_columns(table: Callable[[str], DataFrame], approx: bool = False) -> DataFrame:
    """Column profile of every staged change-log table (as returned by staging)."""
    fn = profiling.profile_columns_approx if approx else profiling.profile_columns
    parts = [fn(table(s.staged_table).select(*s.returned_names), s.staged_table) for s in specs.CHANGE_LOGS]
    return _union(parts)


# (child table, child column, parent table, parent column)
JOIN_RELATIONSHIPS = (
    ("stage_document", "transaction_id", "stage_transaction", "transaction_id"),
    ("stage_partpool", "transaction_id", "stage_transaction", "transaction_id"),
    ("stage_vehicle", "transaction_id", "stage_transaction", "transaction_id"),
    ("stage_contact", "transaction_id", "stage_transaction", "transaction_id"),
    ("stage_lineitem", "document_id", "stage_document", "document_id"),
    ("stage_lineitem", "part_pool_id", "stage_partpool", "part_pool_id"),
)


def join_coverage_report(table: Callable[[str], DataFrame]) -> DataFrame:
    parts = [
        profiling.join_coverage(table(c), c, cc, table(p), p, pc) for c, cc, p, pc in JOIN_RELATIONSHIPS
    ]
    return _union(parts)


def high_water_marks(staged: Callable[[specs.SourceSpec], DataFrame]) -> DataFrame:
    """Per change-log table: the mark the next incremental load starts from, and staged rows."""
    parts = [
        staged(s).agg(
            F.lit(s.raw_table).alias("table_name"),
            F.max(specs.INGESTED_AT).alias("mark"),
            F.count(F.lit(1)).cast("bigint").alias("staged_rows"),
        )
        for s in specs.CHANGE_LOGS
    ]
    return _union(parts).select("table_name", "mark", "staged_rows")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reference SQL (DuckDB) ------------------------------------------------

HIGH_WATER_MARKS_SQL = " UNION ALL ".join(
    f"SELECT '{s.raw_table}' AS table_name, max(_fivetran_synced) AS mark, count(*) AS staged_rows"
    f" FROM {s.raw_table} WHERE _fivetran_deleted = false"
    for s in specs.CHANGE_LOGS
)


def _table_sql() -> dict[str, str]:
    """Reference SQL of the tables that rules read, keyed by table name; dealers and shops have none."""
    from partsmart.plans import contacts, dealers, facts, shops, vehicles
    from partsmart.sources.staging import staging_select_sql

    out = {s.staged_table: staging_select_sql(s, returned_only=False) for s in specs.WAREHOUSE_SPECS}
    out.update(
        {
            "stage_contact_type": shops.STAGE_CONTACT_TYPE_SQL,
            "ref_contact_type": shops.REF_CONTACT_TYPE_SQL,
            "ref_oem": dealers.REF_OEM_SQL,
            "contact_survivors": contacts.CONTACT_SURVIVORS_SQL,
            "dim_vehicle": vehicles.DIM_VEHICLE_SQL,
            "dim_dealer_trial": dealers.DIM_DEALER_TRIAL_SQL,
            "bridge_dealer_oem": dealers.BRIDGE_DEALER_OEM_SQL,
            "bridge_dealer_distance": dealers.BRIDGE_DEALER_DISTANCE_SQL,
            "fct_transaction": facts.FCT_TRANSACTION_SQL,
            "fct_document": facts.FCT_DOCUMENT_SQL,
            "fct_lineitem": facts.FCT_LINEITEM_SQL,
            "fct_partpool": facts.FCT_PARTPOOL_SQL,
            "fct_program_line": out["stage_program_line"],
            "ref_country": f"{out['stage_country']} AND countryid <> 0",
            "ref_currency": f"{out['stage_currency']} AND currencyid <> 0",
            "dim_manufacturer": f"{out['stage_manufacturer']} AND manufacturerid <> 0",
        }
    )
    return out


TABLE_SQL = _table_sql()


def _rule_sql(r: Rule) -> str:
    head = f"SELECT '{r.table}' AS table_name, '{r.rule}' AS rule, '{r.column_names}' AS column_names"
    t = f"({TABLE_SQL[r.table]})"
    c = r.columns[0]
    if r.rule == "not_null":
        return f"{head}, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}"
    if r.rule == "unique":
        return (
            f"{head}, (SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL"
            f" GROUP BY {c} HAVING count(*) > 1)) AS failures"
        )
    parent, pc = r.parent
    return (
        f"{head}, count(*) AS failures FROM {t} WHERE {c} IS NOT NULL"
        f" AND {c} NOT IN (SELECT {pc} FROM ({TABLE_SQL[parent]}) WHERE {pc} IS NOT NULL)"
    )


def quality_report_sql(rules: list[Rule]) -> str:
    return " UNION ALL ".join(_rule_sql(r) for r in rules)


QUALITY_REPORT_STAGING_SQL = quality_report_sql(STAGING_RULES)
QUALITY_REPORT_PUBLISHED_SQL = quality_report_sql([r for r in PUBLISHED_RULES if r.table in TABLE_SQL])


def _returned_sql(s: specs.SourceSpec) -> str:
    from partsmart.sources.staging import staging_select_sql

    return staging_select_sql(s)


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{s.staged_table}' AS table_name, CAST({s.key[0]} AS VARCHAR) AS key_value,"
    f" CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS distinct_rows"
    f" FROM (SELECT *, count(*) AS n FROM ({_returned_sql(s)}) GROUP BY ALL)"
    f" WHERE {s.key[0]} IS NOT NULL GROUP BY {s.key[0]} HAVING sum(n) > 1"
    for s in specs.CHANGE_LOGS
)

JOIN_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT * FROM (WITH c AS (SELECT {cc} AS k, count(*) AS n FROM ({TABLE_SQL[c]}) GROUP BY 1),"
    f" p AS (SELECT DISTINCT {pc} AS k FROM ({TABLE_SQL[p]}) WHERE {pc} IS NOT NULL),"
    f" j AS (SELECT c.k AS ck, c.n, p.k AS pk FROM c FULL JOIN p ON c.k = p.k),"
    f" s AS (SELECT coalesce(sum(n), 0) AS child_rows,"
    f"  coalesce(sum(n) FILTER (WHERE ck IS NULL), 0) AS null_key_rows,"
    f"  coalesce(sum(n) FILTER (WHERE pk IS NOT NULL), 0) AS matched_rows,"
    f"  coalesce(sum(n) FILTER (WHERE ck IS NOT NULL AND pk IS NULL), 0) AS orphan_rows,"
    f"  count(pk) AS parent_keys, count(pk) FILTER (WHERE n IS NULL) AS childless_parent_keys,"
    f"  coalesce(max(n) FILTER (WHERE pk IS NOT NULL), 0) AS max_children_per_key FROM j)"
    f" SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table,"
    f" CAST(child_rows AS BIGINT) AS child_rows, CAST(null_key_rows AS BIGINT) AS null_key_rows,"
    f" CAST(matched_rows AS BIGINT) AS matched_rows, CAST(orphan_rows AS BIGINT) AS orphan_rows,"
    f" CASE WHEN child_rows = 0 THEN NULL ELSE CAST(orphan_rows AS DOUBLE) / child_rows END AS orphan_share,"
    f" parent_keys, childless_parent_keys, CAST(max_children_per_key AS BIGINT) AS max_children_per_key FROM s)"
    for c, cc, p, pc in JOIN_RELATIONSHIPS
)


def _profile_sql() -> str:
    from partsmart.sources.staging import staging_select_sql

    parts = []
    for s in specs.CHANGE_LOGS:
        t = f"({staging_select_sql(s)})"
        for c in s.returned_names:
            parts.append(
                f"SELECT '{s.staged_table}' AS table_name, '{c}' AS column_name, count(*) AS row_count,"
                f" count(*) FILTER (WHERE {c} IS NULL) AS null_count,"
                f" CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) END"
                f" AS null_share, count(DISTINCT {c}) AS distinct_values,"
                f" count(*) FILTER (WHERE {c} IS NULL) = count(*) AS is_all_null,"
                f" count(DISTINCT {c}) = 1 AND count(*) FILTER (WHERE {c} IS NULL) = 0 AS is_constant FROM {t}"
            )
    return " UNION ALL ".join(parts)


PROFILE_STAGED_COLUMNS_SQL = _profile_sql()
