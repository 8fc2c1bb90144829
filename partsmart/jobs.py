"""Runnable jobs: each takes a session and the folder of raw tables.

Every job reads the raw replicated tables it needs from ``source_dir``
(``<name>.parquet``), writes the tables its steps produce into a fresh
warehouse folder under the session's checkpoint directory, and returns its
result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmart.operators.graph import connected_components
from partsmart.operators.history import row_versions
from partsmart.operators.quality import quality_report
from partsmart.plans import analytics, contacts, dealers, facts, purchases, quality, shops, vehicles
from partsmart.plans.refresh import refresh_warehouse, remove_deleted
from partsmart.plans.warehouse import WarehouseBuild
from partsmart.plans.warehouse import build_warehouse as _build_warehouse
from partsmart.sources import specs
from partsmart.sources.incremental import high_water_mark, incremental_stage
from partsmart.sources.sinks import Warehouse
from partsmart.sources.staging import returned, stage

# Incremental loads start from a target staged up to this sync time.
INCREMENTAL_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _incremental_sql(spec: specs.SourceSpec, propagate_deletes: bool = False) -> str:
    from partsmart.sources.incremental import incremental_load_sql

    return incremental_load_sql(spec, INCREMENTAL_CUTOFF.strftime("%Y-%m-%d %H:%M:%S+00"), propagate_deletes)


# Reference SQL (DuckDB) of the incremental loads.
INCREMENTAL_LOAD_CONTACT_SQL = _incremental_sql(specs.CONTACT)
INCREMENTAL_LOAD_TRANSACTION_SQL = _incremental_sql(specs.TRANSACTION)
INCREMENTAL_LOAD_DOCUMENT_SQL = _incremental_sql(specs.DOCUMENT)
INCREMENTAL_LOAD_LINEITEM_SQL = _incremental_sql(specs.LINEITEM)
INCREMENTAL_LOAD_PARTPOOL_SQL = _incremental_sql(specs.PARTPOOL)
INCREMENTAL_LOAD_VEHICLE_SQL = _incremental_sql(specs.VEHICLE)
INCREMENTAL_LOAD_ENROLLMENT_SQL = _incremental_sql(specs.ENROLLMENT)
INCREMENTAL_LOAD_CONTACT_PROPAGATE_DELETES_SQL = _incremental_sql(specs.CONTACT, propagate_deletes=True)


def _build(spark: SparkSession, source_dir: str) -> WarehouseBuild:
    return WarehouseBuild(spark, source_dir)


# Written even by report jobs: shared by several tables and costly to recompute.
SHARED_TABLES = ("contact_survivors",)


def _report(spark: SparkSession, source_dir: str) -> WarehouseBuild:
    """A build for a report: only shared intermediates are written, the rest stays lazy."""
    return WarehouseBuild(spark, source_dir, materialize=SHARED_TABLES)


def _tables(b: WarehouseBuild, *names: str) -> list[DataFrame]:
    """Write the named tables (independent ones concurrently) and return them."""
    b.build(names)
    return [b.table(n) for n in names]


def _staged(spark: SparkSession, source_dir: str, spec: specs.SourceSpec) -> DataFrame:
    return returned(_build(spark, source_dir).table(spec.staged_table), spec)


# --- staging ---------------------------------------------------------------

def stage_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.CONTACT)


def stage_dealer_link(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.DEALER_LINK)


def stage_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.ENROLLMENT)


def stage_dealer_trial(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.DEALER_TRIAL)


def stage_shop_config(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.SHOP_CONFIG)


def stage_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.VEHICLE)


def stage_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.TRANSACTION)


def stage_document(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.DOCUMENT)


def stage_lineitem(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.LINEITEM)


def stage_partpool(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.PARTPOOL)


def stage_contact_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).table("stage_contact_type")


def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return quality.high_water_marks(lambda s: stage(b.raw(s.raw_table), s))


# --- incremental loads -----------------------------------------------------

def incremental_load(
    spark: SparkSession, source_dir: str, spec: specs.SourceSpec, propagate_deletes: bool = False
) -> DataFrame:
    """Stage rows synced up to the cutoff, then load everything after its mark."""
    b = _build(spark, source_dir)
    raw = b.raw(spec.raw_table)
    target = b.warehouse.write(
        spec.staged_table, stage(raw.where(F.col(specs.SYNC_COL) <= F.lit(INCREMENTAL_CUTOFF)), spec)
    )
    mark = high_water_mark(target)
    loaded = incremental_stage(raw, target, spec, mark, propagate_deletes)
    return returned(b.warehouse.write(f"{spec.staged_table}__loaded", loaded), spec)


def incremental_load_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental_load(spark, source_dir, specs.CONTACT)


def incremental_load_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental_load(spark, source_dir, specs.TRANSACTION)


def incremental_load_document(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental_load(spark, source_dir, specs.DOCUMENT)


def incremental_load_lineitem(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental_load(spark, source_dir, specs.LINEITEM)


def incremental_load_partpool(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental_load(spark, source_dir, specs.PARTPOOL)


def incremental_load_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental_load(spark, source_dir, specs.VEHICLE)


def incremental_load_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental_load(spark, source_dir, specs.ENROLLMENT)


def incremental_load_contact_propagate_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental_load(spark, source_dir, specs.CONTACT, propagate_deletes=True)


def incremental_load_program_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental_load(spark, source_dir, specs.PROGRAM_LINE)


def incremental_warehouse_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a warehouse from the rows synced up to the cutoff, then bring it up to date with all rows."""
    new = _build(spark, source_dir)
    refresh_warehouse(new.as_of(INCREMENTAL_CUTOFF))
    return refresh_warehouse(new).select("table_name", "rows_before", "rows_loaded", "row_count", "mark")


def refresh_stored_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str, deletes: bool = True) -> DataFrame:
    """Create the warehouse at ``warehouse_dir`` or bring it up to date, and test its stored tables."""
    build = WarehouseBuild(spark, source_dir, warehouse=Warehouse(spark, warehouse_dir))
    return refresh_warehouse(build, deletes=deletes, rules=[*quality.STAGING_RULES, *quality.PUBLISHED_RULES])


def scheduled_warehouse_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """A warehouse kept current by a run at every turn of the year and at the latest sync, with each run's report."""
    new = _build(spark, source_dir)
    rules = [*quality.STAGING_RULES, *quality.PUBLISHED_RULES]
    reports = []
    for micros in year_turns([new.raw(s.raw_table) for s in specs.WAREHOUSE_SPECS]):
        report = refresh_warehouse(new.as_of(EPOCH + timedelta(microseconds=micros)), deletes=True, rules=rules)
        reports.append(report.select(F.timestamp_micros(F.lit(micros)).alias("run_at"), "table_name", "rows_loaded", "rows_removed", "row_count", "failed_rules"))
    return reduce(DataFrame.unionByName, reports)


def apply_replicated_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every table, then remove what was deleted at the source; reports the removed keys."""
    b = _build(spark, source_dir)
    refresh_warehouse(b, [s.staged_table for s in specs.WAREHOUSE_SPECS])
    return remove_deleted(b)


# --- lookups, survivors, dimensions, bridges, facts ------------------------

def ref_contact_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).table("ref_contact_type")


def ref_oem(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).table("ref_oem")


def contact_survivors(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).table("contact_survivors")


def dim_dealer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(_build(spark, source_dir), "dim_dealer")[0]


def dim_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(_build(spark, source_dir), "dim_shop")[0]


def dim_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(_build(spark, source_dir), "dim_vehicle")[0]


def dim_dealer_trial(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).table("dim_dealer_trial")


def bridge_dealer_oem(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).table("bridge_dealer_oem")


def bridge_dealer_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).table("bridge_dealer_distance")


def fct_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).table("fct_transaction")


def fct_document(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).table("fct_document")


def fct_lineitem(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).table("fct_lineitem")


def fct_partpool(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).table("fct_partpool")


def vin_signature_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    return vehicles.vin_signature_catalogue(_report(spark, source_dir).raw("vin_pattern"))


def dealer_operational_only(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _report(spark, source_dir)
    return dealers.dealer_operational_only(
        b.table("stage_dealer_trial"), b.table("stage_dealer_link"), b.table("stage_enrollment"),
        b.table("contact_survivors"),
    )


def shop_operational_only(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _report(spark, source_dir)
    return shops.shop_operational_only(
        b.table("stage_shop_config"), b.table("contact_survivors"), b.table("stage_contact_type")
    )


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_warehouse(_build(spark, source_dir))


# --- history and quality ---------------------------------------------------

def year_turns(logs: list[DataFrame]) -> list[int]:
    """Every 1 January within the span of the change logs' sync times, and the latest sync, in microseconds since 1970 UTC."""
    ends = [t for log in logs for t in log.agg(*[F.unix_micros(f(specs.SYNC_COL)) for f in (F.min, F.max)]).first() if t is not None]
    first, latest = min(ends, default=0), max(ends, default=0)
    years = range((EPOCH + timedelta(microseconds=first)).year, (EPOCH + timedelta(microseconds=latest)).year + 1)
    turns = [(datetime(y, 1, 1, tzinfo=timezone.utc) - EPOCH) // timedelta(microseconds=1) for y in years]
    return sorted({*(t for t in turns if first <= t <= latest), latest})


def _entity_history(
    b: WarehouseBuild, sources: list[specs.SourceSpec], entity: Callable[[dict[str, DataFrame], DataFrame], DataFrame], name: str
) -> DataFrame:
    """Versions of an entity's rows, from its states at every turn of the year and at the latest sync.

    The sources are staged once; a state is built from the rows that were
    replicated by its time.  Without any row the history is empty.
    """
    times = year_turns([b.raw(s.raw_table) for s in sources])
    names = [s.staged_table for s in sources]
    staged = dict(zip(names, _tables(b, *names)))

    def state(i: int) -> DataFrame:
        known = {n: df.where(F.col(specs.INGESTED_AT) <= F.timestamp_micros(F.lit(times[i]))) for n, df in staged.items()}
        survivors = b.warehouse.write(f"contact_survivors_{i}", contacts.contact_survivors(known["stage_contact"]))
        return entity(known, survivors).withColumn("at", F.lit(i))

    with ThreadPoolExecutor(max_workers=8) as pool:
        states = reduce(DataFrame.unionByName, pool.map(state, range(len(times))))
    return b.warehouse.write(name, row_versions(states, "at", times))


def dealer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of each dealer: origin, OEM counts and newest contact, without the times of that contact's record."""

    def entity(staged: dict[str, DataFrame], survivors: DataFrame) -> DataFrame:
        trials, links, enrollments = staged["stage_dealer_trial"], staged["stage_dealer_link"], staged["stage_enrollment"]
        rows = dealers.int_dealer(trials, links, enrollments, survivors, dealers.oem_counts(enrollments))
        return rows.select("dealer_id", *dealers.DEALER_HISTORY_TRACKED)

    return _entity_history(_build(spark, source_dir), [specs.CONTACT, specs.DEALER_TRIAL, specs.DEALER_LINK, specs.ENROLLMENT], entity, "dealer_history")


def shop_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of the shop dimension's rows."""
    b = _build(spark, source_dir)
    types = b.table("stage_contact_type")

    def entity(staged: dict[str, DataFrame], survivors: DataFrame) -> DataFrame:
        return shops.dim_shop(shops.int_shop(staged["stage_shop_config"], survivors, types))

    return _entity_history(b, [specs.CONTACT, specs.SHOP_CONFIG], entity, "shop_history")


def contact_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return b.warehouse.write("contact_history", contacts.contact_history_scd2(b.raw("contact")))


def _report_prebuilt(spark: SparkSession, source_dir: str) -> WarehouseBuild:
    b = _report(spark, source_dir)
    b.build(list(SHARED_TABLES))
    return b


def quality_report_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _report(spark, source_dir)
    return quality_report(quality.STAGING_RULES, b.table, b.keep("rule_values"))


def quality_report_published(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _report_prebuilt(spark, source_dir)
    return quality_report(quality.PUBLISHED_RULES, b.table, b.keep("rule_values"))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_key_report(_report(spark, source_dir).table)


def orphan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _report(spark, source_dir)
    return facts.orphans(b.table("fct_document"), "document_id", "transaction_id", b.table("fct_transaction"), "transaction_id")


def orphan_lineitems(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _report(spark, source_dir)
    return facts.orphans(b.table("fct_lineitem"), "line_item_id", "document_id", b.table("fct_document"), "document_id")


def orphan_partpool(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _report(spark, source_dir)
    return facts.orphans(b.table("fct_partpool"), "part_pool_id", "transaction_id", b.table("fct_transaction"), "transaction_id")


def profile_staged_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_staged_columns(_report(spark, source_dir).table)


def profile_staged_columns_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_staged_columns(_report(spark, source_dir).table, approx=True)


def join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.join_coverage_report(_report(spark, source_dir).table)


def key_case_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _report(spark, source_dir)
    return contacts.key_case_conflicts(b.table("stage_contact"), b.table("stage_transaction"))


def oem_label_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dealers.oem_label_conflicts(_report(spark, source_dir).table("stage_enrollment"))


# --- analytics -------------------------------------------------------------

def source_coverage_dealer(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.source_coverage_dealer(_report(spark, source_dir).table("dim_dealer"))


def source_coverage_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.source_coverage_shop(_report(spark, source_dir).table("dim_shop"))


def decode_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return vehicles.decode_coverage(_report(spark, source_dir).table("dim_vehicle"))


def reconcile_extended_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.reconcile_extended_price(_report(spark, source_dir).table("fct_lineitem"))


def transaction_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.transaction_parties(*_tables(_report(spark, source_dir), "fct_transaction", "dim_dealer", "dim_shop"))


def _current(b: WarehouseBuild, fact: facts.FactSpec) -> DataFrame:
    return facts.current_staged(b.raw(fact.source.raw_table), fact)


def lineitem_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    detail = facts.lineitem_detail(
        _current(b, facts.LINEITEM_FACT),
        _current(b, facts.DOCUMENT_FACT),
        _current(b, facts.TRANSACTION_FACT),
        _current(b, facts.PARTPOOL_FACT),
    )
    return b.warehouse.write("lineitem_detail", detail)


def dealer_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.dealer_monthly_activity(_current(_build(spark, source_dir), facts.TRANSACTION_FACT))


def shop_dealer_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.shop_dealer_pairs(_current(_build(spark, source_dir), facts.TRANSACTION_FACT))


def top_parts_per_dealer(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return analytics.top_parts_per_dealer(
        _current(b, facts.LINEITEM_FACT),
        _current(b, facts.DOCUMENT_FACT),
        _current(b, facts.TRANSACTION_FACT),
        _current(b, facts.PARTPOOL_FACT),
    )


def part_price_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.part_price_spread(_current(_build(spark, source_dir), facts.PARTPOOL_FACT))


def reconcile_document_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return analytics.reconcile_document_totals(_current(b, facts.DOCUMENT_FACT), _current(b, facts.LINEITEM_FACT))


def part_offer_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return analytics.part_offer_conversion(_current(b, facts.PARTPOOL_FACT), _current(b, facts.LINEITEM_FACT))


def lineitem_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lineitem_hierarchy(_current(_build(spark, source_dir), facts.LINEITEM_FACT))


def dealer_manufacturer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return analytics.dealer_manufacturer_sales(
        _current(b, facts.LINEITEM_FACT),
        _current(b, facts.DOCUMENT_FACT),
        _current(b, facts.TRANSACTION_FACT),
        facts.current_version(b.raw("dealer_enrollment"), specs.ENROLLMENT),
        facts.current_version(b.raw("manufacturer"), specs.MANUFACTURER),
    )


def nearest_dealer_for_missing_oem(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return analytics.nearest_dealer_for_missing_oem(
        facts.current_version(b.raw("dealer_link"), specs.DEALER_LINK),
        facts.current_version(b.raw("dealer_enrollment"), specs.ENROLLMENT),
    )


def program_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return analytics.program_summary(
        _current(b, facts.PROGRAM_LINE_FACT), _current(b, facts.LINEITEM_FACT), _current(b, facts.TRANSACTION_FACT)
    )


def line_amount_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return analytics.line_amount_quantiles_approx(_current(b, facts.LINEITEM_FACT), _current(b, facts.DOCUMENT_FACT))


def _parts_bought(b: WarehouseBuild) -> DataFrame:
    bought = purchases.parts_bought(_current(b, facts.LINEITEM_FACT), _current(b, facts.DOCUMENT_FACT), _current(b, facts.PARTPOOL_FACT))
    return b.warehouse.write("parts_bought", bought)


def parts_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchases.parts_bought_together(_parts_bought(_build(spark, source_dir)))


def parts_by_vehicle_model(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _report(spark, source_dir)
    return purchases.parts_by_vehicle_model(_parts_bought(b), facts.current_version(b.raw("vehicle"), specs.VEHICLE), b.table("dim_vehicle"))


def document_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return purchases.document_flow(b.warehouse.write("document_steps", purchases.document_steps(_current(b, facts.DOCUMENT_FACT))))


def buying_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _report(spark, source_dir)
    return purchases.buying_groups(b.table("stage_contact"), _current(b, facts.TRANSACTION_FACT))


def supplier_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return purchases.supplier_sales(_current(b, facts.TRANSACTION_FACT), facts.current_version(b.raw("supplier_map"), specs.SUPPLIER_MAP))


def unmatched_vin_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    return vehicles.unmatched_vin_signatures(_report(spark, source_dir).table("dim_vehicle"))


def vehicle_repair_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return vehicles.vehicle_repair_history(_report(spark, source_dir).table("stage_vehicle"))


def distinct_vins_per_make_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return vehicles.distinct_vins_per_make_approx(_report(spark, source_dir).table("stage_vehicle"))


def dealer_oem_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return dealers.dealer_oem_coverage(_report(spark, source_dir).table("bridge_dealer_oem"))


def dealer_network_degree(spark: SparkSession, source_dir: str) -> DataFrame:
    return dealers.dealer_network_degree(_report(spark, source_dir).table("bridge_dealer_distance"))


def dealer_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    bridge = _report(spark, source_dir).table("bridge_dealer_distance")
    comps = connected_components(bridge, "from_dealer_id", "to_dealer_id")
    return comps.select(
        F.col("node").alias("dealer_id"),
        F.col("comp").alias("component_id"),
        F.col("component_size").cast("bigint"),
        F.col("hops").alias("hops_to_root"),
    )


# --- masters: replicated beside the change logs ----------------------------
# These read countrymaster, currencymaster, manufacturer, program_line,
# shop_user and supplier_map from the source folder like any raw table.

def stage_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.COUNTRY)


def stage_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.CURRENCY)


def stage_manufacturer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.MANUFACTURER)


def stage_program_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.PROGRAM_LINE)


def stage_shop_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.SHOP_USER)


def stage_supplier_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, specs.SUPPLIER_MAP)


def ref_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).table("ref_country")


def ref_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).table("ref_currency")


def dim_manufacturer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(_build(spark, source_dir), "dim_manufacturer")[0]


def fct_program_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(_build(spark, source_dir), "fct_program_line")[0]


def resolve_country(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _report(spark, source_dir)
    return analytics.resolve_country(b.table("dim_dealer"), b.table("dim_shop"), b.table("ref_country"))


def lineitem_programs(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _report(spark, source_dir)
    return facts.lineitem_programs(_current(b, facts.LINEITEM_FACT), _current(b, facts.PROGRAM_LINE_FACT))
