"""Building the warehouse: every table from the raw tables, in dependency order.

``WarehouseBuild`` knows how each table is computed from its inputs.  A
table is written once per build and every later reader starts from the
written files, which cuts the lineage and lets independent jobs run
concurrently.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partsmart.plans import contacts, dealers, facts, reference, shops, vehicles
from partsmart.sources import specs
from partsmart.sources.raw import read_raw, read_vin_patterns, table_path
from partsmart.sources.sinks import Warehouse, publish_view, spread
from partsmart.sources.staging import stage


@dataclass(frozen=True)
class TableJob:
    inputs: tuple[str, ...]
    compute: Callable[..., DataFrame]


def _stage_job(spec: specs.SourceSpec) -> TableJob:
    return TableJob((f"raw:{spec.raw_table}",), lambda raw: stage(raw, spec))


def _select(*cols: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.select(*cols)


JOBS: dict[str, TableJob] = {
    **{s.staged_table: _stage_job(s) for s in specs.ALL_SPECS if s.replicated},
    "stage_contact_type": TableJob(("raw:contact_type",), shops.stage_contact_type),
    "ref_contact_type": TableJob(("stage_contact_type",), shops.ref_contact_type),
    "ref_oem": TableJob(("stage_enrollment",), dealers.ref_oem),
    "ref_country": TableJob(("stage_country",), reference.ref_country),
    "ref_currency": TableJob(("stage_currency",), reference.ref_currency),
    "int_manufacturer": TableJob(("stage_manufacturer",), reference.int_manufacturer),
    "dim_manufacturer": TableJob(("int_manufacturer",), reference.dim_manufacturer),
    "contact_survivors": TableJob(("stage_contact",), contacts.contact_survivors),
    "dealer_oem_counts": TableJob(("stage_enrollment",), dealers.oem_counts),
    "int_dealer": TableJob(
        ("stage_dealer_trial", "stage_dealer_link", "stage_enrollment", "contact_survivors", "dealer_oem_counts"),
        dealers.int_dealer,
    ),
    "dim_dealer": TableJob(("int_dealer",), dealers.dim_dealer),
    "int_shop": TableJob(("stage_shop_config", "contact_survivors", "stage_contact_type"), shops.int_shop),
    "dim_shop": TableJob(("int_shop",), shops.dim_shop),
    "int_vehicle": TableJob(("stage_vehicle", "raw:vin_pattern"), vehicles.int_vehicle),
    "dim_vehicle": TableJob(("int_vehicle",), vehicles.dim_vehicle),
    "dim_dealer_trial": TableJob(("stage_dealer_trial",), dealers.dim_dealer_trial),
    "bridge_dealer_oem": TableJob(("stage_enrollment",), dealers.bridge_dealer_oem),
    "bridge_dealer_distance": TableJob(("stage_dealer_link",), dealers.bridge_dealer_distance),
    "int_transaction": TableJob(("stage_transaction",), lambda df: facts.publish(df, facts.TRANSACTION_FACT)),
    "fct_transaction": TableJob(("int_transaction",), _select(*facts.TRANSACTION_FACT.columns)),
    "int_document": TableJob(("stage_document",), lambda df: facts.publish(df, facts.DOCUMENT_FACT)),
    "fct_document": TableJob(("int_document",), _select(*facts.DOCUMENT_FACT.columns)),
    "int_lineitem": TableJob(("stage_lineitem",), lambda df: facts.publish(df, facts.LINEITEM_FACT)),
    "fct_lineitem": TableJob(("int_lineitem",), _select(*facts.LINEITEM_FACT.columns)),
    "int_partpool": TableJob(("stage_partpool",), lambda df: facts.publish(df, facts.PARTPOOL_FACT)),
    "fct_partpool": TableJob(("int_partpool",), _select(*facts.PARTPOOL_FACT.columns)),
    "int_program_line": TableJob(("stage_program_line",), lambda df: facts.publish(df, facts.PROGRAM_LINE_FACT)),
    "fct_program_line": TableJob(("int_program_line",), _select(*facts.PROGRAM_LINE_FACT.columns)),
}

# Tables exposed as views rather than stored.
VIEWS = frozenset({"stage_contact_type"})

# The published tables of a full build, listed in the build report.
PUBLISHED = (
    *(s.staged_table for s in specs.WAREHOUSE_SPECS),
    "ref_contact_type", "ref_country", "ref_currency", "ref_oem", "contact_survivors",
    "dim_dealer", "dim_dealer_trial", "dim_manufacturer", "dim_shop", "dim_vehicle",
    "bridge_dealer_oem", "bridge_dealer_distance",
    "fct_transaction", "fct_document", "fct_lineitem", "fct_partpool", "fct_program_line",
)


class WarehouseBuild:
    """Builds named tables from a folder of raw tables, writing each once.

    ``raw_inputs`` supplies raw tables as DataFrames instead of files (for
    sources delivered by another process).  ``materialize`` limits which
    tables are written: the others stay lazy plans, read straight from the
    raw tables, which suits a report that reads each of them once.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse: Warehouse | None = None,
        raw_inputs: dict[str, DataFrame] | None = None,
        materialize: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.materialize = None if materialize is None else frozenset(materialize)
        self.source_dir = source_dir
        self.warehouse = warehouse or Warehouse.create(spark)
        self.raw_inputs = dict(raw_inputs or {})
        self._built: dict[str, DataFrame] = {}
        self._lock = threading.Lock()
        self._table_locks: dict[str, threading.Lock] = {}

    def raw(self, name: str) -> DataFrame:
        if name in self.raw_inputs:
            return self.raw_inputs[name]
        if name == "vin_pattern":
            return read_vin_patterns(self.spark, self.source_dir)
        if name == "contact_type":
            return self.spark.read.schema(
                T.StructType(
                    [
                        T.StructField("contacttypeid", T.LongType()),
                        T.StructField("contacttypekey", T.StringType()),
                        T.StructField("remark", T.StringType()),
                    ]
                )
            ).parquet(table_path(self.source_dir, "contact_type"))
        return read_raw(self.spark, self.source_dir, name)

    def _input(self, ref: str) -> DataFrame:
        return self.raw(ref[4:]) if ref.startswith("raw:") else self.table(ref)

    def compute(self, name: str) -> DataFrame:
        """The table's rows as a lazy plan over its (written) inputs."""
        job = JOBS[name]
        return job.compute(*[self._input(i) for i in job.inputs])

    def table(self, name: str) -> DataFrame:
        """The table, computed and written on first use, then read from storage."""
        with self._lock:
            lock = self._table_locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._built:
                df = self.compute(name)
                narrow = all(i.startswith("raw:") for i in JOBS[name].inputs) and name.startswith("stage_")
                if name in VIEWS:
                    self._built[name] = publish_view(df, name)
                elif self.materialize is not None and name not in self.materialize:
                    self._built[name] = spread(df) if narrow else df
                else:
                    self._built[name] = self.warehouse.write(name, df, narrow=narrow)
            return self._built[name]

    def as_of(self, time: datetime) -> WarehouseBuild:
        """A build into the same warehouse that sees replicated rows up to ``time`` only."""
        known = {s.raw_table: self.raw(s.raw_table).where(F.col(specs.SYNC_COL) <= F.lit(time)) for s in specs.WAREHOUSE_SPECS}
        return WarehouseBuild(self.spark, self.source_dir, self.warehouse, self.raw_inputs | known)

    def keep(self, name: str) -> Callable[[DataFrame], DataFrame]:
        """Writes a table that several steps read into the warehouse."""
        return lambda df: self.warehouse.write(name, df)

    def adopt(self, name: str, df: DataFrame) -> None:
        """Take a table as already built."""
        self._built[name] = df

    def build(self, names: Sequence[str], parallelism: int = 8) -> None:
        """Write the named tables and their inputs, independent ones concurrently."""
        if self.materialize is not None:
            names = [n for n in names if n in self.materialize]
        for layer in dependency_layers(names):
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                list(pool.map(self.table, layer))


def dependency_layers(names: Sequence[str]) -> list[list[str]]:
    """Tables grouped so each group depends only on earlier groups."""
    depth: dict[str, int] = {}

    def visit(n: str) -> int:
        if n not in depth:
            deps = [i for i in JOBS[n].inputs if not i.startswith("raw:")]
            depth[n] = 1 + max((visit(d) for d in deps), default=-1)
        return depth[n]

    for n in names:
        visit(n)
    layers: dict[int, list[str]] = {}
    for n, d in depth.items():
        layers.setdefault(d, []).append(n)
    return [sorted(layers[d]) for d in sorted(layers)]


def build_warehouse(build: WarehouseBuild, names: Sequence[str] = PUBLISHED) -> DataFrame:
    """Build every published table and report the rows written to each."""
    build.build(names)
    parts = [
        build.table(n).select(F.lit(n).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
        for n in names
        if n not in VIEWS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _build_report_sql() -> str:
    from partsmart.plans.quality import TABLE_SQL

    return " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, count(*) AS row_count FROM ({TABLE_SQL[n]})" for n in PUBLISHED if n in TABLE_SQL
    )


BUILD_WAREHOUSE_SQL = _build_report_sql()
