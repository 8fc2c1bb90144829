"""Staging operators: tombstone filter, typed projection, typed padding.

Staging fixes names and types of a raw replicated table by one projection of
plain casts.  Casts are never "try" casts: under ANSI mode a value that does
not fit its declared type raises instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmart.sources.specs import DELETED_COL, SourceSpec


def drop_soft_deleted(df: DataFrame, flag: str = DELETED_COL) -> DataFrame:
    """Keep rows whose tombstone flag is false; true and NULL are both dropped."""
    return df.where(F.col(flag) == F.lit(False))


def conform_schema(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Project a raw table onto its staged names and types, dropping the rest.

    Columns the spec declares absent upstream become a typed NULL.  One SQL
    expression per column: wide tables would take seconds to plan otherwise.
    """
    source = {c.name: "NULL" if c.name in spec.absent else f"`{c.raw_name}`" for c in spec.staged_columns}
    return df.selectExpr(*[f"CAST({source[c.name]} AS {c.spark_type.simpleString()}) AS `{c.name}`" for c in spec.staged_columns])


def stage(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Full staging of a raw table: tombstone filter, then the typed projection.

    Repeated rows and repeated keys pass through; uniqueness is a separate
    quality rule, so a duplicate is reported rather than hidden.
    """
    if spec.replicated:
        raw = drop_soft_deleted(raw)
    return conform_schema(raw, spec)


def returned(staged: DataFrame, spec: SourceSpec) -> DataFrame:
    """The staged columns a staging job returns (wide payloads left out)."""
    return staged.select(*spec.returned_names)


# --- reference SQL (DuckDB) ------------------------------------------------

_SQL_TYPES = {
    "bigint": "BIGINT",
    "string": "VARCHAR",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "decimal": "DECIMAL(38,4)",
    "ts_ntz": "TIMESTAMP",
    "ts": "TIMESTAMPTZ",
}


def staging_select_sql(spec: SourceSpec, where: str | None = None, returned_only: bool = True) -> str:
    """SELECT that stages a raw table in SQL: the same casts and tombstone filter."""
    names = set(spec.returned_names) if returned_only else None
    items = []
    for c in spec.staged_columns:
        if names is not None and c.name not in names:
            continue
        src = "NULL" if c.name in spec.absent else c.raw_name
        items.append(f"CAST({src} AS {_SQL_TYPES[c.type_name]}) AS {c.name}")
    conds = []
    if spec.replicated:
        conds.append(f"{DELETED_COL} = false")
    if where:
        conds.append(where)
    tail = f" WHERE {' AND '.join(conds)}" if conds else ""
    return f"SELECT {', '.join(items)} FROM {spec.raw_table}{tail}"


def staged_cte(spec: SourceSpec, returned_only: bool = False) -> str:
    """``<staged_table> AS (...)``, for composing reference SQL."""
    return f"{spec.staged_table} AS ({staging_select_sql(spec, returned_only=returned_only)})"
