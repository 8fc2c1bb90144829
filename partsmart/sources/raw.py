"""Reading raw replicated tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from partsmart.sources.specs import SPECS_BY_RAW, VIN_PATTERN_SCHEMA, SourceSpec


def table_path(location: str, table: str) -> str:
    """Path of one raw table inside a folder of Parquet tables."""
    return os.path.join(location, f"{table}.parquet")


def source_scan(spark: SparkSession, location: str, spec: SourceSpec) -> DataFrame:
    """Read a raw table with the schema its spec declares.

    Declaring the schema skips inference and reads only the columns staging
    needs; any filter applied later is pushed into the Parquet scan.
    """
    return spark.read.schema(spec.raw_schema()).parquet(table_path(location, spec.raw_table))


def read_raw(spark: SparkSession, location: str, raw_table: str) -> DataFrame:
    return source_scan(spark, location, SPECS_BY_RAW[raw_table])


def read_vin_patterns(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(VIN_PATTERN_SCHEMA).parquet(table_path(location, "vin_pattern"))
