"""Intermediate tables of a job, written to the shared work folder.

A written table cuts the lineage: when an executor is lost, later steps read
the files again instead of repeating the work before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from partsmart.sources.sinks import Warehouse


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back from there."""
    return Warehouse.create(df.sparkSession, name).write(name, df)


def table(spark, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
