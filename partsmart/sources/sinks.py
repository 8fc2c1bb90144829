"""Sinks: where the warehouse writes its tables.

Tables are written as Parquet folders under a shared root.  The root comes
from the session's checkpoint directory (``spark.checkpoint.dir``), which a
cluster points at shared storage; a local session with none set gets a
fresh temporary folder, which is only sound on a single machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by the warehouse."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="partsmart-"))
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder: the warehouse writes its "
                "tables and stream checkpoints there"
            )
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def spread(df: DataFrame) -> DataFrame:
    """Write at least one file per core.

    For narrow plans only (scan, filter, project: staging).  A table staged
    from a handful of small files would otherwise be written as a handful of
    files, and every later scan of it would run on a handful of cores.  A
    scan that already has that many splits (any table at cluster scale) is
    left alone, so no shuffle is added there.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def full_refresh(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a query under a name without storing it."""
    df.createOrReplaceTempView(name)
    return df


class Warehouse:
    """A folder of named Parquet tables.

    ``write`` replaces a table and returns it read back from storage, so
    downstream jobs start from the written files rather than re-running the
    lineage that produced them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new warehouse folder under the shared work root, unique per run."""
        return cls(spark, f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, df: DataFrame, narrow: bool = False) -> DataFrame:
        """Replace a table; ``narrow`` marks a shuffle-free plan whose files may be spread."""
        full_refresh(spread(df) if narrow else df, self.path(table))
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))
