"""Streaming staging: keep tables current from appended raw files.

Every micro-batch writes its own rows to one partition, named after the
batch.  A batch that is replayed after a restart overwrites its partition, so
nothing is lost or doubled.  Readers take the newest row per key by sync time,
however the files were split into batches: a row that arrives late never
replaces a newer one.  Structured Streaming checkpoints the offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from partsmart.functions import standardize as S
from partsmart.operators.survivorship import keep_first
from partsmart.sources.specs import DELETED_COL, INGESTED_AT, SYNC_COL, SourceSpec
from partsmart.sources.staging import stage

BATCH = "batch"
COUNTS_SCHEMA = "dealer_id string, total_oem_count bigint, active_oem_count bigint"


def _newest(updated: str, sync: str) -> list[Column]:
    return [F.col(sync).desc(), F.col(updated).desc_nulls_last()]


def _batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of every micro-batch, with its number."""
    return spark.read.schema(StructType(schema.fields).add(BATCH, "long")).parquet(root)


def _write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")


def _start(
    spark: SparkSession, landing_dir: str, spec: SourceSpec, update: Callable[[DataFrame, int], None], checkpoint_dir: str, max_files: int | None
) -> StreamingQuery:
    """A stream over ``landing_dir`` that processes the files that are there and stops."""
    reader = spark.readStream.schema(spec.raw_schema())
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(update)
    return writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def stream_stage(
    spark: SparkSession, landing_dir: str, spec: SourceSpec, table_root: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Stage the files in ``landing_dir`` into the table at ``table_root``."""
    spark.createDataFrame([], spec.staged_schema()).write.mode("ignore").parquet(f"{table_root}/{BATCH}=-1")  # readable before any batch

    def update(batch: DataFrame, batch_id: int) -> None:
        _write_batch(keep_first(stage(batch, spec), list(spec.key), _newest("updated_at", INGESTED_AT)), table_root, batch_id)

    return _start(spark, landing_dir, spec, update, checkpoint_dir, max_files_per_trigger)


def staged_table(spark: SparkSession, table_root: str, spec: SourceSpec) -> DataFrame:
    """The streamed table: the newest live row per key by sync time, then by update time."""
    rows = _batches(spark, table_root, spec.staged_schema())
    return keep_first(rows, list(spec.key), _newest("updated_at", INGESTED_AT)).select(*spec.returned_names)


def _count_dealers(changes: DataFrame, key: str, dealers: DataFrame) -> DataFrame:
    """OEM counts of some dealers from all enrollment changes so far; NULL counts for dealers that have no enrollment left."""
    keyed = changes.withColumn("dealer_id", S.parent_key("dealerid"))
    ids = keyed.join(dealers, "dealer_id", "left_semi").select(key).distinct()
    newest = keep_first(keyed.join(ids, key, "left_semi"), [key], _newest("updatedonutc", SYNC_COL))
    counts = newest.where(F.col(DELETED_COL) == F.lit(False)).groupBy("dealer_id").agg(
        F.count_distinct("oemid").alias("total_oem_count"),
        F.count_distinct(F.when(F.col("isactive") == F.lit(True), F.col("oemid"))).alias("active_oem_count"),
    )
    return dealers.join(counts, "dealer_id", "left")


def stream_dealer_oem_counts(
    spark: SparkSession,
    landing_dir: str,
    spec: SourceSpec,
    changes_root: str,
    counts_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-dealer OEM counts current while enrollment changes stream in.

    A batch keeps its newest row per enrollment, tombstones included, as those
    must retract earlier rows.  Then it counts again the dealers that its
    enrollments belong to or once belonged to, and writes only these.
    """
    key = spec.columns[0].raw_name
    spark.createDataFrame([], COUNTS_SCHEMA).write.mode("ignore").parquet(f"{counts_root}/{BATCH}=-1")

    def update(batch: DataFrame, batch_id: int) -> None:
        _write_batch(keep_first(batch, [key], _newest("updatedonutc", SYNC_COL)), changes_root, batch_id)
        changes = _batches(spark, changes_root, spec.raw_schema()).where(F.col(BATCH) <= batch_id)
        ids = changes.where(F.col(BATCH) == batch_id).select(key)
        dealers = changes.join(ids, key, "left_semi").where(F.col("dealerid").isNotNull()).select(S.parent_key("dealerid").alias("dealer_id")).distinct()
        _write_batch(_count_dealers(changes, key, dealers), counts_root, batch_id)

    return _start(spark, landing_dir, spec, update, checkpoint_dir, max_files_per_trigger)


def dealer_oem_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """The streamed counts: each dealer's from the newest batch that counted it."""
    schema = spark.createDataFrame([], COUNTS_SCHEMA).schema
    newest = keep_first(_batches(spark, counts_root, schema), ["dealer_id"], [F.col(BATCH).desc()])
    return newest.where("total_oem_count is not null").drop(BATCH)
