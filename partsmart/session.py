"""Session settings the warehouse is designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter for correctness or scale:
# - UTC session time zone: replication times are UTC instants.
# - ANSI mode: plain casts raise on bad input instead of returning NULL.
# - Adaptive execution with skew-join splitting: hot organisation keys.
# - TIMESTAMP_MICROS output: written timestamps keep min/max statistics, so
#   an incremental scan's mark filter can skip row groups.
# - Partition sizing: scans split at 256 MB and adaptive execution coalesces
#   shuffle output towards 256 MB partitions, so a task's share of a hot key
#   stays within executor memory; set the initial shuffle partition count
#   for the cluster (spark.sql.adaptive.coalescePartitions.initialPartitionNum).
# - No call sites for column expressions: noting them takes longer than
#   planning these wide tables.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def builder(app_name: str = "partsmart", master: str | None = None) -> SparkSession.Builder:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b
