"""Session settings for large runs.

The jobs declare plans only; how wide the shuffles are and how skew is
handled is left to adaptive execution, given sizes that fit the data:

* shuffles start wide (one partition per ``target_partition_bytes`` of
  input) and adaptive execution coalesces them to that advisory size;
* skewed join partitions, such as the files or requests of a very busy
  aircraft, are split when they exceed five times the median, also where
  the split costs an extra shuffle before the aggregation that follows
  (the per-file aggregation right after the header join is such a case);
* scans read splits of ``target_partition_bytes``;
* streaming state lives in RocksDB, off the JVM heap, so the per-file
  state of many files in flight does not pressure executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MiB = 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_partition_bytes: int = 256 * MiB,
                           minimum: int = 200) -> int:
    """Initial shuffle width for ``input_bytes`` of input."""
    return max(minimum, -(-input_bytes // target_partition_bytes))


def configure_for_scale(spark: SparkSession, input_bytes: int | None = None,
                        target_partition_bytes: int = 256 * MiB) -> dict[str, str]:
    """Apply the adaptive-execution settings above; returns what was set."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if input_bytes is not None:
        settings["spark.sql.shuffle.partitions"] = str(
            shuffle_partitions_for(input_bytes, target_partition_bytes)
        )
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
