"""Session settings sized for the data a job reads.

Spark's default of 200 shuffle partitions suits a few gigabytes. For large
landing zones the partition count must grow with the input so that each
shuffle partition fits in executor memory; adaptive execution then coalesces
small partitions and splits skewed ones at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024
SHUFFLED_SHARE = 0.2  # of the input's bytes: jobs shuffle a few columns, not whole rows
MAX_PARTITIONS = 20_000  # with as many map tasks, more blocks than this makes are too many to track


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES,
                           minimum: int = 8) -> int:
    """Shuffle partitions of about ``target_bytes`` each; larger ones beyond ``MAX_PARTITIONS``."""
    return min(MAX_PARTITIONS, max(minimum, math.ceil(input_bytes * SHUFFLED_SHARE / target_bytes)))


def recommended_conf(input_bytes: int) -> dict[str, str]:
    """Settings for jobs over ``input_bytes`` of landed data."""
    parts = shuffle_partitions_for(input_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
    }


def tune(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Applies :func:`recommended_conf` to a running session and returns it."""
    conf = recommended_conf(input_bytes)
    for key, value in conf.items():
        spark.conf.set(key, value)
    return conf
