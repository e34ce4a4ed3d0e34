"""Concurrency and repartitioning helpers that improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Caps the repartition factor, so a small table on a large cluster does not produce thousands of small files.
MAX_PARALLELISM = 16


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently, so straggler tasks don't leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ensure_min_partitions(df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition to use idle cores, with at least ``min_partitions`` partitions, ahead of expensive per-row work.

    A DataFrame that already has enough partitions is not shuffled.
    """
    n_partitions = df.rdd.getNumPartitions()
    target_partitions = max(
        min(
            df.sparkSession.sparkContext.defaultParallelism,
            MAX_PARALLELISM * n_partitions,
        ),
        min_partitions,
    )
    return df.repartition(target_partitions) if n_partitions < target_partitions else df
