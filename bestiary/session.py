"""SparkSession creation and configuration for the warehouse jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# These settings improve performance and reliability. They do not affect results.
RECOMMENDED_SETTINGS = {
    # Joins rely on adaptive query execution (AQE) to broadcast small inputs and split skewed partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join instead of a sort-merge join when runtime partition sizes are within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Share the codegen cache. Each streaming query has its own session and would otherwise recompile the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The web UI is disabled, so skip recording call sites and detailed plans for every operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    # Load timestamps use the session time zone.
    "spark.sql.session.timeZone": "UTC",
}

# For stages that parse shuffled JSON: the default 1 MB minimum partition size is too large for compressed documents.
SMALL_TASK_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"}

# For stages that should favor fewer output files over parallelism.
LARGE_FILE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"
}

# For stages that hash or sort link rows, which compress to a few bytes each but take about 100 bytes in memory.
_NARROW_ROW_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
}

# Target number of narrow rows per hash or sort task.
TASK_ROWS = 500_000

# By default, Spark rejects a whole file on a duplicate JSON key, and its Parquet writer stores 9.0 as the integer 9.
EXACT_VARIANT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.inferShreddingSchema": "false",
}

# Number of active contexts using each temporary setting, keyed by session and setting name.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when using ``spark-submit``, which sets its own."""
    builder = SparkSession.builder.appName("bestiary").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that the user has explicitly set on the session."""
    with _setting_ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def exact_variants(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the VARIANT settings that staging requires, raising if the session config conflicts."""
    with lent_settings(spark, EXACT_VARIANT_SETTINGS):
        for key, value in EXACT_VARIANT_SETTINGS.items():
            if spark.conf.get(key).lower() != value:
                raise RuntimeError(
                    f"staged documents would be altered; unset {key} or set it to {value}"
                )
        yield


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core instead of one per path."""
    cores = str(spark.sparkContext.defaultParallelism)
    return lent_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    )


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed at :data:`TASK_ROWS` rows per task, with at least one task per core."""
    return max(-(-row_count // TASK_ROWS), spark.sparkContext.defaultParallelism)


def limit_task_size(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily scale the partition count for about ``row_count`` narrow rows, keeping task size bounded."""
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_task_count(spark, row_count),
    )
    shuffle_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }
    return lent_settings(spark, _NARROW_ROW_SETTINGS | shuffle_settings)
