"""SparkSession setup with the recommended configuration for the jobs."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from formsieve.sources import files

RECOMMENDED_SETTINGS = {
    # Room-to-submission joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full workflow generates more classes than the default codegen cache holds, and evicted ones must be recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression slows down plan construction for wide forms.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Compressed input bytes per shuffle partition. The in-memory size is several times larger.
_INPUT_BYTES_PER_PARTITION = 128 * 2**20

# Above this limit, tracking shuffle blocks costs more than spilling larger partitions.
_MAX_SHUFFLE_PARTITIONS = 200_000


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("formsieve").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_settings(spark: SparkSession, input_paths: Iterable[str]) -> dict[str, str]:
    """Return a shuffle partition setting based on the size of ``input_paths``, with at least one partition per core."""
    estimated_partitions = (
        sum(files.total_bytes(spark, path) for path in input_paths)
        // _INPUT_BYTES_PER_PARTITION
    )
    num_partitions = max(
        min(estimated_partitions, _MAX_SHUFFLE_PARTITIONS),
        spark.sparkContext.defaultParallelism,
    )
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    temp_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in temp_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in temp_settings:
            spark.conf.unset(key)
