"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# An autoscaling cluster reports very few cores while it is idle.
MIN_PARALLELISM = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession whose time zone defaults to UTC. The library also works with any other session."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Long-running and iterative jobs would otherwise accumulate unreferenced checkpoints.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # With isolation, each streaming query start gets its own class loader and recompiles its generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every column expression slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("eventweir").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the target number of parallel tasks."""
    return max(spark.sparkContext.defaultParallelism, MIN_PARALLELISM)


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
