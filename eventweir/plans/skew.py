"""Task sizing, hot key detection and skewed joins.

Sampling only affects how work is partitioned. Results never depend on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from eventweir.session import parallelism

SLICE_ROWS_SETTING = "spark.eventweir.sliceRows"
MIN_SLICE_ROWS = 500
MAX_SLICE_ROWS = 1_000_000
# Maximum slices per table, regardless of its size. Bounds all per-slice data that is collected or broadcast.
MAX_SLICES = 65_536
# Slices per task when a table is evenly distributed. A key with more rows than these slices hold is a hot key.
SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 32
# Approximate size of one event in Parquet.
_STORED_ROW_BYTES = 16

TASK_ROWS_SETTING = "spark.eventweir.taskRows"
TASK_ROWS = 500_000
# A task with less than this fraction of the target row count is not worth the scheduling overhead.
_MIN_SHARE = 0.01


@dataclass(frozen=True)
class Sample:
    """A sample in which every ``per_slice`` rows represent one slice of the full table."""

    rows: DataFrame
    per_slice: int

    @property
    def hot_above(self) -> int:
        """The sampled row count above which a key is considered hot."""
        return self.per_slice * SLICES_PER_TASK


def estimate_rows(df: DataFrame) -> int:
    """Estimate the row count from file sizes if ``df`` reads only from files; otherwise count the rows."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    if any(
        source.nodeName() not in ("LogicalRelation", "LocalRelation")
        for source in sources
    ):
        return df.count()
    return (
        sum(int(str(source.computeStats().sizeInBytes())) for source in sources)
        // _STORED_ROW_BYTES
    )


def estimate_task_count(spark: SparkSession, num_rows: float) -> int:
    """Estimate the tasks needed to sort or group ``num_rows`` rows while keeping per-task memory bounded.

    AQE coalesces an aggregate's partitions but never splits them. Large inputs get a multiple of the core count.
    """
    ideal_tasks = num_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    cores = parallelism(spark)
    return max(
        min(
            math.ceil(ideal_tasks / cores) * cores, math.ceil(ideal_tasks / _MIN_SHARE)
        ),
        1,
    )


def sample_for_skew(
    df: DataFrame,
    num_rows: int,
    min_per_slice: int = 1,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> Sample | None:
    """Sample ``df``, which has about ``num_rows`` rows, or return None if it is too small to have a hot key.

    The slice size is derived from the row count and cluster parallelism, unless ``spark.eventweir.sliceRows`` is set.
    """
    spark = df.sparkSession
    default_slice_rows = min(
        max(num_rows // (parallelism(spark) * SLICES_PER_TASK), MIN_SLICE_ROWS),
        max_slice_rows,
    )
    target_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(default_slice_rows)))
    slice_rows = max(target_slice_rows, math.ceil(num_rows / MAX_SLICES), min_per_slice)
    if num_rows <= slice_rows * SLICES_PER_TASK:
        return None
    samples_per_slice = min(max(SAMPLES_PER_SLICE, min_per_slice), slice_rows)
    return Sample(df.sample(samples_per_slice / slice_rows, seed=0), samples_per_slice)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which must have at most one row per join key.

    AQE splits a join's skewed partitions, but not if an aggregate just before or after it shares its
    partitioning, as when totals are joined back to their rows. Wrapping the join key in a struct prevents that.
    """
    keyed_df = (
        lookup_df.dropna(subset=list(on))
        .withColumn("_looked_up", struct(*on))
        .drop(*on)
    )
    return (
        df.withColumn("_looked_up", struct(*on))
        .join(keyed_df, "_looked_up", how)
        .drop("_looked_up")
    )
