"""User-defined Python aggregations per key and window of a table. Prefer ``window_agg`` when SQL is sufficient."""

from __future__ import annotations

import itertools
import math
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    struct,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventweir.functions.time import Duration, millis, time_window
from eventweir.plans.skew import estimate_rows, estimate_task_count

_RESULTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class RowMeasure:
    """An incremental aggregation over rows in arbitrary order. ``finish`` returns one value per ``schema`` field."""

    schema: str
    start: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple] = lambda accumulator: (accumulator,)


@dataclass(frozen=True)
class WindowRows:
    """A group's rows from ``start`` to ``end`` (epoch milliseconds). ``counted`` holds (distinct row, count) pairs."""

    start: int
    end: int
    counted: Iterable[tuple[Any, int]]

    def __iter__(self) -> Iterator:
        return itertools.chain.from_iterable(
            itertools.starmap(itertools.repeat, self.counted)
        )


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregation that receives all of a group's rows and returns one value per ``schema`` field."""

    schema: str
    compute: Callable[[WindowRows], tuple]


@dataclass(frozen=True)
class PartialAggregation:
    """A two-phase aggregation that splits every group, regardless of size, into up to ``parts`` buckets.

    Rows are bucketed by the hash of column ``by``, and ``merge`` maps each output field to the aggregate that combines
    its partial results. For example, to count distinct users, bucket by user and sum the partial counts.
    """

    by: str
    merge: Mapping[str, Callable[[str], Column]]
    parts: int = 64


def window_apply(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    measures: Sequence[RowMeasure | WindowMeasure],
    size: Duration,
    slide: Duration | None = None,
    divisible: PartialAggregation | None = None,
) -> DataFrame:
    """Compute all measures per key and window. Measures receive rows as named tuples of ``columns``.

    The number of tasks scales with the size of ``df``. Each task collapses duplicate rows into counts, then streams
    its groups through Python sequentially. Without ``divisible``, each group is processed by a single task. With a
    ``WindowMeasure``, the group's distinct rows must fit in that task's memory.
    """
    group_cols = [*keys, "_start"]
    windowed = df.select(
        *keys, time_window(size, slide), struct(*columns).alias("_row")
    )
    windowed = windowed.select(
        *keys, unix_millis("window.start").alias("_start"), "_row"
    )
    num_tasks = estimate_task_count(
        df.sparkSession,
        estimate_rows(df) * math.ceil(millis(size) / millis(slide or size)),
    )
    if divisible:
        bucket = pmod(F.hash(f"_row.{divisible.by}"), lit(divisible.parts))
        partials = _apply_measures(
            windowed.withColumn("_part", bucket), measures, millis(size), num_tasks
        ).repartition(num_tasks, *group_cols)
        result = partials.groupBy(*group_cols).agg(
            *(merge(name).alias(name) for name, merge in divisible.merge.items())
        )
    else:
        result = _apply_measures(windowed, measures, millis(size), num_tasks)
    return result.select(
        *keys,
        timestamp_millis("_start").alias("window_start"),
        timestamp_millis(col("_start") + millis(size)).alias("window_end"),
        *_output_schema(measures).names,
    )


def _apply_measures(
    df: DataFrame,
    measures: Sequence[RowMeasure | WindowMeasure],
    size: int,
    num_tasks: int,
) -> DataFrame:
    """Apply the measures to the struct ``_row``, grouped by all other columns."""
    group_cols = df.drop("_row").columns
    start_idx = group_cols.index("_start")
    fields = df.schema["_row"].dataType.names
    schema = StructType([*df.select(*group_cols).schema, *_output_schema(measures)])
    arrow_schema = to_arrow_schema(schema)

    def evaluate_group(key: tuple, rows: Iterable[tuple]) -> tuple:
        return key + _evaluate_measures(
            measures,
            WindowRows(
                key[start_idx], key[start_idx] + size, map(itemgetter(1, 2), rows)
            ),
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        make_row = namedtuple("Event", fields)._make
        keyed_rows = itertools.chain.from_iterable(
            zip(
                _columns_to_tuples(batch.select(group_cols).columns),
                map(make_row, _columns_to_tuples(batch["_row"].flatten())),
                batch["_copies"].to_pylist(),
            )
            for batch in batches
        )
        results = itertools.starmap(
            evaluate_group, itertools.groupby(keyed_rows, itemgetter(0))
        )
        while chunk := list(itertools.islice(results, _RESULTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    # Counting before the shuffle would hold nearly every row of an input file in memory, once for each of its windows.
    row_counts = (
        df.repartition(num_tasks, *group_cols)
        .groupBy(*group_cols, "_row")
        .agg(count("*").alias("_copies"))
    )
    return row_counts.sortWithinPartitions(*group_cols).mapInArrow(
        process_partition, schema
    )


def _evaluate_measures(
    measures: Sequence[RowMeasure | WindowMeasure], rows: WindowRows
) -> tuple:
    """Evaluate all measures for one group, buffering its rows in memory only if a ``WindowMeasure`` needs them."""
    row_measures = {
        index: measure
        for index, measure in enumerate(measures)
        if isinstance(measure, RowMeasure)
    }
    if len(row_measures) < len(measures):
        rows = WindowRows(rows.start, rows.end, list(rows.counted))
    accumulators = {index: measure.start() for index, measure in row_measures.items()}
    for row in rows:
        for index, measure in row_measures.items():
            accumulators[index] = measure.add(accumulators[index], row)
    values: tuple = ()
    for index, measure in enumerate(measures):
        values += (
            measure.finish(accumulators[index])
            if index in row_measures
            else measure.compute(rows)
        )
    return values


def _columns_to_tuples(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns))


def _output_schema(measures: Sequence[RowMeasure | WindowMeasure]) -> StructType:
    return StructType.fromDDL(", ".join(measure.schema for measure in measures))
