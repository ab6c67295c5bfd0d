"""Skew-aware window computations that stay parallel when one key holds much of the data.

``Window.partitionBy(key).orderBy(...)`` sends all rows of a key to one task. A ``Timeline`` first range-partitions
each hot key into consecutive slices, runs the window per slice, and propagates only what the computation needs
across slice boundaries: a partial aggregate, or a few adjacent rows. Other keys are not sliced, and without hot
keys the plan is just the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from eventweir.plans.search import with_count_at_most
from eventweir.plans.skew import (
    MAX_SLICE_ROWS,
    MAX_SLICES,
    estimate_rows,
    sample_for_skew,
)

SLICE = "_slice"
HOT_KEY = "_hot_key"


@dataclass(frozen=True)
class Fold:
    """An aggregate of ``value`` whose partial results can be re-aggregated. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> Fold:
    return Fold(value, F.sum, lambda left, right: coalesce(left + right, left, right))


def lowest(value: Column) -> Fold:
    return Fold(value, F.min, least)


def max_fold(value: Column) -> Fold:
    return Fold(value, F.max, greatest)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, with hot keys split into slices.

    ``frame`` has two extra columns. ``SLICE`` is 0 for unsliced keys. A hot key's slices have consecutive
    IDs, with a gap before the next key's. In a sliced timeline ``HOT_KEY`` is the ID of the key's first
    slice, or null if the key is unsliced.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool
    reach: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        reach: int = 1,
        cut_before: Column | None = None,
        like: DataFrame | None = None,
        max_slice_rows: int = MAX_SLICE_ROWS,
    ) -> Timeline:
        """Build a timeline of ``df`` ordered by ``order`` within ``keys``, or globally if ``keys`` is empty.

        ``df`` is sampled eagerly, and scanned several times if it has hot keys, so materialize an input that is
        expensive or non-deterministic. ``like`` is a cheaper DataFrame with the same keys and order to sample instead.

        ``reach`` is the maximum absolute offset that ``neighbours`` accepts. With ``cut_before``, only rows
        that meet this condition can start a key's second or later slice. A lower ``max_slice_rows`` produces
        smaller slices and treats more keys as hot.
        """
        key = struct(*keys or [lit(0).alias("all")])
        position = struct(*order)
        can_start_slice = lit(True) if cut_before is None else cut_before
        sample_source = df if like is None else like
        positions = sample_source.select(
            key.alias("_key"), when(can_start_slice, position).alias("position")
        )
        boundaries = _choose_slice_boundaries(
            positions, estimate_rows(positions), reach, max_slice_rows
        )
        if boundaries is None:
            return cls(df.withColumn(SLICE, lit(0)), keys, order, False, reach)

        boundary_counts = pc.list_value_length(boundaries["_cuts"]).to_numpy()
        first_slice_ids = (
            np.cumsum(boundary_counts + 2, dtype=np.int32) - boundary_counts
        )
        boundaries_df = df.sparkSession.createDataFrame(
            boundaries.append_column(HOT_KEY, pa.array(first_slice_ids))
        )
        if keys:
            frame = df.join(broadcast(boundaries_df), key == col("_key"), "left")
        else:
            frame = df.withColumns(
                {
                    name: boundaries_df.select(name).scalar()
                    for name in ("_cuts", HOT_KEY)
                }
            )
        frame = with_count_at_most(
            frame, "_passed", "_cuts", position, int(boundary_counts.max())
        )
        slice_id = coalesce(col(HOT_KEY) + col("_passed"), lit(0))
        return cls(
            frame.select(*df.columns, HOT_KEY, slice_id.alias(SLICE)),
            keys,
            order,
            True,
            reach,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with any added columns, without the internal slice columns."""
        return self.frame.drop(SLICE, HOT_KEY)

    @property
    def hot_rows(self) -> DataFrame:
        return self.frame.where(col(HOT_KEY).isNotNull()) if self.keys else self.frame

    @property
    def groups(self) -> list[str]:
        """The partition columns that identify a slice or an unsliced key."""
        # SLICE determines HOT_KEY, but partitioning by both lets the hot-row filter be pushed down below a window.
        return [*self.keys, SLICE, HOT_KEY] if self.is_sliced else list(self.keys)

    def within_slice(self, backwards: bool = False) -> WindowSpec:
        """Return the ordered window spec over one slice or one unsliced key."""
        return Window.partitionBy(*self.groups).orderBy(
            *map(desc if backwards else asc, self.order)
        )

    def shuffled(self) -> Timeline:
        """Repartition by slice, so that later steps that need the same columns reuse this shuffle and its input."""
        return (
            replace(self, frame=self.frame.repartition(*self.groups))
            if self.is_sliced
            else self
        )

    def with_columns(self, columns: Mapping[str, Column]) -> Timeline:
        return replace(self, frame=self.frame.withColumns(dict(columns)))

    def where(self, condition: Column) -> Timeline:
        """Filter rows. This may empty a slice, so ``neighbours`` cannot be called afterwards."""
        return replace(self, frame=self.frame.where(condition), reach=0)

    def running(
        self, folds: Mapping[str, Fold], inclusive: bool = True, backwards: bool = False
    ) -> Timeline:
        """Add each fold as a running aggregate over the key's preceding rows, or following rows if ``backwards``.

        The current row is included if ``inclusive``.
        """
        window = self.within_slice(backwards).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        partial = self.with_columns(
            {
                name: fold.aggregate(fold.value).over(window)
                for name, fold in folds.items()
            }
        )
        if not self.is_sliced:
            return partial
        combined = {
            name: fold.combine(col("_carried")[name], col(name))
            for name, fold in folds.items()
        }
        frame = partial.frame.join(
            broadcast(self._carried_into_slices(folds, backwards)), SLICE, "left"
        )
        return replace(self, frame=frame.withColumns(combined).drop("_carried"))

    def neighbours(self, columns: Mapping[str, tuple[Column, int]]) -> Timeline:
        """Add a lag or lead column within the key for each ``name: (value, offset)``.

        Offset -1 is the previous row and 1 the next. The order must be unique within a key.
        """
        offsets = [offset for _, offset in columns.values()]
        if max(map(abs, offsets)) > self.reach:
            raise ValueError(
                f"offsets {offsets} go beyond this timeline's reach of {self.reach}"
            )
        window = self.within_slice()
        shifted = {
            name: lag(value, -offset).over(window)
            for name, (value, offset) in columns.items()
        }
        if not self.is_sliced:
            return self.with_columns(shifted)
        slice_size = count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        frame = self.frame.withColumns(
            {**shifted, "_place": row_number().over(window), "_size": slice_size}
        )
        for side, rows_on_side in (
            (-1, expr("_place - 1")),
            (1, expr("int(_size - _place)")),
        ):
            lookups = {
                name: (value, abs(offset))
                for name, (value, offset) in columns.items()
                if offset * side > 0
            }
            if lookups:
                cross_slice_values = {
                    name: coalesce(
                        get("_edge", distance - rows_on_side - 1)[name], name
                    )
                    for name, (_, distance) in lookups.items()
                }
                edges = broadcast(self._adjoining_edges(lookups, side))
                frame = frame.join(
                    edges, col(SLICE) + side == col("_adjoining"), "left"
                )
                frame = frame.withColumns(cross_slice_values).drop(
                    "_adjoining", "_edge"
                )
        return replace(self, frame=frame.drop("_place", "_size"))

    def _carried_into_slices(
        self, folds: Mapping[str, Fold], backwards: bool
    ) -> DataFrame:
        """Return one row per slice (at most ``MAX_SLICES``) with the aggregates over the key's preceding slices."""
        per_slice = self.hot_rows.groupBy(HOT_KEY, SLICE).agg(
            *(fold.aggregate(fold.value).alias(name) for name, fold in folds.items())
        )
        window = Window.partitionBy(HOT_KEY).orderBy(
            desc(SLICE) if backwards else asc(SLICE)
        )
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = (
            fold.aggregate(col(name)).over(preceding).alias(name)
            for name, fold in folds.items()
        )
        return per_slice.select(SLICE, struct(*prefix_aggs).alias("_carried"))

    def _adjoining_edges(
        self, lookups: Mapping[str, tuple[Column, int]], side: int
    ) -> DataFrame:
        """Return one row per slice with ``_edge``: the boundary values that an adjacent slice needs for lag
        (``side`` -1) or lead (``side`` 1) lookups, nearest first."""
        values = (value.alias(name) for name, (value, _) in lookups.items())
        rank = row_number().over(self.within_slice(backwards=side < 0))
        max_distance = max(distance for _, distance in lookups.values())
        edge_rows = self.hot_rows.withColumn("_rank", rank).where(
            col("_rank") <= max_distance
        )
        edge = sort_array(collect_list(struct("_rank", *values)))
        return edge_rows.groupBy(col(SLICE).alias("_adjoining")).agg(
            edge.alias("_edge")
        )


def _choose_slice_boundaries(
    positions: DataFrame,
    total_rows: int,
    min_slice_rows: int,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> pa.Table | None:
    """Return the sorted start positions of each hot key's slices after the first, or None if no key is hot.

    Boundaries are sampled rows, so every slice but a key's last has at least ``min_slice_rows`` rows. There are at
    most ``MAX_SLICES`` boundaries. They are collected to the driver so that slicing is deterministic on task retries.
    """
    sample = sample_for_skew(positions, total_rows, min_slice_rows, max_slice_rows)
    if sample is None:
        return None
    per_key = sample.rows.groupBy("_key").agg(collect_list("position").alias("sampled"))
    split_points = F.filter(
        sort_array("sampled"),
        lambda _, index: (index > 0) & (index % sample.per_slice == 0),
    )
    boundaries_df = per_key.where(size("sampled") > sample.hot_above).select(
        "_key", posexplode(split_points)
    )
    boundaries = (
        boundaries_df.orderBy("_key", "pos")
        .limit(MAX_SLICES + 1)
        .toArrow()
        .combine_chunks()
    )
    if boundaries.num_rows > MAX_SLICES:
        return _choose_slice_boundaries(
            positions,
            max(positions.count(), 2 * total_rows),
            min_slice_rows,
            max_slice_rows,
        )
    if not boundaries.num_rows:
        return None
    key_offsets = np.flatnonzero(boundaries["pos"].to_numpy() == 0)
    boundary_lists = pa.ListArray.from_arrays(
        np.append(key_offsets, boundaries.num_rows), boundaries["col"].chunk(0)
    )
    return pa.table(
        {"_key": boundaries["_key"].take(key_offsets), "_cuts": boundary_lists}
    )
