"""Pattern matching over each key's events, in event-time order with ``seq`` breaking ties.

Matched events are returned as structs of their whole rows. Rows with a null ``ts`` are excluded, and null
conditions are treated as false.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, when

from eventweir.functions.time import Duration, millis, millis_between
from eventweir.plans.timeline import Timeline, lowest


class PatternStep(NamedTuple):
    """A pattern step that matches ``times`` consecutive events satisfying ``condition``."""

    condition: Column
    times: int = 1


def match_sequence(
    df: DataFrame, keys: Sequence[str], steps: Mapping[str, Column]
) -> DataFrame:
    """Find all sequences of consecutive events that satisfy the named conditions in order. Matches may overlap.

    Returns one row per match, with the keys and one event column named after each step.
    """
    conditions = array(*steps.values())
    events = df.dropna(subset="ts").select(
        *keys, "ts", "seq", _event(df, keys).alias("_event"), conditions.alias("_meets")
    )
    last_index = len(steps) - 1
    step_lags = {
        name: (when(col("_meets")[index], col("_event")), index - last_index)
        for index, name in enumerate(steps)
    }
    candidates = (
        Timeline.of(events, keys, ["ts", "seq"], reach=max(last_index, 1))
        .neighbours(step_lags)
        .rows
    )
    return candidates.dropna(subset=list(steps)).select(*keys, *steps)


def match_pattern(
    df: DataFrame, keys: Sequence[str], steps: Mapping[str, PatternStep]
) -> DataFrame:
    """Match events like ``match_sequence``, allowing steps to repeat.

    Returns one row per match, with the keys, the last event's ``ts`` and ``seq``, and an array of events per step.
    """
    if not steps or min(step.times for step in steps.values()) < 1:
        raise ValueError("a pattern needs a step, and a step at least one event")
    step_aliases = {
        name: [f"{name}_{index}" for index in range(step.times)]
        for name, step in steps.items()
    }
    conditions = {
        alias: steps[name].condition for name in steps for alias in step_aliases[name]
    }
    last_alias = list(conditions)[-1]
    step_arrays = (
        array(*aliases).alias(name) for name, aliases in step_aliases.items()
    )
    return match_sequence(df, keys, conditions).select(
        *keys, f"{last_alias}.ts", f"{last_alias}.seq", *step_arrays
    )


def match_repeated(
    df: DataFrame, keys: Sequence[str], condition: Column, times: int
) -> DataFrame:
    """Return the keys and ``events`` array for every run of ``times`` consecutive events satisfying ``condition``."""
    return match_pattern(df, keys, {"events": PatternStep(condition, times)}).select(
        *keys, "events"
    )


def followed_by(
    df: DataFrame, keys: Sequence[str], first: Column, then: Column, within: Duration
) -> DataFrame:
    """Match each event satisfying ``first`` to the next event with the same key satisfying ``then``.

    Returns one row per start event: the keys, ``first``, ``then`` (null if none follows) and ``in_time``, which is
    true if the gap is strictly less than ``within`` and false on timeout. The two events need not be consecutive,
    and one event may match several start events.
    """
    event = _event(df, keys)
    match_cols = when(first, event).alias("first"), when(then, event).alias("_answer")
    candidates = (
        df.dropna(subset="ts")
        .where(first | then)
        .select(*keys, "ts", "seq", *match_cols)
    )
    timeline = Timeline.of(candidates, keys, ["ts", "seq"])
    with_next = timeline.running(
        {"then": lowest(col("_answer"))}, inclusive=False, backwards=True
    ).rows
    in_time = (millis_between("first.ts", "then.ts") < millis(within)).eqNullSafe(True)
    return with_next.dropna(subset="first").select(
        *keys, "first", "then", in_time.alias("in_time")
    )


def _event(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a struct of the non-key columns that sorts by ``ts``, then ``seq``."""
    return struct("ts", "seq", *df.drop("ts", "seq", *keys).columns)
