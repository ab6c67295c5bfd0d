"""Table-driven state machines, run over each key's events in arrival order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from eventweir.operators.routing import union_by_name
from eventweir.plans.scan import scan
from eventweir.plans.timeline import Timeline
from eventweir.sources.feeds import from_rows

START, ALERT = "start", "alert"
MACHINE, MOVE = "_machine", "_move"
# Definitions are serialized with each task, at 16 bytes per transition. Machines over this limit run in extra passes.
TRANSITIONS_PER_PASS = 1_000_000
# Each key's events are split into chunks (lanes) of this length. Each step is vectorized across all lanes in a batch.
_LANE_SIZE = 128


class Transition(NamedTuple):
    transition_id: int
    machine: str
    from_state: str
    symbol: str
    to_state: str


class StateMachineSet:
    """A set of state machines. Each begins in ``start`` and transitions on its current state and the event's symbol.

    If several transitions match, the one with the lowest ID applies; if none match, the machine resets to ``start``.
    A transition to ``alert`` emits an alert and leaves the state unchanged.
    """

    def __init__(
        self, transitions: Iterable[Transition], per_pass: int = TRANSITIONS_PER_PASS
    ) -> None:
        by_machine: dict[str, dict[tuple[str, str], Transition]] = {}
        for transition in sorted(transitions):
            machine_transitions = by_machine.setdefault(transition.machine, {})
            machine_transitions.setdefault(
                (transition.from_state, transition.symbol), transition
            )
        batches: list[dict[int, list[Transition]]] = [{}]
        batch_size = 0
        for machine_id, name in enumerate(sorted(by_machine)):
            if batch_size and batch_size + len(by_machine[name]) > per_pass:
                batches.append({})
                batch_size = 0
            batches[-1][machine_id] = list(by_machine[name].values())
            batch_size += len(by_machine[name])
        self._passes = [_MachineBatch(batch) for batch in batches]

    @classmethod
    def from_table(cls, transitions: DataFrame) -> StateMachineSet:
        return cls(
            Transition(*row)
            for row in transitions.select(*Transition._fields).toLocalIterator()
        )

    def run(self, events: DataFrame, keys: Sequence[str], symbol_col: str) -> DataFrame:
        """Return the keys, ``seq``, ``MACHINE`` ID and ``MOVE`` (transition index, 0 if none) per event and machine.

        To resume, include each key's last rows from a previous result in ``events``.
        """
        if MOVE not in events.columns:
            events = events.withColumns(
                {MACHINE: lit(None).cast("int"), MOVE: lit(None).cast("long")}
            )
        return union_by_name(
            *(batch.run(events, keys, symbol_col) for batch in self._passes)
        )

    def alerts_in(self, results: DataFrame) -> DataFrame:
        """Extract alerts from the output of ``run``, with the keys, ``seq``, ``machine`` and ``transition_id``."""
        rows = [row for batch in self._passes for row in batch.alerting]
        schema = f"{MACHINE} int, {MOVE} long, machine string, transition_id long"
        return results.join(
            from_rows(results.sparkSession, rows, schema), [MACHINE, MOVE]
        ).drop(MACHINE, MOVE)

    def alerts(
        self, events: DataFrame, keys: Sequence[str], symbol_col: str
    ) -> DataFrame:
        """Run all machines over the events and return their alerts."""
        return self.alerts_in(self.run(events, keys, symbol_col))


class _MachineBatch:
    """State machines with consecutive IDs, compiled into one transition table."""

    def __init__(self, machines: dict[int, list[Transition]]) -> None:
        self._numbers = range(min(machines, default=0), max(machines, default=0) + 1)
        symbols = sorted(
            {
                transition.symbol
                for machine in machines.values()
                for transition in machine
            }
        )
        self._codes = {
            symbol: code * self._numbers.stop for code, symbol in enumerate(symbols, 1)
        }
        table = []
        for machine_id, machine in machines.items():
            states = {START: 0}
            for transition in machine:
                source = states.setdefault(transition.from_state, len(states))
                target = (
                    source
                    if transition.to_state == ALERT
                    else states.setdefault(transition.to_state, len(states))
                )
                table.append(
                    (
                        (self._codes[transition.symbol] + machine_id, source, target),
                        machine_id,
                        transition,
                    )
                )
        table.sort()
        self._moves = _TransitionRecurrence([encoded for encoded, _, _ in table])
        self.alerting = [
            (machine_id, index, transition.machine, transition.transition_id)
            for index, (_, machine_id, transition) in enumerate(table, 1)
            if transition.to_state == ALERT
        ]

    def run(self, events: DataFrame, keys: Sequence[str], symbol_col: str) -> DataFrame:
        first, last = self._numbers[0], self._numbers[-1]
        codes = from_rows(
            events.sparkSession, self._codes.items(), f"{symbol_col} string, _code long"
        )
        machine_ids = when(isnull(MOVE), sequence(lit(first), lit(last))).otherwise(
            array(MACHINE)
        )
        df = events.join(codes, symbol_col, "left").withColumn(
            MACHINE, explode(machine_ids)
        )
        value = coalesce(-1 - col(MOVE), col("_code") + col(MACHINE), lit(0))
        df = df.where(col(MACHINE).between(first, last)).select(
            *keys, "seq", MACHINE, value.alias("_value")
        )
        return scan(
            Timeline.of(df, [*keys, MACHINE], ["seq"]), "_value", self._moves, MOVE
        ).drop("_value")


class _TransitionRecurrence:
    """A recurrence over sorted (value, source, target) transitions that tracks the last one's 1-based index.

    Index 0 means no transition applied and maps to state 0. A negative value ``-1 - n`` restores index ``n``.
    """

    initial = 0

    def __init__(self, transitions: Sequence[tuple[int, int, int]]) -> None:
        values, sources, targets = np.array(transitions, np.int64).reshape(-1, 3).T
        self._state_after = np.append(0, targets)
        self._width = max(sources.max(initial=0), targets.max(initial=0)) + 1
        self._keys = np.append(values * self._width + sources, np.iinfo(np.int64).max)

    def run(
        self, values: np.ndarray, starts: np.ndarray, initial_states: np.ndarray
    ) -> np.ndarray:
        offsets = np.arange(len(values)) - np.repeat(
            starts, np.diff(starts, append=len(values))
        )
        lanes = np.flatnonzero(offsets % _LANE_SIZE == 0)
        transitions = np.zeros(len(lanes), np.int64)
        lengths = np.diff(lanes, append=len(values))
        transitions[offsets[lanes] == 0] = initial_states
        continuing = np.flatnonzero(offsets[lanes])
        for lane, summary in zip(
            continuing,
            self._summaries(
                values[lanes[continuing - 1, None] + np.arange(_LANE_SIZE)]
            ),
        ):
            transitions[lane] = self.skip(transitions[lane - 1], summary)
        result = np.empty(len(values), np.int64)
        for step in range(lengths.max()):
            active = lengths > step
            lanes = lanes[active]
            lengths = lengths[active]
            transitions = transitions[active]
            result[lanes + step] = transitions = self._step(
                self._state_after[transitions], values[lanes + step]
            )
        return result

    def summarize(self, values: np.ndarray) -> np.ndarray:
        """Return the final transition index after processing ``values`` from each possible start state."""
        full_lanes, last_lane = np.split(
            values, [(len(values) - 1) // _LANE_SIZE * _LANE_SIZE]
        )
        (summary,) = self._summaries(last_lane[None])
        for earlier in self._summaries(full_lanes.reshape(-1, _LANE_SIZE))[::-1]:
            summary = self.join(earlier, summary)
        return summary

    def join(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        return self.skip(earlier, later)

    def skip(self, states: np.ndarray, summary: np.ndarray) -> np.ndarray:
        return summary[self._state_after[states]]

    def _step(self, states: np.ndarray, values: np.ndarray) -> np.ndarray:
        keys = values * self._width + states
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            values < 0,
            -1 - values,
            np.where(self._keys[indices] == keys, indices + 1, 0),
        )

    def _summaries(self, lanes: np.ndarray) -> np.ndarray:
        """Summarize each lane by running it from all start states at once."""
        transitions = states = np.tile(np.arange(self._width), (len(lanes), 1))
        for values in lanes.T if len(lanes) else ():
            transitions = self._step(states, values[:, None])
            states = self._state_after[transitions]
        return transitions
