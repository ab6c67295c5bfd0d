"""Streaming adapters for the batch operators, each defining the state it keeps between micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    rank,
    sort_array,
    struct,
    unix_millis,
    when,
)

from eventweir.functions.time import Duration, floor_time, millis, shift_time
from eventweir.operators.lateness import window_closing_report
from eventweir.operators.machines import StateMachineSet
from eventweir.operators.patterns import PatternStep, match_pattern
from eventweir.operators.reconcile import reconcile
from eventweir.operators.rules import match_rules
from eventweir.operators.running import running, versions_to_changelog
from eventweir.operators.sql import GroupedQuery
from eventweir.operators.timers import periodic_counts
from eventweir.plans.skew import estimate_rows, join_lookup, estimate_task_count
from eventweir.plans.timeline import SLICE, Fold
from eventweir.streaming.clocks import WatermarkProgress


@dataclass(frozen=True)
class PatternMatchOperator:
    """Streaming ``match_pattern``. Retains each key's most recent rows that could still start a match."""

    keys: Sequence[str]
    steps: Mapping[str, PatternStep]

    def evaluate(self, df: DataFrame) -> DataFrame:
        return match_pattern(df, self.keys, self.steps)

    def summarize(self, df: DataFrame, results: DataFrame) -> DataFrame:
        pattern_length = sum(step.times for step in self.steps.values())
        return _get_latest_rows(
            df, self.keys, [col("ts"), col("seq")], max(pattern_length - 1, 1)
        )


@dataclass(frozen=True)
class ReconciliationOperator:
    """Streaming ``reconcile``. Retains the input rows of results starting within ``tolerance`` of a key's last row."""

    keys: Sequence[str]
    feeds: tuple[str, str]
    tolerance: Duration

    @property
    def due(self) -> Column:
        """The time a result becomes final: a matched pair's later timestamp, or an unmatched row's timeout."""
        left_ts, right_ts = (col(feed)["ts"] for feed in self.feeds)
        is_unmatched = left_ts.isNull() | right_ts.isNull()
        return when(
            is_unmatched, shift_time(coalesce(left_ts, right_ts), self.tolerance)
        ).otherwise(greatest(left_ts, right_ts))

    def evaluate(self, df: DataFrame) -> DataFrame:
        return reconcile(df, self.keys, self.feeds, self.tolerance)

    def summarize(self, df: DataFrame, results: DataFrame) -> DataFrame:
        first_ts = least(*(f"{feed}.ts" for feed in self.feeds))
        latest_df = df.groupBy(*self.keys).agg(F.max("ts").alias("_latest"))
        recent_df = join_lookup(results, latest_df, self.keys).where(
            shift_time(first_ts, self.tolerance) >= col("_latest")
        )
        return recent_df.select(inline(array_compact(array(*self.feeds))))


@dataclass(frozen=True)
class PeriodicCountOperator:
    """Streaming ``periodic_counts``. Retains one row per key, weighted by the key's cumulative count."""

    keys: Sequence[str]
    period: Duration

    def evaluate(self, df: DataFrame) -> DataFrame:
        return periodic_counts(df, self.keys, self.period, weight=_weight(df))

    def summarize(self, df: DataFrame, results: DataFrame) -> DataFrame:
        # Reuse the timestamp of the row that set the key's last report timer, so the summary restores that timer.
        timer_start_ts = shift_time(F.max("report_ts"), -millis(self.period))
        return results.groupBy(*self.keys).agg(
            timer_start_ts.alias("ts"), F.max("cnt").alias("_weight")
        )


@dataclass(frozen=True)
class RunningAggregateOperator:
    """Streaming ``running``. Retains each key's running aggregates in a row with a null ``seq``."""

    keys: Sequence[str]
    folds: Mapping[str, Fold]

    def evaluate(self, df: DataFrame) -> DataFrame:
        folds = {f"_{name}": fold for name, fold in self._resumed(df).items()}
        return (
            running(df, self.keys, folds)
            .drop(*self.folds)
            .withColumnsRenamed(dict(zip(folds, self.folds)))
        )

    def summarize(self, df: DataFrame, results: DataFrame | None = None) -> DataFrame:
        folds = self._resumed(df).items()
        return df.groupBy(*self.keys).agg(
            *(fold.aggregate(fold.value).alias(name) for name, fold in folds)
        )

    def _resumed(self, df: DataFrame) -> Mapping[str, Fold]:
        """Return folds that resume from the accumulated values in any summary rows."""
        if not set(self.folds) <= set(df.columns):
            return self.folds
        return {
            name: Fold(
                when(isnull("seq"), col(name)).otherwise(fold.value),
                fold.aggregate,
                fold.combine,
            )
            for name, fold in self.folds.items()
        }


@dataclass(frozen=True)
class RuleMatchOperator:
    """Streaming ``match_rules``. Reloads the rules for every batch and retains each user's latest action."""

    read_rules: Callable[[], DataFrame]
    keys: Sequence[str] = ("user_id",)

    def evaluate(self, df: DataFrame) -> DataFrame:
        return match_rules(df, self.read_rules())

    def summarize(self, df: DataFrame, results: DataFrame) -> DataFrame:
        return _get_latest_rows(df, self.keys, [col("seq")])


@dataclass(frozen=True)
class StateMachineOperator:
    """Streaming ``StateMachineSet.run``. Retains each state machine's latest transition per key."""

    machines: StateMachineSet
    keys: Sequence[str]
    symbol: str

    def evaluate(self, df: DataFrame) -> DataFrame:
        return self.machines.run(df, self.keys, self.symbol)

    def summarize(self, df: DataFrame, results: DataFrame) -> DataFrame:
        return _get_latest_rows(results, self.keys, [col("seq")])


@dataclass(frozen=True)
class QueryChangelogOperator:
    """Emits a grouped query's changelog after each load (rows sharing a ``ts``). Retains each key's latest result.

    If ``may_begin`` is set (see ``GroupedQuery.in_arrival_order``), hot keys are pre-aggregated in slices. A result
    can be as large as all of its key's values, so a key's versions are never collected together: each is compared
    only with the previous one.
    """

    query: GroupedQuery
    may_begin: Column | None = None

    @property
    def keys(self) -> Sequence[str]:
        return [self.query.key]

    def evaluate(self, df: DataFrame) -> DataFrame:
        key = self.query.key
        value = self.query.value
        order_cols = ["ts", "seq"]
        num_tasks = self._tasks(df)
        if self.may_begin is not None:
            df = self.query.condensed(df, self.may_begin)
            order_cols = ["ts", SLICE, "seq"]
        # A key has few loads per batch. Each row contributes to its own load and to all later ones.
        load_timestamps = sort_array(collect_set("ts").over(Window.partitionBy(key)))
        df = df.repartition(num_tasks, key).withColumn("_loads", load_timestamps)
        exploded_df = df.select(
            "*", posexplode("_loads").alias("_number", "_load")
        ).where("ts <= _load")
        version_key = struct(
            key,
            col("_load").alias("ts"),
            get("_loads", col("_number") + 1).alias("_next"),
        )
        versions = self.query.over(
            exploded_df, version_key, struct(*order_cols), num_tasks
        ).select(f"{key}.*", value)
        version_pairs = versions.withColumn(
            "_load", explode(array("ts", "_next"))
        ).dropna(subset="_load")
        changelog = versions_to_changelog(
            version_pairs.repartition(num_tasks, key, "_load"),
            [key, "_load"],
            "ts",
            value,
        )
        return changelog.where("ts = _load").drop("_load")

    def summarize(self, df: DataFrame, results: DataFrame) -> DataFrame:
        versions = results.where("op LIKE '+%'").drop("op")
        version_key = struct(*self.keys, "ts").alias("_version")
        latest_df = (
            versions.groupBy(*self.keys)
            .agg(F.max("ts").alias("ts"))
            .select(version_key)
        )
        num_tasks = estimate_task_count(results.sparkSession, estimate_rows(results))
        repartitioned_df = versions.select("*", version_key).repartition(
            num_tasks, "_version"
        )
        # Use a shuffle hash join to avoid sorting the values.
        return repartitioned_df.join(
            latest_df.hint("shuffle_hash"), "_version", "left_semi"
        ).drop("_version")

    def _tasks(self, df: DataFrame) -> int:
        """Estimate the task count, assuming each row is replicated across half of its key's loads."""
        load_stats = df.groupBy(*self.keys, "ts").agg(count("*").alias("_rows"))
        key_stats = load_stats.groupBy(*self.keys).agg(
            F.sum("_rows").alias("_rows"), count("*").alias("_loads")
        )
        fanout = key_stats.selectExpr(
            "sum(_rows * (_loads + 1) / 2) / sum(_rows)"
        ).first()[0]
        return estimate_task_count(df.sparkSession, estimate_rows(df) * (fanout or 1))


@dataclass(frozen=True)
class WindowCountOperator:
    """Counts rows per key and window, emitting and evicting each count once the watermark reaches the window's end.

    Run it without a late-row table, so that late rows reopen their window and are emitted as an additional count.
    """

    keys: Sequence[str]
    size: Duration

    def evaluate(self, df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            *self.keys, floor_time("ts", self.size).alias("window_start")
        )
        return grouped.agg(F.sum(_weight(df)).alias("cnt"))

    def settled(self, results: DataFrame, progress: WatermarkProgress) -> DataFrame:
        window_end = shift_time("window_start", self.size).alias("window_end")
        return results.where(self._is_over(progress)).select(
            *self.keys, "window_start", window_end, "cnt"
        )

    def still_needed(
        self, df: DataFrame, results: DataFrame, progress: WatermarkProgress
    ) -> DataFrame:
        return results.where(~self._is_over(progress)).toDF(*self.keys, "ts", "_weight")

    def _is_over(self, progress: WatermarkProgress) -> Column:
        return progress.has_passed(
            unix_millis("window_start") + (millis(self.size) - 1)
        )


@dataclass(frozen=True)
class WindowClosingOperator:
    """Streaming ``window_closing_report`` in arrival order, advancing the watermark per row rather than per batch.

    Retains the rows of open windows. These include the latest row, which determines the watermark.
    """

    keys: Sequence[str]
    size: Duration
    delay: Duration

    def evaluate(self, df: DataFrame) -> DataFrame:
        return window_closing_report(df, self.keys, self.size, self.delay)

    def settled(self, results: DataFrame, progress: WatermarkProgress) -> DataFrame:
        return (
            results if progress.is_final else results.dropna(subset="closing_watermark")
        )

    def still_needed(
        self, df: DataFrame, results: DataFrame, progress: WatermarkProgress
    ) -> DataFrame:
        open_windows = results.where(
            isnull("closing_watermark") & lit(not progress.is_final)
        )
        return df.where(col("ts") >= open_windows.agg(F.min("window_start")).scalar())


def _weight(df: DataFrame) -> Column:
    """Return the number of events each row represents: ``_weight`` for a summary row, otherwise 1."""
    return coalesce("_weight", lit(1)) if "_weight" in df.columns else lit(1)


def _get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the latest ``n`` rows per key, with ties. Spark drops the rest before the shuffle, avoiding skew."""
    window_spec = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    return (
        df.withColumn("_rank", rank().over(window_spec))
        .where(col("_rank") <= n)
        .drop("_rank")
    )
