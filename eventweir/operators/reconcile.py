"""One-to-one reconciliation of two feeds of the same events, such as payments recorded by both parties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, struct, when

from eventweir.functions.time import Duration, millis, millis_between
from eventweir.plans.timeline import Timeline, max_fold, total

MATCHED = "matched"


def reconcile(
    df: DataFrame, on: Sequence[str], feeds: tuple[str, str], tolerance: Duration
) -> DataFrame:
    """Match the rows of two feeds combined by ``union_feeds``. Keys and timestamps must not be null.

    Each key's rows are ordered by time, with the first feed first on ties. A row matches the previous row if that
    row is from the other feed, at most ``tolerance`` older, and still unmatched. Each input row appears in exactly one
    output row: the keys, an ``outcome`` (``matched`` or ``<feed>_only``) and a nullable struct named after each feed.
    """
    df = df.select(
        *on,
        "ts",
        "seq",
        (col("feed") == feeds[1]).alias("side"),
        struct("*").alias("row"),
    )
    row = col("row")
    prev_row = col("before")
    next_row = col("after")
    matches_prev = (prev_row.feed != row.feed) & (
        millis_between(prev_row.ts, row.ts) <= millis(tolerance)
    )
    matches_next = (row.feed != next_row.feed) & (
        millis_between(row.ts, next_row.ts) <= millis(tolerance)
    )
    # Gaps and islands: consecutive matching rows form an island, paired in order (first with second, and so on).
    islands = (
        Timeline.of(df, on, ["ts", "side", "seq"])
        .neighbours({"before": (row, -1), "after": (row, 1)})
        .running({"number": total(lit(1))})
        .running(
            {
                "chain_start": max_fold(
                    when(~matches_prev.eqNullSafe(True), col("number"))
                )
            }
        )
    )
    pair_starts = islands.rows.where("(number - chain_start) % 2 = 0").withColumn(
        "partner", when(matches_next, next_row)
    )
    outcome = when(col("partner").isNull(), concat(row.feed, lit("_only"))).otherwise(
        MATCHED
    )
    feed_cols = (
        when(row.feed == feed, row).otherwise(col("partner")).alias(feed)
        for feed in feeds
    )
    return pair_starts.select(*on, outcome.alias("outcome"), *feed_cols)
