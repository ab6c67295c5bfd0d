"""Two-step rules over user actions: ``action1`` immediately followed by ``action2`` in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide

from eventweir.operators.ranges import join_as_of
from eventweir.plans.timeline import Timeline


def evaluate_rules(actions: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rule`` active at each action's timestamp and an ``is_match`` flag.

    Only one rule is active at a time: each supersedes the previous one from its ``effective_ts``. A user's previous
    action counts whether or not a rule applied to it, and nulls never match.
    """
    with_rule = join_as_of(
        _with_previous_action(actions), rules, "effective_ts", "rule_id", "rule"
    )
    is_match = (col("previous_action") == col("rule.action1")) & (
        col("action") == col("rule.action2")
    )
    return with_rule.withColumn("is_match", is_match.eqNullSafe(True))


def match_rules(actions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the actions that complete the active rule, along with that rule."""
    matches = evaluate_rules(actions, rules).where("is_match")
    return matches.select(
        "seq", "user_id", "rule.rule_id", "rule.action1", "rule.action2"
    )


def compute_hit_rates(actions: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the ``actions`` and ``matches`` while each rule was active, and compute its ``hit_rate``."""
    counts = (
        evaluate_rules(actions, rules)
        .groupBy("rule.rule_id")
        .agg(count("*").alias("actions"), count_if("is_match").alias("matches"))
    )
    all_rules = (
        rules.select("rule_id")
        .join(counts, "rule_id", "left")
        .fillna(0, ["actions", "matches"])
    )
    return all_rules.withColumn("hit_rate", try_divide("matches", "actions"))


def backtest_rules(actions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count ``matches`` and ``matched_users`` for each candidate rule as if it had always been active."""
    keys = ["action1", "action2"]
    pairs = _with_previous_action(actions).selectExpr(
        "user_id", "previous_action AS action1", "action AS action2"
    )
    counts = pairs.groupBy(*keys).agg(
        count("*").alias("matches"), count_distinct("user_id").alias("matched_users")
    )
    return candidates.join(counts, keys, "left").fillna(0, ["matches", "matched_users"])


def _with_previous_action(actions: DataFrame) -> DataFrame:
    by_user = Timeline.of(actions.dropna(subset="user_id"), ["user_id"], ["seq"])
    return by_user.neighbours({"previous_action": (col("action"), -1)}).rows
