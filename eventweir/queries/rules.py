"""Queries that match pairs of consecutive user actions against rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.jobs import activity
from eventweir.operators.rules import compute_hit_rates, backtest_rules
from eventweir.sinks.tables import read_table
from eventweir.sources.feeds import ACTION_RULES, USER_ACTIONS, from_rows
from eventweir.streaming.replay import Replay

_CANDIDATE_RULES = [("add", "purchase"), ("inspect", "inspect"), ("open", "purchase")]

_ACTIONS_WITH_RULES = """(
    SELECT *, lag(action) OVER (PARTITION BY user_id ORDER BY seq) AS previous_action,
           (SELECT first(rule_id ORDER BY effective_ts DESC, rule_id DESC) FROM action_rules
            WHERE effective_ts <= ts) AS rule_id
    FROM user_actions WHERE user_id IS NOT NULL)"""
_MATCH_CONDITION = "previous_action = action1 AND action = action2"


def stream_action_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed actions that, paired with the user's previous action, match the rule active at event time."""
    with Replay(spark, data_dir, USER_ACTIONS) as replay:
        rules_path = ACTION_RULES.path_in(data_dir)
        activity.watch_rules(
            spark,
            replay.source,
            rules_path,
            replay.output,
            replay.folder("late"),
            replay.run,
        )
    return read_table(spark, replay.output)


STREAM_ACTION_RULE_MATCHES_SQL = f"""
SELECT seq, user_id, rule_id, action1, action2 FROM {_ACTIONS_WITH_RULES} JOIN action_rules USING (rule_id) WHERE {_MATCH_CONDITION}"""


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each published rule's hit rate over the period it was active."""
    return compute_hit_rates(
        USER_ACTIONS.stored_in(spark, data_dir), ACTION_RULES.stored_in(spark, data_dir)
    )


RULE_HIT_RATES_SQL = f"""
SELECT rule_id, count(seq) AS actions, count(*) FILTER ({_MATCH_CONDITION}) AS matches, matches / nullif(actions, 0) AS hit_rate
FROM action_rules LEFT JOIN {_ACTIONS_WITH_RULES} USING (rule_id) GROUP BY rule_id"""


def inline_rule_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three candidate rules over the full history, counting matches and distinct matched users."""
    candidates = from_rows(spark, _CANDIDATE_RULES, "action1 string, action2 string")
    return backtest_rules(USER_ACTIONS.stored_in(spark, data_dir), candidates)


INLINE_RULE_TRIAL_SQL = f"""
SELECT action1, action2, count(seq) AS matches, count(DISTINCT user_id) AS matched_users
FROM (VALUES {", ".join(map(str, _CANDIDATE_RULES))}) candidates(action1, action2) LEFT JOIN {_ACTIONS_WITH_RULES} ON {_MATCH_CONDITION}
GROUP BY ALL"""
