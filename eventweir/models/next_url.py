"""Predict the next page a user opens with a first-order Markov model smoothed by site section.

Most URLs have too few observed transitions for reliable estimates, so each URL's counts are smoothed toward those
of its section, such as ``/item`` or ``/shelf``. The model is a table and can grow with the size of the site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    stack,
    struct,
)

from eventweir.operators.routing import union_by_name
from eventweir.plans.skew import join_lookup
from eventweir.storage import materialize

# Weight of the section-level prior, as an equivalent number of observed transitions from a URL.
SECTION_WEIGHT = 20.0


def train(transitions: DataFrame, section_weight: float = SECTION_WEIGHT) -> DataFrame:
    """Compute the ``predicted_url`` for each ``key`` at each ``level``: URL, section or site."""
    pair_counts = materialize(
        transitions.groupBy("url", "next_url").count()
    ).withColumn("section", _url_section())
    section_counts = pair_counts.groupBy("section", "next_url").agg(
        F.sum("count").alias("section_count")
    )
    section_stats = section_counts.groupBy("section").agg(
        F.sum("section_count").alias("section_total"),
        F.max("section_count").alias("favourite_count"),
        _argmax("next_url", col("section_count")).alias("favourite"),
    )
    # Of the URLs never observed after this one, only the section's most frequent next URL can score highest.
    prior_scale = section_weight / col("section_total")
    smoothed = col("count") + prior_scale * col("section_count")
    candidates = stack(
        lit(2),
        col("next_url"),
        smoothed,
        col("favourite"),
        prior_scale * col("favourite_count"),
    )
    url_predictions = (
        join_lookup(
            join_lookup(pair_counts, section_counts, ["section", "next_url"]),
            section_stats,
            ["section"],
        )
        .select("url", candidates.alias("candidate", "score"))
        .groupBy("url")
        .agg(_argmax("candidate", col("score")).alias("predicted_url"))
    )
    site_counts = section_counts.groupBy("next_url").agg(
        F.sum("section_count").alias("count")
    )
    site_prediction = site_counts.agg(
        _argmax("next_url", col("count")).alias("predicted_url")
    )
    return union_by_name(
        url_predictions.selectExpr("'url' AS level", "url AS key", "predicted_url"),
        section_stats.selectExpr(
            "'section' AS level", "section AS key", "favourite AS predicted_url"
        ),
        site_prediction.selectExpr("'site' AS level", "'' AS key", "predicted_url"),
    )


def predict(model: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add ``predicted_url`` based on each row's ``url``, falling back to the section and then the site level."""

    def select_level(level: str) -> DataFrame:
        return model.where(col("level") == level).selectExpr(
            f"key AS {level}", f"predicted_url AS by_{level}"
        )

    df = clicks.withColumn("section", _url_section())
    for level in ("url", "section"):
        df = join_lookup(df, select_level(level), [level], "left")
    prediction = coalesce(
        "by_url", "by_section", select_level("site").select("by_site").scalar()
    )
    return df.select(*clicks.columns, prediction.alias("predicted_url"))


def hit_rate(predictions: DataFrame) -> float | None:
    """Return the fraction of rows where ``predicted_url`` equals ``next_url``, or None for empty input."""
    return predictions.agg(expr("avg(int(predicted_url <=> next_url))")).first()[0]


def _url_section() -> Column:
    return regexp_extract("url", "^/?[^/?]*", 0)


def _argmax(value_col: str, score: Column) -> Column:
    """Build an aggregate that selects the highest-scoring value, breaking ties by smallest value."""
    return F.min(struct((-score).alias("rank"), value_col))[value_col]
