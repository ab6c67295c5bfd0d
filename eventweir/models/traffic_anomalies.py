"""Detect surges and drops in per-URL traffic.

Each URL's baseline is its share of site traffic, so daily peaks and site-wide spikes are not flagged as anomalies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    log2,
    sequence,
    signum,
    sqrt,
    when,
)

from eventweir.functions.time import Duration
from eventweir.operators.routing import union_by_name
from eventweir.operators.windows import window_counts
from eventweir.plans.skew import join_lookup
from eventweir.storage import materialize

# Flag a window when its count is at least this many standard deviations from the expected count.
THRESHOLD = 4.0
# Relative variation in traffic share beyond Poisson noise (overdispersion).
# Without it, every small fluctuation on a high-traffic URL would be flagged.
RELATIVE_SPREAD = 0.15
_WINDOW = ["window_start", "window_end"]


def aggregate_url_traffic(clicks: DataFrame, size: Duration) -> DataFrame:
    """Return the click count ``cnt`` and site-wide total ``site_cnt`` for each ``url`` and window with clicks."""
    counts = window_counts(clicks.dropna(subset="url"), ["url"], size)
    return materialize(join_lookup(counts, _aggregate_site_counts(counts), _WINDOW))


def train(traffic: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Estimate each URL's baseline ``share`` in two passes, excluding surge windows found by the first pass."""
    site_total = traffic.agg(F.sum("cnt")).scalar()
    views = traffic.groupBy("url").agg(F.sum("cnt").alias("views"))
    raw_shares = views.select("url", (col("views") / site_total).alias("share"))
    scored = _with_anomaly_scores(join_lookup(traffic, raw_shares, ["url"])).withColumn(
        "is_surge", col("score") >= threshold
    )
    baseline = scored.groupBy("url").agg(
        expr("sum(if(is_surge, 0, cnt)) AS views"),
        expr("sum(if(is_surge, site_cnt, 0)) AS left_out"),
    )
    # Floor views at 0.5 so that a URL seen only during surges gets a small non-zero share.
    return baseline.select(
        "url",
        (greatest("views", lit(0.5)) / (site_total - col("left_out"))).alias("share"),
    )


def detect_anomalies(
    model: DataFrame, traffic: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return anomalous windows for URLs in the model, with ``cnt``, the ``expected`` count, ``score`` and ``kind``.

    A window with no clicks for a URL is also reported as a drop if the expected count is high enough.
    """
    # A zero count can reach the threshold only when at least this many clicks are expected. Join URLs to windows
    # on the log2 bucket of the site traffic this requires, which produces fewer pairs than there are clicks.
    min_expected = threshold**2 / 2
    urls = model.withColumn("magnitude", floor(log2(min_expected / col("share"))))
    min_bucket = floor(log2(least(lit(min_expected), col("site_cnt"))))
    windows = _aggregate_site_counts(traffic).withColumn(
        "magnitude", explode(sequence(min_bucket, floor(log2("site_cnt"))))
    )
    zero_counts = (
        urls.join(windows, "magnitude").drop("magnitude").withColumn("cnt", lit(0))
    )
    grouped = union_by_name(join_lookup(traffic, model, ["url"]), zero_counts).groupBy(
        "url", *_WINDOW, "site_cnt", "share"
    )
    anomalies = _with_anomaly_scores(grouped.agg(F.sum("cnt").alias("cnt"))).where(
        F.abs("score") >= threshold
    )
    kind = when(col("score") > 0, "surge").otherwise("drop")
    return anomalies.select(
        "url", *_WINDOW, "cnt", "expected", "score", kind.alias("kind")
    )


def _aggregate_site_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_WINDOW).agg(F.sum("cnt").alias("site_cnt"))


def _with_anomaly_scores(counts: DataFrame) -> DataFrame:
    expected = col("share") * col("site_cnt")
    return counts.withColumns(
        {"expected": expected, "score": _deviance_residual(col("cnt"), expected)}
    )


def _deviance_residual(observed: Column, expected: Column) -> Column:
    """Compute the negative binomial deviance residual, which is approximately standard normal."""
    shape = RELATIVE_SPREAD**-2
    observed_term = when(observed > 0, observed * ln(observed / expected)).otherwise(
        0.0
    )
    deviance = 2 * (
        observed_term - (observed + shape) * ln((observed + shape) / (expected + shape))
    )
    return signum(observed - expected) * sqrt(greatest(deviance, lit(0.0)))
