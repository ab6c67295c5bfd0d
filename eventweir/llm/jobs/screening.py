"""Jobs for quality filtering, PII redaction and benchmark contamination detection.

Models are trained in separate jobs, so the same model can be applied consistently to later crawls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.llm.decontamination import find_benchmark_overlap
from eventweir.llm.pii import TARGET_PRECISION, PiiDetector, redact
from eventweir.llm.pii_examples import generate_synthetic_examples
from eventweir.llm.quality import MAX_LABELLED, THRESHOLD, QualityModel
from eventweir.sinks.tables import read_current, replace_table


def train_quality_model(
    spark: SparkSession,
    source: str,
    labels: str,
    model: str,
    max_labelled: int = MAX_LABELLED,
    seed: int = 0,
) -> None:
    """Train a document quality model on ``labels`` (``doc_id``, ``quality``) and save it to ``model``."""
    QualityModel.fit(
        read_current(spark, source), read_current(spark, labels), max_labelled, seed
    ).save(spark, model)


def filter_by_quality(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a ``quality_score`` column using a saved model and keep the rows that score at least ``threshold``."""
    scored = read_current(spark, source).withColumn(
        "quality_score", QualityModel.load(spark, model).score()
    )
    return replace_table(scored.where(col("quality_score") >= threshold), output)


def train_pii_detector(
    spark: SparkSession,
    model: str,
    examples: str | None = None,
    precision: float = TARGET_PRECISION,
) -> None:
    """Train a detector to distinguish PII from false positives and save it to ``model``.

    ``examples`` is a table of ``text`` with ground-truth ``spans``. Defaults to synthetic examples from templates.
    """
    annotated = (
        read_current(spark, examples)
        if examples
        else generate_synthetic_examples(spark)
    )
    PiiDetector.fit(annotated, precision).save(spark, model)


def redact_personal_data(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Write all rows, replacing PII in ``text`` with tags and recording its original positions in ``spans``."""
    redacted = redact(read_current(spark, source), PiiDetector.load(spark, model))
    return replace_table(
        redacted.withColumn("text", col("redacted")).drop("redacted"), output
    )


def find_benchmark_passages(
    spark: SparkSession,
    source: str,
    benchmark: str,
    output: str,
    window: int = 13,
    min_percent: float = 5,
) -> DataFrame:
    """Report each document's n-gram overlap with ``benchmark`` and flag contaminated documents."""
    docs = read_current(spark, source)
    items = read_current(spark, benchmark)
    return replace_table(
        find_benchmark_overlap(docs, items, window, min_percent), output
    )
