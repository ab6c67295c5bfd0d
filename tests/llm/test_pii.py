"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import array_contains, avg, col, expr, size, when

from eventweir.llm.boosting import BoostedTrees
from eventweir.llm.pii import PiiDetector, redact
from eventweir.llm.pii_examples import generate_synthetic_examples
from tests.helpers import get_physical_plan, to_tuples
from tests.llm import brute_force
from tests.llm.samples import frame, prose

REDACTION_CASES = {
    "😀 Mail ann@example.org.": "😀 Mail <EMAIL>.",
    "Write to ann [at] example [dot] org today": "Write to <EMAIL> today",
    "Ring us on (202) 555-0143 any time": "Ring us on <PHONE> any time",
    "My phone is 2025550143.": "My phone is <PHONE>.",
    "seen at 2001:db8::8a2e:7334 twice": "seen at <IP> twice",
    "+1 (202) 555-0143 4111111111111111 both": "<PHONE> <CARD> both",
    "SSN 078-05-1120": "SSN <NATIONAL_ID>",
    'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "<SECRET>"',
    "10.0.0.1@example.org": "<EMAIL>",
}
NON_PII_TEXTS = [
    "",
    prose(1, 2_000),
    "Your order 2025550143 has shipped.",
    "Fixed in commit 0123456789abcdef0123456789abcdef01234567 yesterday.",
    "At 12:30:45 on 2024-05-17, version 2.0 took 3.1415926535 seconds.",
    "Use std::vector, as in the-best-books-of-the-year-2024.",
]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_synthetic_examples(spark))


def redacted(spark, detector, texts):
    return (
        redact(frame(spark, enumerate(texts)), detector)
        .orderBy("doc_id")
        .select("spans", "redacted")
        .collect()
    )


def test_detector_uses_context_to_distinguish_pii_from_non_pii(spark, detector):
    rows = redacted(spark, detector, [*REDACTION_CASES, *NON_PII_TEXTS, None])
    assert [row.redacted for row in rows] == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
        "",
    ]


def test_strict_spans_match_reference_patterns(spark, detector):
    rng = random.Random(0)
    fragments = ["a", "é", "😀", "@", "@b.c", ".", "..", "-", "_", " ", "+", "("]
    fragments += ["1", "00", "255", "256", "1.2.", "4111111111111111"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    for text, row in zip(texts, redacted(spark, detector, texts)):
        assert sorted(span[:3] for span in row.spans if span.strict) == sorted(
            brute_force.find_strict_pii_spans(text)
        )


def test_long_inputs_avoid_stack_overflow_and_quadratic_runtime(spark, detector):
    texts = [
        "a" * 300_000 + "@ dot 1",
        "1" * 300_000,
        "+" + "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "a@b.c " * 20_000,
    ]
    assert [len(row.spans) for row in redacted(spark, detector, texts)] == [
        0,
        0,
        0,
        1,
        20_000,
    ]


def test_detector_is_accurate_on_held_out_examples_without_python_udfs_or_shuffle(
    spark, detector
):
    examples_df = generate_synthetic_examples(
        spark, per_template=2, seed=1
    ).withColumnRenamed("spans", "truth")
    redacted_df = redact(examples_df, detector)
    assert not any(
        operator in get_physical_plan(redacted_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    is_correct = expr(
        "int(truth.kind = spans.kind AND truth.start = spans.start AND truth.end = spans.end)"
    )
    non_strict_label = when(~array_contains("spans.strict", True), size("truth"))
    accuracy = dict(
        to_tuples(redacted_df.groupBy(non_strict_label).agg(avg(is_correct)))
    )
    assert accuracy[0] > 0.98 and accuracy[1] > 0.98


def test_untrained_detector_finds_only_strict_formats(spark):
    untrained_detector = PiiDetector.fit(
        generate_synthetic_examples(spark, per_template=0)
    )
    (row,) = redacted(spark, untrained_detector, ["a@example.org, phone 202-555-0143"])
    assert row.redacted == "<EMAIL>, phone 202-555-0143"


def test_boosted_tree_logits_match_between_spark_and_numpy(spark):
    features = np.random.default_rng(0).integers(5, size=(300, 4))
    labels = ((features[:, 0] > 2) ^ (features[:, 3] > 1)).astype(int)
    model = BoostedTrees.fit(features, labels, np.ones(300), trees=10, depth=3)
    features_df = frame(
        spark, enumerate(features.tolist()), "id int, features array<int>"
    ).orderBy("id")
    logits = np.ravel(
        features_df.select(model.logit(col("features")).alias("logit")).collect()
    )
    assert (
        logits == pytest.approx(model.logits(features))
        and ((logits > 0) == labels).all()
    )
