"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

Strict matches are always PII. Loose patterns generate many more candidate spans, which may overlap. Boosted trees
score each candidate on its format and context, and a calibrated per-kind threshold filters them. Detection is a single
row-level expression, so scanning a corpus requires no shuffle.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    col,
    concat,
    concat_ws,
    exists,
    exp,
    explode,
    greatest,
    lit,
    map_from_arrays,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from eventweir.llm.boosting import BoostedTrees, Tree
from eventweir.llm.corpus import text_or_empty
from eventweir.llm.expressions import let, scan
from eventweir.llm.network import fit_temperature, sigmoid
from eventweir.llm.pii_candidates import (
    KINDS,
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    features,
    generate_candidates,
)
from eventweir.sinks.tables import VersionedTable

TARGET_PRECISION = 0.95
MAX_PATTERNS = 100_000

_MODEL_FILE = "detector.json"
_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree PII classifier with temperature scaling and a probability threshold for each kind."""

    trees: BoostedTrees
    temperature: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        precision: float = TARGET_PRECISION,
        max_patterns: int = MAX_PATTERNS,
    ) -> PiiDetector:
        """Train on ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``); see ``generate_synthetic_examples``.

        Spark counts the candidates for each distinct combination of features and label, and a hash-based sample of
        at most ``max_patterns`` combinations is used for fitting. A quarter of the texts is held out to fit the
        temperature and find the lowest threshold at which each kind reaches ``precision``. Kinds that never reach
        it produce no loose spans.
        """
        text = text_or_empty()
        held_out = xxhash64(text) % 4 == 0
        candidates = examples.select(
            held_out.alias("held_out"),
            "spans",
            explode(generate_candidates(text, lit(True), LOOSE_GENERATORS)).alias(
                "candidate"
            ),
        )
        candidate = col("candidate")
        is_positive = exists(
            "spans", lambda span: _place(span) == _place(candidate)
        ).eqNullSafe(True)
        feature_cols = features(candidate)
        pattern = array(
            col("held_out").cast("int"), is_positive.cast("int"), *feature_cols.values()
        )
        pattern_counts = (
            candidates.select(pattern.alias("pattern")).groupBy("pattern").count()
        )
        rows = pattern_counts.orderBy(xxhash64("pattern")).take(max_patterns)

        matrix = np.array([[count, *pattern] for pattern, count in rows], int).reshape(
            -1, 3 + len(feature_cols)
        )
        counts = matrix[:, 0]
        holdout_mask = matrix[:, 1] == 1
        labels = matrix[:, 2]
        inputs = matrix[:, 3:]
        trees = BoostedTrees.fit(
            inputs[~holdout_mask], labels[~holdout_mask], counts[~holdout_mask]
        )
        logits = trees.logits(inputs)
        temperature = fit_temperature(
            logits[holdout_mask], labels[holdout_mask], counts[holdout_mask]
        )
        scores = sigmoid(logits / temperature)
        thresholds = {}
        for kind in KINDS:
            kind_mask = holdout_mask & (
                inputs[:, list(feature_cols).index(f"is_{kind}")] == 1
            )
            thresholds[kind] = _find_precision_threshold(
                scores[kind_mask], labels[kind_mask], counts[kind_mask], precision
            )
        return cls(trees, temperature, thresholds)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PiiDetector:
        """Load the latest version of the detector from ``folder``."""
        params = VersionedTable(spark, folder).current().read_json(_MODEL_FILE)
        trees = BoostedTrees([Tree(**tree) for tree in params["trees"]["trees"]])
        return cls(trees, params["temperature"], params["thresholds"])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the detector as a new version in ``folder``, in JSON format."""
        VersionedTable(spark, folder).commit(
            lambda version: version.write_json(_MODEL_FILE, asdict(self))
        )

    def spans(self, column: str = "text") -> Column:
        """Return a text column's PII spans (``kind``, ``start``, ``end``, ``score``, ``strict``), sorted by start.

        Offsets are in code points and ``end`` is exclusive. Strict spans are always included; a loose span is dropped
        if an earlier span contains it. Null text yields no spans.
        """
        text = text_or_empty(column)
        thresholds = map_from_arrays(
            lit(list(self.thresholds)), lit(list(self.thresholds.values()))
        )

        def score_candidate(candidate: Column) -> Column:
            logit = self.trees.logit(array(*features(candidate).values()))
            return _build_span(
                candidate, 1 / (1 + exp(-logit / self.temperature)), strict=False
            )

        def detect_spans(has_digit: Column) -> Column:
            strict = transform(
                generate_candidates(text, has_digit, STRICT_GENERATORS),
                lambda candidate: _build_span(candidate, lit(1.0), strict=True),
            )
            loose = transform(
                generate_candidates(text, has_digit, LOOSE_GENERATORS), score_candidate
            )
            return concat(
                strict,
                F.filter(loose, lambda span: span["score"] >= thresholds[span["kind"]]),
            )

        return _drop_nested_spans(let(text.rlike("[0-9]"), detect_spans))


def redact(docs: DataFrame, detector: PiiDetector, column: str = "text") -> DataFrame:
    """Add the detected ``spans`` and a ``redacted`` text in which they are replaced by tags such as ``<EMAIL>``.

    Overlapping spans are merged under the first span's tag. All rows and other columns are preserved; existing
    ``spans`` and ``redacted`` columns are overwritten. Null text is treated as empty.
    """
    with_spans = docs.withColumn("spans", detector.spans(column))
    text = text_or_empty(column)
    spans = col("spans")

    def mask_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return concat_ws("", F.slice(characters, start + 1, end - start))

        def render_gap_and_tag(span: Column, index: Column) -> Column:
            tag = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= max_ends[index],
                concat(slice_text(max_ends[index], span["start"]), tag),
            )

        return concat_ws(
            "",
            transform(spans, render_gap_and_tag),
            slice_text(array_max(max_ends), size(characters)),
        )

    # Slice a character array, since taking substrings would rescan the text's bytes from the start for every span.
    redacted = let(
        split(text, ""),
        lambda characters: let(
            _running_max_end(spans), lambda max_ends: mask_spans(characters, max_ends)
        ),
    )
    return with_spans.withColumn(
        "redacted", when(size(spans) > 0, redacted).otherwise(text)
    )


def _place(span: Column) -> Column:
    return struct(
        span["kind"].alias("kind"),
        *(span[name].cast("int").alias(name) for name in ("start", "end")),
    )


def _build_span(candidate: Column, score: Column, strict: bool) -> Column:
    span_fields = (candidate[name].alias(name) for name in ("kind", "start", "end"))
    return struct(*span_fields, score.alias("score"), lit(strict).alias("strict"))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset preceding each sorted span, followed by the overall maximum."""
    return scan(array_prepend(spans["end"], 0), greatest)


def _drop_nested_spans(spans: Column) -> Column:
    with_sort_keys = transform(
        spans,
        lambda span: struct(
            span["start"],
            -span["end"],
            ~span["strict"],
            -span["score"],
            span.alias("span"),
        ),
    )

    def keep_strict_or_outermost(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, index: span["strict"] | (span["end"] > max_ends[index]),
        )

    return let(
        sort_array(with_sort_keys)["span"],
        lambda sorted_spans: let(
            _running_max_end(sorted_spans),
            partial(keep_strict_or_outermost, sorted_spans),
        ),
    )


def _find_precision_threshold(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``precision``, or an unreachable one if none does."""
    for threshold in np.unique(np.append(scores[scores > 0.5], 0.5)):
        predicted_positive = scores >= threshold
        if (
            predicted_positive.any()
            and np.average(
                labels[predicted_positive], weights=counts[predicted_positive]
            )
            >= precision
        ):
            return float(threshold)
    return _UNREACHABLE_THRESHOLD
