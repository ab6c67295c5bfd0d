"""Score document quality from text alone, using a classifier trained on a labelled subset."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from eventweir.llm.arrays import to_binary_array, flatten_binary_array
from eventweir.llm.corpus import (
    select_text_bytes,
    split_batches,
    text_or_empty,
    slice_by_text_bytes,
)
from eventweir.llm.network import MLPClassifier
from eventweir.llm.word_vectors import WordVectors
from eventweir.sinks.tables import VersionedTable

MAX_LABELLED = 50_000
THRESHOLD = 0.3

_MODEL_FILE = "quality.npz"


@dataclass(frozen=True)
class QualityModel:
    """An MLP classifier over pooled word vectors. Its size is fixed at about 8 MB, and it is serialized with tasks."""

    words: WordVectors
    network: MLPClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = MAX_LABELLED,
        seed: int = 0,
    ) -> QualityModel:
        """Train word vectors on all documents, and the classifier on at most ``max_labelled`` labelled ones.

        ``labels`` has ``doc_id`` and ``quality``; values other than 0 and 1 are ignored and rows are deduplicated.
        Sampling uses a hash of the id, so the model does not depend on the partitioning. Unless both classes are
        present, all texts get the same score, which is 0.5 if there are no labels.
        """
        word_vectors = WordVectors.learn(docs, seed=seed)

        def embed_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                embeddings = to_binary_array(
                    word_vectors.pool(batch["text"]), np.arange(len(batch) + 1)
                )
                yield batch.drop_columns("text").append_column("pooled", embeddings)

        texts = select_text_bytes(docs)
        sample_order = [xxhash64(lit(seed), "doc_id"), "quality"]
        valid_labels = labels.select(
            col("doc_id").cast("long"), col("quality").cast("int")
        ).where("quality IN (0, 1)")
        sampled_labels = (
            valid_labels.distinct()
            .join(texts, "doc_id", "left_semi")
            .orderBy(*sample_order)
            .limit(max_labelled)
        )
        embeddings = texts.join(broadcast(sampled_labels), "doc_id").mapInArrow(
            embed_batches, "doc_id long, quality int, pooled binary"
        )
        examples = (
            embeddings.distinct()
            .orderBy(*sample_order, "pooled")
            .limit(max_labelled)
            .toArrow()
        )
        inputs = (
            flatten_binary_array(examples["pooled"])[0]
            .view(np.float32)
            .reshape(-1, word_vectors.pooled_size)
        )
        return cls(
            word_vectors,
            MLPClassifier.fit(inputs, examples["quality"].to_numpy(), seed),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        """Load the latest version of the model from ``folder``."""
        params = dict(
            np.load(
                io.BytesIO(
                    VersionedTable(spark, folder).current().read_bytes(_MODEL_FILE)
                )
            )
        )
        vectors, center, scale, temperature = map(
            params.pop, ("vectors", "center", "scale", "temperature")
        )
        return cls(
            WordVectors(vectors),
            MLPClassifier(center, scale, list(params.values()), float(temperature)),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder``. The file holds plain arrays, so loading it runs no code."""
        network, buffer = self.network, io.BytesIO()
        scaling = {
            "center": network.center,
            "scale": network.scale,
            "temperature": network.temperature,
        }
        np.savez(buffer, *network.layers, vectors=self.words.vectors, **scaling)
        VersionedTable(spark, folder).commit(
            lambda version: version.write_bytes(_MODEL_FILE, buffer.getvalue())
        )

    def score(self, column: str = "text") -> Column:
        """Return the calibrated probability of label 1 for the full text in ``column``. Null is scored as empty."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = [
                self.network.probabilities(self.words.pool(texts[rows]))
                for rows in slice_by_text_bytes(texts)
            ]
            return pa.array(np.concatenate([[], *scores]))

        # Mark the UDF nondeterministic so the optimizer does not copy it into each filter and column using the score.
        return quality.asNondeterministic()(text_or_empty(column).cast("binary"))
