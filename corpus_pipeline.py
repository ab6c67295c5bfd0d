"""Pipeline from raw documents to packed training sequences: quality filtering, deduplication, decontamination, packing.

Each stage takes the previous stage's output and the directory containing ``documents``, ``labels`` and
``benchmark``. The filtering stages preserve all input columns, regardless of their names. Null text is treated as
empty, rows with a null id are dropped, and empty input produces empty output. If several rows share an id, the two
deduplication stages keep at most one, and decontamination drops all of them if any is contaminated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, when, xxhash64

from eventweir.llm import queries
from eventweir.llm.corpus import text_or_empty
from eventweir.llm.decontamination import find_benchmark_overlap
from eventweir.llm.exact_dedup import exact_duplicates, lower_ascii
from eventweir.llm.quality import THRESHOLD
from eventweir.llm.simhash import near_duplicates
from eventweir.llm.steps import MaterializedStep, prefer_small_batches


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, which is trained on the labeled documents in ``sf_dir``."""
    prefer_small_batches(spark)
    score = queries.train_quality_model(spark, sf_dir).score("row.text")
    scored = _wrap_rows(docs).where("doc_id IS NOT NULL").withColumn("score", score)
    return scored.where(col("score") >= THRESHOLD).select("row.*")


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    dedup_results = (
        exact_duplicates(docs)
        .groupBy("doc_id")
        .agg(
            F.min(when(col("kept"), col("text_sha256"))).alias("kept_text"),
            count("*").alias("rows"),
        )
    )
    candidates = _wrap_rows(docs).join(dedup_results.dropna(), "doc_id")
    # The text hash is only needed to choose between rows that share an id.
    should_keep = (col("rows") == 1) | (
        sha2(lower_ascii(text_or_empty("row.text")), 256) == col("kept_text")
    )
    return _deduplicate_by_id(candidates.where(should_keep))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Two documents are linked if the SimHashes of their 3-word shingles are within Hamming distance 2.
    """
    components = near_duplicates(docs, shingle=3, max_distance=2, seed=42)
    return _deduplicate_by_id(
        _wrap_rows(docs).join(
            components.where("doc_id = component_id"), "doc_id", "left_semi"
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% covered by word 13-grams from the benchmark."""
    overlap = find_benchmark_overlap(
        docs, queries.table(spark, sf_dir, "benchmark"), window=13, min_percent=5
    )
    # Materialize the ids so Spark knows their size and, if small, broadcasts them instead of shuffling the text.
    contaminated_ids = MaterializedStep.of(
        overlap.where("contaminated").select("doc_id")
    ).rows
    return (
        _wrap_rows(docs)
        .dropna(subset="doc_id")
        .join(contaminated_ids, "doc_id", "left_anti")
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2048-token sequences."""
    return queries.build_packing_report(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = queries.table(spark, sf_dir, "documents")
    previous_step = None
    for _, stage in STAGES:
        step = MaterializedStep.of(stage(spark, docs, sf_dir))
        if previous_step:
            previous_step.folder.remove()
        docs, previous_step = step.rows, step
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and nest all columns in a ``row`` struct to avoid column name collisions."""
    return docs.select("doc_id", struct("*").alias("row"))


def _deduplicate_by_id(wrapped_docs: DataFrame) -> DataFrame:
    # Sort by hash, since using the text as the sort key would store it twice per row.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    return (
        wrapped_docs.withColumn("repeat", row_number)
        .where("repeat = 1")
        .select("row.*")
    )
