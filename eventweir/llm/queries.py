"""Predefined reports over a folder of Parquet tables: ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each report applies one operator to a whole table. Texts and ids returned by the operator are reported as digests.
Reports that can be expressed in plain SQL are followed by the equivalent DuckDB query.
"""

from __future__ import annotations

import os
import string
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from eventweir.llm.corpus import select_texts
from eventweir.llm.decontamination import find_benchmark_overlap
from eventweir.llm.exact_dedup import exact_duplicates
from eventweir.llm.packing import pack_best_fit, split_into_pieces
from eventweir.llm.pii import PiiDetector, redact
from eventweir.llm.pii_candidates import KINDS, STRICT_GENERATORS
from eventweir.llm.pii_examples import generate_synthetic_examples
from eventweir.llm.quality import THRESHOLD, QualityModel
from eventweir.llm.simhash import near_duplicates
from eventweir.llm.steps import MaterializedStep
from eventweir.llm.substring_dedup import remove_repeated_words
from eventweir.llm.suffix_dedup import remove_repeated_bytes
from eventweir.llm.tokens import Encoder
from eventweir.llm.training_order import read_training_order, write_training_order
from eventweir.llm.warc import read_archives, resolve_revisits, write_archives
from eventweir.storage import create_work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"

_LOWER_CASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the byte-level BPE encoder from ``tokenizer_dir``, or else the ``TOKENIZER_DIR`` environment variable."""
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        end_id=0,
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the documents and labels in ``data_dir``, excluding held-out labels."""
    return QualityModel.fit(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "labels").where(~is_held_out()),
    )


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Report each document piece's placement in 2048-token sequences, with a checksum of its token ids."""
    pieces = split_into_pieces(docs, load_default_encoder(), capacity=2048)
    return pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing word 13-grams that occur in an earlier document."""
    deduplicated = remove_repeated_words(table(spark, data_dir, "documents"), window=13)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


REPEATED_WORDS_SQL = r"""
WITH docs AS (
    SELECT DISTINCT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
), totals AS (
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM docs LEFT JOIN covered USING (doc_id) GROUP BY doc_id
)
SELECT totals.* FROM documents JOIN totals USING (doc_id)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, predicted class, and whether its label was held out."""
    docs = select_texts(table(spark, data_dir, "documents"))
    model = train_quality_model(spark, data_dir)
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to new WARC archives, storing duplicate payloads as revisit records, and report each as read back."""
    folder = create_work_folder(spark, "archives")
    write_archives(
        table(spark, data_dir, "pages"),
        folder,
        datetime.now(timezone.utc),
        min_revisit_bytes=0,
    )
    records = read_archives(spark, folder).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    metadata_cols = ["page_id", "payload_bytes", "payload_digest"]
    materialized = MaterializedStep.of(
        records.select("record_type", "record_id", "refers_to", *metadata_cols)
    ).rows
    return resolve_revisits(materialized, *metadata_cols).select(
        "page_id",
        "original.payload_bytes",
        substring_index("original.payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT DISTINCT page_id, coalesce(html, '') AS payload FROM pages WHERE page_id IS NOT NULL
), records AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits, min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || five)::INT] FOR five IN regexp_extract_all(bits, '.{5}')], ''
    ) AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM records
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the packing of all documents into 2048-token sequences."""
    return build_packing_report(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of 3-word shingles and its connected component at Hamming distance at most 2."""
    groups = near_duplicates(
        table(spark, data_dir, "documents"), shingle=3, max_distance=2, seed=42
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 2048-token sequences to new shards in training order, and report each as read back, with a checksum."""
    folder = create_work_folder(spark, "tokens")
    write_training_order(
        table(spark, data_dir, "documents"),
        load_default_encoder(),
        folder,
        key="epoch-0",
    )
    return (
        read_training_order(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    return exact_duplicates(table(spark, data_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = f"""
WITH docs AS (SELECT doc_id, {_LOWER_CASE_TEXT} AS text FROM documents WHERE doc_id IS NOT NULL)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM docs WINDOW equal AS (PARTITION BY text)
"""


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(table(spark, data_dir, "documents"), length=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-kind counts and a digest of each document's strict PII spans, plus a list of all detected spans."""
    redacted = redact(
        select_texts(table(spark, data_dir, "documents")),
        PiiDetector.fit(generate_synthetic_examples(spark)),
    )
    strict_spans = F.filter("spans", lambda span: span["strict"])

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return redacted.select(
        "doc_id",
        *(count_strict_spans(generator.kind) for generator in STRICT_GENERATORS),
        sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, flagging 5% or more as contaminated."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, benchmark, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        size("hits").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

CONTAMINATED_DOCUMENTS_SQL = f"""
WITH docs AS (
    SELECT DISTINCT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark
), patterns AS (
    SELECT item_id, size, unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM items WHERE size > 0
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM words
), phrases AS (
    SELECT doc_id, place, ahead[:size] AS phrase
    FROM windows JOIN (SELECT DISTINCT size FROM patterns) ON size <= len(ahead)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM phrases JOIN patterns USING (phrase)
), totals AS (
    SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
)
SELECT totals.*, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM documents JOIN totals USING (doc_id)
"""


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted in ``KINDS`` order and then by start."""

    def build_sort_entry(span: Column) -> Column:
        rank = array_position(lit(list(KINDS)), span["kind"])
        return struct(
            rank,
            span["start"],
            concat_ws(":", span["kind"], span["start"], span["end"]).alias("text"),
        )

    return concat_ws(",", sort_array(transform(spans, build_sort_entry))["text"])
