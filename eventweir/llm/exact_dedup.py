"""Exact document deduplication by content-defined chunking, using only built-in Spark functions.

Text is chunked once and shuffled once. The chunks are small, deduplicated map-side and evenly distributed regardless
of document length. That pass lists each document's chunk hashes and verifies which hashes are collision-free. Only
documents with a colliding hash are chunked again. Later stages shuffle only recipes (lists of chunk identifiers),
which are about 1% of the text size. Two recipes are equal if and only if their texts are equal.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_set,
    concat_ws,
    count,
    element_at,
    explode,
    flatten,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from eventweir.llm.corpus import select_texts
from eventweir.llm.expressions import let
from eventweir.llm.steps import MaterializedStep
from eventweir.plans.skew import join_lookup

SENTENCES_PER_CHUNK = 16
# Matches a sentence or line, up to 256 characters at a time. Also yields one empty match at the end of the text.
_SENTENCE_PATTERN = r"[^\n.]{0,255}+(?s:.)?"
# Composite key that identifies a document even when rows with different texts share an id.
_DOCUMENT_KEY = ["doc_id", "text_sha256"]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_into_chunks(
    text: Column, sentences_per_chunk: int = SENTENCES_PER_CHUNK
) -> Column:
    """Split text into one or more content-defined chunks that concatenate to the original.

    A chunk starts at each sentence whose hash is divisible by ``sentences_per_chunk``, so an edit only affects nearby
    boundaries. Chunks are capped at four times that many sentences.
    """
    max_sentences = 4 * sentences_per_chunk

    def build_chunks(sentences: Column) -> Column:
        starts = F.filter(
            sequence(lit(1), size(sentences)),
            lambda pos: (pos == 1)
            | (xxhash64(element_at(sentences, pos)) % sentences_per_chunk == 0),
        )
        nested_chunks = let(
            array_append(starts, size(sentences) + 1),
            lambda bounds: split_at(sentences, bounds),
        )
        return flatten(nested_chunks)

    def split_at(sentences: Column, bounds: Column) -> Column:
        return transform(
            F.slice(bounds, 2, size(bounds)),
            lambda end, index: transform(
                sequence(bounds[index], end - 1, lit(max_sentences)),
                lambda start: concat_ws(
                    "",
                    F.slice(sentences, start, least(end - start, lit(max_sentences))),
                ),
            ),
        )

    return let(regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0), build_chunks)


def exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lower_ascii,
    keep: Callable[[str], Column] = F.max,
    chunk_hash: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Group documents with identical text after ``normalize``. The ``keep`` aggregate selects one id per group.

    Each input row yields ``doc_id``, ``keep_id``, ``group_size`` (row count), ``kept`` and ``text_sha256`` (of the
    normalized text). Null and empty texts form one group. All rows that share the selected id are marked as kept.
    ``chunk_hash`` collisions affect performance but never the result.
    """
    texts = select_texts(docs).select("doc_id", normalize(col("text")).alias("text"))
    recipes = _build_chunk_recipes(texts, chunk_hash)
    groups = recipes.groupBy("recipe").agg(
        keep("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    members = join_lookup(recipes, groups, ["recipe"]).withColumn(
        "row", explode(sequence(lit(1), "rows"))
    )
    is_kept = col("doc_id") == col("keep_id")
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def _build_chunk_recipes(
    texts: DataFrame, chunk_hash: Callable[[Column], Column]
) -> DataFrame:
    """Build each document's ``recipe`` of verified chunk identifiers, with its input row count in ``rows``."""
    deduplicated = MaterializedStep.of(
        _deduplicate_chunks(_cut(texts), chunk_hash)
    ).rows
    drafts = deduplicated.where("draft IS NOT NULL").select("draft.*", "rows")
    colliding_hashes = deduplicated.where("draft IS NULL").select("hash", "variants")
    if colliding_hashes.isEmpty():
        return drafts.withColumnRenamed("hashes", "recipe")

    with MaterializedStep.of(colliding_hashes) as collisions:
        references = drafts.select("doc_id", explode("hashes").alias("hash")).join(
            collisions, "hash", "left_semi"
        )
        with MaterializedStep.of(
            references.select("doc_id").distinct()
        ) as affected_ids:
            resolved = MaterializedStep.of(
                _resolve_hash_collisions(
                    _cut(texts.join(affected_ids, "doc_id", "left_semi")),
                    collisions,
                    chunk_hash,
                )
            ).rows
    recipe = struct("hashes", "choices").alias("recipe")
    return drafts.join(resolved, _DOCUMENT_KEY, "left").select(
        *_DOCUMENT_KEY, recipe, "rows"
    )


def _cut(texts: DataFrame) -> DataFrame:
    text = col("text")
    return texts.select(
        "doc_id",
        sha2(text, 256).alias("text_sha256"),
        split_into_chunks(text).alias("chunks"),
    )


def _deduplicate_chunks(
    chunked_docs: DataFrame, chunk_hash: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per document with its ``draft`` recipe, and one per colliding ``hash`` with its ``variants``.

    Each draft is attached to an extra null chunk and shares the chunk shuffle, so a single scan produces both.
    """
    draft = struct(
        *_DOCUMENT_KEY,
        transform("chunks", lambda chunk: chunk_hash(chunk)).alias("hashes"),
    )

    def build_entry(chunk: Column) -> Column:
        draft_or_null = when(chunk.isNull(), draft)
        return struct(
            chunk_hash(chunk).alias("hash"),
            chunk.alias("chunk"),
            draft_or_null.alias("draft"),
        )

    entries = chunked_docs.select(
        inline(transform(array_append("chunks", lit(None).cast("string")), build_entry))
    )
    deduplicated = entries.groupBy("hash", "draft").agg(
        sort_array(collect_set("chunk")).alias("variants"), count("*").alias("rows")
    )
    return deduplicated.where("draft IS NOT NULL OR size(variants) > 1")


def _resolve_hash_collisions(
    chunked_docs: DataFrame,
    collisions: DataFrame,
    chunk_hash: Callable[[Column], Column],
) -> DataFrame:
    """Return each document's ``choices``: the position and variant index of every chunk with a colliding hash."""
    chunks = chunked_docs.select(
        *_DOCUMENT_KEY, posexplode_outer("chunks").alias("position", "chunk")
    )
    colliding_chunks = join_lookup(
        chunks.withColumn("hash", chunk_hash(col("chunk"))), collisions, ["hash"]
    )
    choice = struct(
        "position", array_position("variants", col("chunk")).alias("variant")
    )
    return colliding_chunks.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_set(choice)).alias("choices")
    )
