"""Jobs that find duplicate documents and remove duplicate substrings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from eventweir.llm import substring_dedup, suffix_dedup
from eventweir.llm.exact_dedup import exact_duplicates
from eventweir.llm.simhash import near_duplicates
from eventweir.sinks.tables import read_current, replace_table


def find_exact_duplicates(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text, ignoring ASCII case."""
    return replace_table(exact_duplicates(read_current(spark, source)), output)


def find_near_duplicates(
    spark: SparkSession,
    source: str,
    output: str,
    shingle: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """List each document with its SimHash and the smallest id in its connected component of near-duplicates."""
    return replace_table(
        near_duplicates(read_current(spark, source), shingle, max_distance), output
    )


def remove_repeated_words(
    spark: SparkSession, source: str, output: str, window: int = 13
) -> DataFrame:
    """Remove n-grams of ``window`` words that also occur in a document with a smaller id.

    Remaining words are joined by single spaces. ``repeats`` records what was removed and where it first occurred.
    """
    cleaned = substring_dedup.remove_repeated_words(read_current(spark, source), window)
    return replace_table(cleaned.withColumnRenamed("kept", "text"), output)


def remove_repeated_bytes(
    spark: SparkSession, source: str, output: str, length: int = 50
) -> DataFrame:
    """Remove substrings of ``length`` bytes that also occur in a document with a smaller id.

    Partial UTF-8 characters left by a removal become U+FFFD. ``spans`` records the removed ranges.
    """
    cleaned = suffix_dedup.remove_repeated_bytes(read_current(spark, source), length)
    text = make_valid_utf8(col("kept").cast("string"))
    return replace_table(cleaned.withColumn("text", text).drop("kept"), output)
