"""Word counts over free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.jobs import words
from eventweir.queries.fragments import split_text
from eventweir.sinks.files import text_files
from eventweir.sinks.tables import read_table
from eventweir.sources.feeds import TEXT_LINES
from eventweir.storage import create_work_folder
from eventweir.streaming.replay import Replay

_WORDS = f"(SELECT unnest({split_text('line', ' ')}) AS word FROM text_lines)"


def word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word, reading the input as a folder of text files."""
    with text_files(TEXT_LINES.stored_in(spark, data_dir)) as source_dir:
        return words.count_words(
            spark, source_dir, create_work_folder(spark, "word-counts")
        )


WORD_COUNT_FILES_SQL = f"SELECT word, count(*) AS cnt FROM {_WORDS} GROUP BY word"


def stream_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running word counts from a text stream, with one row per occurrence."""
    with Replay(spark, data_dir, TEXT_LINES) as replay:
        words.watch_words(spark, replay.source, replay.output, replay.run)
    return read_table(spark, replay.output)


STREAM_WORD_TOTALS_SQL = (
    f"SELECT word, row_number() OVER (PARTITION BY word) AS total FROM {_WORDS}"
)
