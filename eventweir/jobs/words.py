"""Word count jobs over directories of UTF-8 text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators.parsing import tokenize, word_count
from eventweir.sinks.tables import replace_table
from eventweir.sources.feeds import read_lines
from eventweir.sources.landing import stream_lines
from eventweir.streaming.run import StreamRun
from eventweir.streaming.tallies import stream_totals


def count_words(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count the occurrences of each word in a directory of text files, replacing the output table."""
    return replace_table(word_count(read_lines(spark, source)), output)


def watch_words(spark: SparkSession, source: str, output: str, run: StreamRun) -> None:
    """Stream text files from a landing directory and append a word's running count at each occurrence."""
    stream_totals(
        tokenize(stream_lines(spark, source, run.files_per_batch)),
        ["word"],
        output,
        run,
    )
