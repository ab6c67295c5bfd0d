"""Jobs that write web pages to WARC archives and load them back."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.llm.http_bodies import decode_body_column
from eventweir.llm.steps import MaterializedStep
from eventweir.llm.warc import read_archives, resolve_revisits, write_archives
from eventweir.sinks.tables import read_current, replace_table


def archive_pages(
    spark: SparkSession,
    source: str,
    output: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) to an empty folder as WARC archives with deduplicated payloads."""
    write_archives(read_current(spark, source), output, captured_at, min_revisit_bytes)


def load_pages(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load a folder of WARC archives into a table of pages, with one row per response or revisit record.

    Bodies are dechunked, decompressed and decoded using their charset. A revisit gets the HTML of the record it
    references. ``html`` is null if that record is missing or its body cannot be decoded.
    """
    records = read_archives(spark, source).where(
        col("record_type").isin("response", "revisit")
    )
    html = decode_body_column(col("http_head"), col("payload")).alias("html")
    with MaterializedStep.of(
        records.select("record_type", "record_id", "refers_to", "page_id", "url", html)
    ) as pages:
        return replace_table(
            resolve_revisits(pages, "html").select("page_id", "url", "original.html"),
            output,
        )
