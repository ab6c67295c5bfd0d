"""Job that writes the result of a predefined query to a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventweir.sinks.tables import replace_table


def run_query(
    spark: SparkSession, query: Callable, data_dir: str, output: str
) -> DataFrame:
    """Run a query from ``eventweir.queries`` on the feeds stored in ``data_dir``, replacing the output table."""
    return replace_table(query(spark, data_dir), output)
