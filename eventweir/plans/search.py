"""Binary search over sorted array columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


def with_count_at_most(
    df: DataFrame, output_col: str, array_col: str, value: Column, max_length: int
) -> DataFrame:
    """Add ``output_col``, the number of elements <= ``value`` in the ascending array ``array_col``, or 0 for nulls.

    The binary search is unrolled into one projection per step. Spark generates code for those, whereas it would
    interpret a loop written with ``aggregate`` at several times the cost. Generated code passes the array between
    steps without copying it, so keep ``df`` within ``spark.sql.codegen.maxFields`` columns.
    """
    search_df = df.withColumns({"_sought": value, "_count": lit(0)})
    for bit in reversed(range(max_length.bit_length())):
        step_expr = f"_count + if(get({array_col}, _count + {(1 << bit) - 1}) <= _sought, {1 << bit}, 0)"
        search_df = search_df.withColumn("_count", expr(step_expr))
    # The explode blocks predicate pushdown, which would double the size of a filter on the result at each step.
    return search_df.withColumn(output_col, expr("explode(array(_count))")).drop(
        "_sought", "_count"
    )
