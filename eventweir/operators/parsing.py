"""Parse raw text into words and typed click events. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    size,
    split,
    struct,
    timestamp_millis,
    when,
)

from eventweir.functions.text import split_fields, trim_control_chars

OK = "ok"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"
_EPOCH_MILLIS = r"\A[+-]?[0-9]{1,13}\z"


def tokenize(df: DataFrame, text_col: str = "line", separator: str = " ") -> DataFrame:
    """Split text into one row per ``word``, preserving case and punctuation."""
    return df.select(explode(split_fields(text_col, separator)).alias("word"))


def word_count(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Count the occurrences of each distinct ``word`` as ``cnt``."""
    return tokenize(df, text_col).groupBy("word").agg(count("*").alias("cnt"))


def parse_clicks(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status``, ``user_id``, ``url`` and ``ts`` to log lines of the form ``user, url, epoch millis``.

    Fields are trimmed and may be empty; any after the third are ignored. A malformed line never fails the job:
    its status identifies the error and its three parsed values are null.
    """
    user, url, raw_ts = (
        trim_control_chars(get("_fields", index)) for index in range(3)
    )
    ts = when(raw_ts.rlike(_EPOCH_MILLIS), timestamp_millis(raw_ts.try_cast("long")))
    # The explode blocks predicate pushdown, so each line is parsed once instead of again in every downstream filter.
    click_struct = explode(
        array(struct(user.alias("user_id"), url.alias("url"), ts.alias("ts")))
    )
    parsed = df.withColumn("_fields", split(line_col, ",", 4)).withColumn(
        "_click", click_struct
    )
    is_valid = col("_click.ts").isNotNull()
    status = (
        when(is_valid, OK).when(size("_fields") < 3, TOO_FEW_FIELDS).otherwise(BAD_TIME)
    )
    click_cols = (
        when(is_valid, col("_click")[name]).alias(name)
        for name in ("user_id", "url", "ts")
    )
    return parsed.select(*df.columns, status.alias("status"), *click_cols)


def get_valid_clicks(parsed: DataFrame) -> DataFrame:
    """Return the clicks that ``parse_clicks`` parsed successfully."""
    return parsed.where(col("status") == OK).select("seq", "user_id", "url", "ts")


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that ``parse_clicks`` could not parse, with their error status."""
    return parsed.where(col("status") != OK).select("seq", "line", "status")
