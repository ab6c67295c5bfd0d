"""Tests for column expressions and duration parsing."""

import pytest
from pyspark.sql.functions import col

from eventweir.functions.text import (
    format_record,
    format_quoted,
    split_fields,
    string_hash31,
)
from eventweir.functions.time import (
    floor_time,
    millis,
    to_positive_millis,
    count_steps,
    format_utc_timestamp,
)
from tests.helpers import assert_rows, events


def test_parses_durations():
    assert [
        millis(duration)
        for duration in ("1 second", "-5 seconds", "15 minutes", "2days", 7)
    ] == [
        1_000,
        -5_000,
        900_000,
        172_800_000,
        7,
    ]
    assert count_steps("1 hour", "30 minutes") == 2


@pytest.mark.parametrize(
    "attempt",
    [
        lambda: millis("soon"),
        lambda: millis("1 month"),
        lambda: to_positive_millis(0),
        lambda: count_steps(10, 3),
    ],
)
def test_rejects_invalid_durations(attempt):
    with pytest.raises(ValueError):
        attempt()


@pytest.mark.parametrize("separator", [" ", ",", ".", "'", "\\", "x"])
def test_split_drops_only_trailing_empty_fields(spark, separator):
    cases = {"a_b": ("a", "b"), "_a__b__": ("", "a", "", "b"), "": ("",), "__": ()}
    df = events(
        spark,
        "text string",
        [(text.replace("_", separator),) for text in cases] + [(None,)],
    )
    assert_rows(
        df.select("seq", split_fields("text", separator)),
        list(enumerate([*cases.values(), None], 1)),
    )


def test_hash_uses_utf16_code_units_and_wraps_on_overflow(spark):
    hashes = {
        "": 0,
        "ab": 3105,
        "polygenelubricants": -(2**31),
        "\U0001f600": 1_772_899,
        "a\n\0": 93_527,
        None: None,
    }
    df = events(spark, "text string", [(text,) for text in hashes])
    assert_rows(df.select("text", string_hash31("text")), hashes.items())


def test_timestamps_are_floored_and_formatted_in_utc(spark):
    df = events(spark, "ts long", [(-1,), (0,), (10_250,), (3_600_007,), (19_100,)])
    assert_rows(
        df.select(floor_time("ts", "10 seconds"), format_utc_timestamp("ts")),
        [
            (-10_000, "1969-12-31 23:59:59.999"),
            (0, "1970-01-01 00:00:00.0"),
            (10_000, "1970-01-01 00:00:10.25"),
            (3_600_000, "1970-01-01 01:00:00.007"),
            (10_000, "1970-01-01 00:00:19.1"),
        ],
    )


def test_formats_record_as_single_line(spark):
    df = events(spark, "url string, cnt int", [("it's\r\nhere", 2), (None, None)])
    line = format_record(
        "Views", {"url": format_quoted(col("url")), "count": col("cnt")}
    )
    assert_rows(
        df.select(line),
        [("Views{url='it's  here', count=2}",), ("Views{url='null', count=null}",)],
    )
