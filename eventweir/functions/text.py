"""Functions for splitting, trimming, hashing and formatting strings.

The ``*_sql`` functions return SQL strings, so the same definition can be used in DataFrame expressions and in the
bodies of registered SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
)


def split_fields_sql(expr: str, separator: str) -> str:
    """Return SQL that splits ``expr`` on a single-character ``separator``.

    Leading and interior empty fields are kept and trailing ones are dropped, so a string of only separators yields
    an empty array. An empty string yields one empty field.
    """
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    pattern = separator if separator.isalnum() else "\\" + separator
    trimmed = f"trim(TRAILING {_quote_sql_string(separator)} FROM {expr})"
    return f"if({expr} != '' AND {trimmed} = '', array(), split({trimmed}, {_quote_sql_string(pattern)}))"


def split_fields(column: str, separator: str) -> Column:
    """Split the named column into fields. See ``split_fields_sql``."""
    return F.expr(split_fields_sql(_quote_sql_identifier(column), separator))


def string_hash31_sql(expr: str) -> str:
    """Return SQL for the base-31 polynomial hash of the UTF-16 code units of ``expr``, wrapped to a signed int."""
    # Code points above 65535 are encoded as surrogate pairs. High surrogates start at 55296, low ones at 56320.
    return f"""aggregate(
        transform(split({expr}, ''), symbol -> ascii(symbol)),
        0L,
        (code, point) -> 4294967295 & if(
            point < 65536,
            code * 31 + point,
            (code * 31 + 55296 + (point - 65536) div 1024) * 31 + 56320 + point % 1024),
        code -> int(if(code < 2147483648, code, code - 4294967296)))"""


def string_hash31(column: str) -> Column:
    """Return the hash code of the named column. See ``string_hash31_sql``."""
    return F.expr(string_hash31_sql(_quote_sql_identifier(column)))


def trim_control_chars(text: Column) -> Column:
    """Trim leading and trailing characters up to and including U+0020. Other Unicode whitespace is preserved."""
    return btrim(text, lit("".join(map(chr, range(0x21)))))


def format_nullable(value: Column) -> Column:
    """Cast ``value`` to a string, rendering nulls as ``"null"``."""
    return coalesce(value.cast("string"), lit("null"))


def format_quoted(value: Column) -> Column:
    """Format ``value`` in single quotes, without escaping."""
    return concat(lit("'"), format_nullable(value), lit("'"))


def format_labelled(label: Column, value: Column) -> Column:
    """Format the two columns as ``label: value``."""
    return concat(format_nullable(label), lit(": "), format_nullable(value))


def format_record(name: str, fields: Mapping[str, Column]) -> Column:
    """Format a record as ``name{field=value, ...}`` on one line, replacing each CR or LF in a value with a space."""
    body = concat_ws(
        ", ",
        *(
            concat(lit(f"{key}="), format_nullable(value))
            for key, value in fields.items()
        ),
    )
    return concat(lit(name + "{"), regexp_replace(body, "[\r\n]", " "), lit("}"))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_sql_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
