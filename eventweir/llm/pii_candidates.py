"""Generate candidate PII spans and the features a model uses to separate true matches from false positives.

All patterns run in linear time and constant stack space on any input: unbounded quantifiers are possessive, and a
lookbehind prevents a failed match from being retried inside the same run of characters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from eventweir.llm.expressions import let, scan

KINDS = ("email", "ip", "card", "phone", "national_id", "secret")
CONTEXT_CHARS = 32

# Context keywords that precede each kind of PII, and keywords that precede a non-PII number or code.
CUES = {
    "email": "e-?mail|mail|write|contact|reach",
    "ip": "ip|ipv[46]|host|client|address|from",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|taxpayer|tax id",
    "secret": "token|key|secret|password|bearer",
}
NON_PII_CUES = "order|invoice|serial|isbn|sku|part|ticket|version|build|section|commit|sha[0-9]*|md5|checksum|total"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPELLED_AT = r"(?: ?\[at\] ?| ?\(at\) ?| at )"
_SPELLED_DOT = r"(?: ?\[dot\] ?| ?\(dot\) ?| dot |\.)"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, doubling every second digit from the right. Valid numbers give a multiple of ten."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    values = regexp_extract_all(reverse(digits), lit("[0-9]"), 0).cast("array<int>")
    terms = transform(
        values,
        lambda digit, index: when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return aggregate(terms, lit(0), lambda total, term: total + term)


def _is_ipv4(value: Column) -> Column:
    return value.rlike(rf"\A(?>{_OCTET}\.){{3}}{_OCTET}\z")


def _is_card(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda digits: length(digits).between(13, 19) & (luhn_sum(digits) % 10 == 0),
    )


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost, non-overlapping matches of ``pattern`` that pass ``check``.

    Every match must contain one of the substrings in ``needs``, or a digit if ``needs`` is empty. Texts that fail this
    prefilter are skipped.
    """

    kind: str
    pattern: str
    needs: tuple[str, ...] = ()
    check: Callable[[Column], Column] | None = None

    def candidates(self, text: Column, has_digit: Column) -> Column:
        """Return structs of ``kind``, ``start``, ``end`` (in code points), ``value``, ``before`` and ``after``."""

        def build_candidates(matches: Column, gaps: Column) -> Column:
            ends = scan(
                transform(
                    matches, lambda value, index: length(gaps[index]) + length(value)
                ),
                lambda a, b: a + b,
            )
            return transform(
                ends,
                lambda end, index: struct(
                    lit(self.kind).alias("kind"),
                    (end - length(matches[index])).alias("start"),
                    end.alias("end"),
                    matches[index].alias("value"),
                    right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                    left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
                ),
            )

        def locate_matches(matches: Column) -> Column:
            return when(
                size(matches) > 0,
                let(
                    split(text, self.pattern),
                    lambda gaps: build_candidates(matches, gaps),
                ),
            )

        passes_prefilter = (
            reduce(or_, map(text.contains, self.needs)) if self.needs else has_digit
        )
        spans = when(
            passes_prefilter,
            let(regexp_extract_all(text, lit(self.pattern), 0), locate_matches),
        )
        if self.check:
            spans = F.filter(spans, lambda candidate: self.check(candidate["value"]))
        return coalesce(spans, array())


# Formats that are always treated as PII.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs=("@",),
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", check=_is_ipv4
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", check=_is_card),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", needs=("+",), check=_is_phone
    ),
)

# Formats that may be PII. Their matches can overlap each other and the strict matches.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_SPELLED_AT}[\w-]{{1,63}}+(?:{_SPELLED_DOT}[\w-]{{1,63}}+){{1,5}}",
        needs=("[at]", "(at)", " dot "),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}+(?![\w:])",
        needs=(":",),
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]{0,2}+(?:(?:\[\.\]|\.)[0-9]{1,3}+){3}(?![0-9])",
        needs=("[.]",),
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?<![0-9-][0-9])[0-9]{3}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(0-9])(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?"
        r"(?:[0-9]{1,2}(?:[ .][0-9]{2}){4}|(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4})(?![0-9])",
    ),
    CandidateGenerator(
        "national_id", r"[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator("secret", r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+"),
)


def generate_candidates(
    text: Column, has_digit: Column, generators: tuple[CandidateGenerator, ...]
) -> Column:
    return concat(*(generator.candidates(text, has_digit) for generator in generators))


def features(candidate: Column) -> dict[str, Column]:
    """Return a candidate's format and context features as small non-negative integers, keyed by name."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def count_matches(pattern: str, max_count: int) -> Column:
        return least(regexp_count(value, lit(pattern)), lit(max_count))

    def follows_cue(cue_pattern: str) -> Column:
        """Check whether a cue word precedes the value, with at most two short words in between."""
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cue_pattern})(?:\P{{L}}+\p{{L}}{{1,6}}){{0,2}}\P{{L}}*\z"
        )

    feature_cols = {f"is_{name}": kind == name for name in KINDS} | {
        "digits": count_matches("[0-9]", 20),
        "letters": count_matches("[A-Za-z]", 5),
        "groups": count_matches("[0-9A-Za-z]+", 9),
        "letters_after_digits": count_matches("[0-9][A-Za-z]", 3),
        "spaces": count_matches(" ", 5),
        "dots": count_matches(r"\.", 5),
        "dashes": count_matches("-", 5),
        "has_brackets": value.rlike(r"[(\[]"),
        "has_plus": value.startswith("+"),
        "has_leading_zero": value.startswith("0"),
        "has_double_colon": value.contains("::"),
        "has_mixed_case": value.rlike("[a-z]") & value.rlike("[A-Z]"),
        "passes_luhn": _is_card(value),
        "continues_left": before.rlike(r"(?:[0-9A-Za-z]|[0-9][.,/-])\z"),
        "continues_right": after.rlike(r"\A(?:[0-9A-Za-z]|[.,/-][0-9])"),
        "is_assigned": before.rlike(r"[=:]\s*[\"']?\z"),
        "follows_cue": reduce(
            or_,
            (
                (kind == name) & follows_cue(cue_pattern)
                for name, cue_pattern in CUES.items()
            ),
        ),
        "follows_harmless_cue": follows_cue(NON_PII_CUES),
    }
    return {name: column.cast("int") for name, column in feature_cols.items()}
