"""Synthetic sentences with PII and hard negatives, for training a detector when no annotated text is available."""

from __future__ import annotations

import json
import string
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    length,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    replace,
    struct,
    substr,
    transform,
    xxhash64,
)

from eventweir.llm.pii_candidates import extract_digits, luhn_sum

# Template placeholders, each replaced by a random character. A trailing "!" is replaced by the Luhn check digit.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}

# Context around a value: neutral prefixes, prefixes that mark it as non-PII, and suffixes.
_NEUTRAL_PREFIXES = ["", "~~~~ ~~~~~~~ ", "~~~~~.\n", "~~~~~~: ", '~~~~ = "']
_NON_PII_PREFIXES = [
    "order ",
    "Invoice no. ",
    "serial number: ",
    "commit ",
    'checksum = "',
    "build ",
    "a total of ",
]
_SUFFIXES = ["", " and so on", ".", ", thanks", '" there', "\nNext"]

# For each kind: cue prefixes, formats that are PII without a cue, formats that require a cue, and hard negatives.
_FORMATS_BY_KIND = {
    "email": (
        ["email ", "Write to ", "contact: "],
        [
            "~~~~ [at] ~~~~~ [dot] com",
            "~~.~~~(at)~~~~~.org",
            "~~~#[at]~~~.~~~~.net",
            "~~~~~ at ~~~~ dot ~~ dot ~~",
        ],
        ["~~~~~ at ~~~~~~ dot com"],
        ["~~~~~ at ~~~~.~~~~ a dot "],
    ),
    "ip": (
        ["IP ", "client address: ", "login from "],
        [
            "2%%%:%%%:%%%%:%:%%:%%%%:%%%:%%%%",
            "2%%%:%%%::%%:%%%%",
            "fe80::%%%:%%%%:%%%%",
            "1##[.]##[.]#[.]1##",
        ],
        ["fe80::%%"],
        ["##:##:##", "#:##:##:##", "~~~ :: ~~~", "add::face", "a::b", "#::#"],
    ),
    "card": (
        ["card ", "Visa no. ", "card number: "],
        [
            "4##############!",
            "5### #### #### ###!",
            "4###-####-####-###!",
            "4###.####.####.###!",
            "3### ###### ####!",
        ],
        [
            "4###############",
            "5### #### #### ####",
            "4###-####-####-####",
            "3### ###### #####",
        ],
        ["0.################", "####-####-####-####-####", "ab################cd"],
    ),
    "phone": (
        ["phone ", "Tel. ", "call me on ", "fax: "],
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+# (###) ###-####",
            "+## ## #### ####",
            "0# ## ## ## ##",
        ],
        ["##########", "0### #######", "### ### ####", "0##/#######", "#### ### ###"],
        [
            "1## ### ###",
            "1#.###.###",
            "2# 3# 4# 5# 6#",
            "19## 19## 20##",
            "#.##########",
            "ab##########",
            "#########cd",
        ],
    ),
    "national_id": (
        ["SSN ", "social security number ", "tax id: "],
        ["###-##-####"],
        ["#########", "### ## ####"],
        ["#-###-##-####", "#.#########", "ab#########", "#########cd", "#####-####"],
    ),
    "secret": (
        ['token = "', "api_key: ", "Bearer ", "the password is ", "SECRET="],
        ["~~~_*****************#******************", "~~-************#***********"],
        ["%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"],
        [
            "~~~~~~~-~~~~~~~~~-20##",
            "~~~-" * 6 + "##",
            "~~~~~~_~~~~~_~~~~~~~_v#",
            "#" * 24,
            "####-" * 4 + "####",
        ],
    ),
}


def generate_synthetic_examples(
    spark: SparkSession, per_template: int = 10, seed: int = 0
) -> DataFrame:
    """Generate sentences as ``text``, labelled with their PII ``spans`` (``kind``, ``start``, ``end``)."""
    templates = [
        {"before": prefix, "shape": value_format, "kind": kind}
        for prefix, value_format, kind in _build_templates()
    ]
    template_array = from_json(
        lit(json.dumps(templates)),
        "array<struct<before: string, shape: string, kind: string>>",
    )
    template_rows = spark.range(per_template * len(templates)).withColumn(
        "template", template_array[col("id") % len(templates)]
    )
    row_seed = xxhash64("id", lit(seed))
    parts = template_rows.select(
        "template.kind",
        _fill_template(col("template.before"), row_seed).alias("before"),
        _fill_template(col("template.shape"), row_seed).alias("value"),
        lit(_SUFFIXES)[pmod(row_seed, lit(len(_SUFFIXES)))].alias("after"),
    )
    check_digit = pmod(
        -luhn_sum(concat(extract_digits(col("value")), lit("0"))), lit(10)
    ).cast("string")
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts.select(
        concat("before", replace("value", lit("!"), check_digit), "after").alias(
            "text"
        ),
        F.filter(array(span), lambda span: span["kind"].isNotNull()).alias("spans"),
    )


def _build_templates() -> list[tuple[str, str, str | None]]:
    """Return (prefix, value format, kind) templates. The kind is None if the value is not PII in that context."""
    templates = []
    for kind, (
        cues,
        standalone_formats,
        contextual_formats,
        hard_negatives,
    ) in _FORMATS_BY_KIND.items():
        cases = [
            (cues + _NEUTRAL_PREFIXES, standalone_formats, kind),
            (cues, contextual_formats, kind),
            (_NON_PII_PREFIXES, standalone_formats, None),
            (
                _NEUTRAL_PREFIXES + _NON_PII_PREFIXES,
                contextual_formats + hard_negatives,
                None,
            ),
        ]
        for prefixes, formats, label in cases:
            templates += product(prefixes, formats, [label])
    return templates


def _fill_template(template: Column, row_seed: Column) -> Column:
    alphabets = map_from_arrays(lit(list(_ALPHABETS)), lit(list(_ALPHABETS.values())))

    def sample_character(symbol: Column, index: Column) -> Column:
        choices = coalesce(alphabets[symbol], symbol)
        return substr(
            choices,
            pmod(xxhash64(row_seed, template, index), length(choices)) + 1,
            lit(1),
        )

    return concat_ws(
        "", transform(regexp_extract_all(template, lit("(?s)."), 0), sample_character)
    )
