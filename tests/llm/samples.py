"""Small test corpora. All words, addresses, numbers and keys are synthetic."""

import os
import random
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from eventweir.sources.feeds import from_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "shard bucket start length hash chunk row rows rank score spans kept fingerprint content offset".split()

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sé", "an", "or", "ß", "eth", "ing", "ve"]


def prose(seed, words):
    rng = random.Random(seed)
    separators = [" "] * 9 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(words)
    )


def junk(seed, words):
    return (
        random.Random(seed)
        .choice([" | ", "!! ", "### "])
        .join(prose(seed, words).split())
    )


SHARED_PASSAGE = prose("passage", 60)
BENCHMARK_ITEMS = [
    (2, prose("two", 30)),
    (10, prose("ten", 13)),
    (3, "Short, item!"),
    (4, None),
    (5, "?!"),
    (None, "no id here"),
]


def make_edge_case_documents():
    """Build documents with null, empty, long, duplicate and near-duplicate texts, shared passages and int64 boundary ids."""
    long_text = prose("long", 3000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "é",
        "É",
        "a\x00b  c d 😀 \x1c\x85e",
        "<|endoftext|> it's",
    ]
    texts += [
        long_text,
        long_text.upper(),
        long_text,
        long_text + " end",
        "start " + long_text,
        "ha " * 400,
        "ha " * 300,
        "x" * 5000,
        "x" * 70,
    ]
    texts += [
        f"{prose(seed, 20 + seed)}{SHARED_PASSAGE}{prose(-seed, seed)}"
        for seed in range(1, 15)
    ]
    texts += [
        SHARED_PASSAGE.replace(" ", "\t\r "),
        " ".join(SHARED_PASSAGE.split()[5:18]),
        " ".join(SHARED_PASSAGE.split()[5:17]),
    ]
    texts += [
        f"{prose(seed, 40 * seed)} {text} {BENCHMARK_ITEMS[1][1]}"
        for seed, (_, text) in enumerate(BENCHMARK_ITEMS)
    ]
    texts += ["😀 ann@example.org, 10.0.0.1 or 4111 1111 1111 1111; +1 (202) 555-0100"]
    ids = [-(2**63), 2**63 - 1, *range(-3, len(texts) - 5)]
    random.Random(0).shuffle(ids)
    return list(zip(ids, texts))


def frame(spark, rows, schema="doc_id long, text string"):
    """Build a multi-partition DataFrame with extra columns whose names conflict with the operators' internal columns."""
    return (
        from_rows(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash")))
    )


def write_tables(folder, docs, labels=(), items=BENCHMARK_ITEMS):
    """Write the reports' input tables to ``folder`` and return its path. The pages table reuses the documents."""
    tables = {
        "documents": (docs, {"doc_id": pa.int64(), "text": pa.string()}),
        "labels": (labels, {"doc_id": pa.int64(), "quality": pa.int32()}),
        "benchmark": (items, {"item_id": pa.int64(), "text": pa.string()}),
        "pages": (
            docs,
            {"page_id": pa.int64(), "html": pa.string(), "url": pa.string()},
        ),
    }
    for name, (rows, columns) in tables.items():
        schema = pa.schema(
            columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
        )
        table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def stored(folder, table_name, *columns):
    table = pq.read_table(Path(folder, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_tokenizer(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def loads(placements):
    """Return the sorted token counts per sequence from (length, sequence, offset) tuples, asserting there are no gaps."""
    token_counts = defaultdict(int)
    for length, sequence, offset in sorted(
        placements, key=lambda placement: placement[2]
    ):
        assert offset == token_counts[sequence]
        token_counts[sequence] += length
    return sorted(token_counts.values())
