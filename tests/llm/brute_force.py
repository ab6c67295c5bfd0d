"""Brute-force reference implementations that compute the expected reports from lists of (id, text)."""

import base64
import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations, groupby

import xxhash


def encode_utf8(text):
    return (text or "").encode()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def windows(items, size):
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def _compute_removal_masks(docs, size):
    """Yield (id, kept items, removal mask) per (id, sequence), removing n-grams that also occur under a smaller id."""
    min_id_by_ngram = {}
    for doc_id, items in sorted(docs, reverse=True):
        min_id_by_ngram.update(dict.fromkeys(windows(items, size), doc_id))
    for doc_id, items in docs:
        mask = [False] * len(items)
        for start, ngram in enumerate(windows(items, size)):
            if min_id_by_ngram[ngram] < doc_id:
                mask[start : start + size] = [True] * size
        yield doc_id, [
            item for item, is_removed in zip(items, mask) if not is_removed
        ], mask


def repeated_words(docs, ngram_size=13):
    tokenized_docs = [
        (doc_id, tuple(encode_utf8(text).split())) for doc_id, text in docs
    ]
    return [
        (doc_id, len(mask), sum(mask), b" ".join(kept_words))
        for doc_id, kept_words, mask in _compute_removal_masks(
            tokenized_docs, ngram_size
        )
    ]


def repeated_bytes(docs, min_length=50):
    for doc_id, kept_bytes, mask in _compute_removal_masks(
        [(doc_id, encode_utf8(text)) for doc_id, text in docs], min_length
    ):
        yield doc_id, len(mask), sum(mask), sum(
            is_removed for is_removed, _ in groupby(mask)
        ), bytes(kept_bytes)


def find_exact_duplicates(docs):
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[encode_utf8(text).lower()].append(doc_id)
    return [
        (i, max(ids), len(ids), i == max(ids), sha256(text))
        for text, ids in ids_by_text.items()
        for i in ids
    ]


def simhash(text, shingle_size=3):
    words = encode_utf8(text).lower().split()
    shingles = windows(words, min(shingle_size, len(words))) if words else []
    hash_counts = Counter(
        xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles
    )
    bit_counts = (
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def find_near_duplicates(docs, max_distance=2):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    cluster_ids = {
        fingerprint: doc_id
        for doc_id, fingerprint in sorted(fingerprints, reverse=True)
    }
    edges = [
        (a, b)
        for a, b in combinations(cluster_ids, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    while any(cluster_ids[a] != cluster_ids[b] for a, b in edges):
        for a, b in edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    return [
        (doc_id, f"{fingerprint:016x}", cluster_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    ]


def compute_benchmark_overlap(docs, benchmark_items, ngram_size=13):
    def tokenize(text):
        return tuple(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_utf8(text).lower())
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for ngram in windows(words, min(ngram_size, len(words))) if words else []:
            item_ids_by_ngram[ngram].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in sizes:
            for start, candidate in enumerate(windows(words, size)):
                if candidate in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[candidate] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), tuple(sorted(matched_positions)), tuple(
            sorted(map(str, matched_item_ids))
        ), is_contaminated


def find_strict_pii_spans(text):
    """Return the spans that match the strict PII formats, ordered by kind and then by start offset."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card_number(value):
        luhn_terms = [
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def build_archive_records(pages):
    min_id_by_payload = {
        encode_utf8(html): page_id
        for page_id, html in sorted(pages, key=lambda page: -page[0])
    }
    for page_id, html in pages:
        payload = encode_utf8(html)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None)
            if min_id_by_payload[payload] == page_id
            else ("revisit", min_id_by_payload[payload])
        )
        yield page_id, len(payload), digest, *type_and_reference


def encode_text(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def chunk_documents(docs, tokenizer, capacity=2048):
    for doc_id, text in docs:
        token_ids = encode_text(tokenizer, text)
        end_offsets = range(len(token_ids), 0, -capacity)[::-1]
        for chunk_index, end in enumerate(end_offsets):
            chunk = token_ids[max(end - capacity, 0) : end]
            yield doc_id, chunk_index, end - len(chunk), len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def compute_best_fit_loads(lengths, capacity):
    """Return each sequence's token count after best-fit decreasing bin packing, in ascending order."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)
