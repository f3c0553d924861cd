"""Naive reference implementations used to verify the operators."""

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import combinations, groupby

import xxhash


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def held_out(doc_id, num_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 2


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 8))
    starts = [
        start
        for start, ngram in enumerate(sliding_windows(tokens, 8))
        if counts[ngram] > 1
    ]
    repeated_count = len({start + offset for start in starts for offset in range(8)})
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        repeated_count,
        len(tokens) < 20 or 100 * repeated_count > 30 * len(tokens),
    )


def remove_duplicate_substrings(docs, length):
    """Yield ``doc_id``, total and removed byte counts, removed span count and remaining bytes."""
    ranked = [
        (n, math.inf if n is None else n, (text or "").encode()) for n, text in docs
    ]
    first_rank = {}
    for _, rank, data in sorted(ranked, key=lambda doc: doc[1]):
        for start in range(len(data) - length + 1):
            first_rank.setdefault(data[start : start + length], rank)
    for doc_id, rank, data in ranked:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_rank[data[start : start + length]] < rank:
                duplicate_mask[start : start + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), sum(duplicate_mask), sum(
            key for key, _ in groupby(duplicate_mask)
        ), remaining


def compute_contamination(docs, benchmark):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = {}
    for item_id, text in benchmark:
        for ngram in sliding_windows(tokenize(text), min(len(tokenize(text)), 13) or 1):
            ngram_index.setdefault(ngram, set()).add(item_id)
    widths = set(map(len, ngram_index))
    for doc_id, text in docs:
        tokens = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for width in widths:
            for start, ngram in enumerate(sliding_windows(tokens, width)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + width))
                    item_ids |= ngram_index[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))))
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        yield doc_id, len(tokens), len(matched_positions), len(
            item_ids
        ), digest, is_contaminated


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = sliding_windows(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        smaller, larger = sorted([find_root(left), find_root(right)])
        parent[larger] = smaller
    return {node: find_root(node) for node in nodes}


def find_hamming_pairs(values, max_distance):
    pairs = combinations(set(values), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def language_model_scores(docs, order, smoothing):
    """Yield ``doc_id``, total, known and training token counts, and unigram and n-gram scores."""
    sequences = [
        (n, [None, *words(ascii_lower(text)), None], is_train)
        for n, text, is_train in docs
    ]
    ngram_counts = Counter()
    context_counts = Counter()
    for _, tokens, is_train in sequences:
        for end in range(1, len(tokens) * is_train):
            for start in range(max(end - order + 1, 0), end + 1):
                ngram_counts[tuple(tokens[start : end + 1])] += 1
                context_counts[tuple(tokens[start:end])] += 1
    unigram_denominator = (
        context_counts[()] + sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / unigram_denominator
        prior = (
            smoothing.strength * max(context_counts[ngram[:-1]], 1) ** smoothing.growth
        )
        return (ngram_counts[ngram] + prior * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior
        )

    def score(tokens, length):
        ends = range(2, len(tokens) + 1)
        return sum(
            math.log10(probability(tuple(tokens[max(n - length, 0) : n]))) for n in ends
        )

    for doc_id, tokens, _ in sequences:
        known_count = sum(ngram_counts[token,] > 0 for token in tokens[1:])
        yield doc_id, len(tokens) - 1, known_count, context_counts[()], score(
            tokens, 1
        ), score(tokens, order)


def find_seed_spans(text):
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_valid_card(match):
        luhn_terms = [
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(extract_digits(match)[::-1])
        ]
        return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    pii_detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(float, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]
