"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return (text or "").encode().lower().decode()


def shingles(text, n):
    words = re.findall(NON_WHITESPACE_PATTERN, lower(text))
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def jaccard(rows, n, threshold):
    """Return the ID, shingle count, connected component ID and degree of each row."""
    shingle_sets = [shingles(text, n) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    candidates = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    components = {i: {i} for i in range(len(rows))}
    degrees = Counter()
    for a, b in combinations(candidates, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update((a, b))
            if components[a] is not components[b]:
                components.update(
                    dict.fromkeys(merged := components[a] | components[b], merged)
                )
    return [
        (
            doc_id,
            len(shingle_sets[i]),
            min(rows[j][0] for j in components[i]),
            degrees[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


def find_runs(mask):
    spans, start = [], 0
    for is_set, run in groupby(mask):
        end = start + len(list(run))
        spans += [(start, end)] * is_set
        start = end
    return spans


def repeats(rows, width):
    """Return the ID, removed duplicate spans and remaining bytes of each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for i in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[i : i + width], doc_id)
    result = []
    for doc_id, data in encoded_docs:
        removal_mask = [False] * len(data)
        for i in range(len(data) - width + 1):
            if doc_id is not None and first_doc_ids[data[i : i + width]] < doc_id:
                removal_mask[i : i + width] = [True] * width
        result.append(
            (
                doc_id,
                find_runs(removal_mask),
                bytes(b for b, removed in zip(data, removal_mask) if not removed),
            )
        )
    return result


def contamination(rows, items, window):
    """Return the ID, word count, contaminated word count and matching item IDs of each row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = re.findall(ALPHANUMERIC_PATTERN, lower(text))
        for i in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[i : i + window])].add(item_id)
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    result = []
    for doc_id, text in rows:
        words = re.findall(ALPHANUMERIC_PATTERN, lower(text))
        matched_positions = set()
        matched_ids = set()
        for n in ngram_lengths:
            for i in range(len(words) - n + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[i : i + n])):
                    matched_positions.update(range(i, i + n))
                    matched_ids |= item_ids
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


def counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    words = re.findall(NON_WHITESPACE_PATTERN, text)
    lines = [
        line for line in text.split("\n") if re.search(NON_WHITESPACE_PATTERN, line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
