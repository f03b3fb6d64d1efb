"""Brute-force reference implementations used to verify the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowercase_words(text: str) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text))


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbors, labels = defaultdict(list), {}
    for src, dst in edges:
        neighbors[src].append(dst)
        neighbors[dst].append(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbors[node]
    return labels


def unigram_scores(texts: dict[int, str], held_out: set[int]) -> dict[int, tuple]:
    """Return ``(n_tokens, n_known, train_tokens, base_score)`` for each document."""
    tokens_by_id = {
        doc_id: [*lowercase_words(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if doc_id not in held_out
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return {
        doc_id: (
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens),
        )
        for doc_id, tokens in tokens_by_id.items()
    }


def find_repeated_spans(texts: dict[int, str], window: int) -> dict[int, tuple]:
    """Return ``(n_bytes, spans, kept)`` for each document."""
    bytes_by_id = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + window]
        for data in bytes_by_id.values()
        for i in range(len(data) - window + 1)
    )
    results = {}
    for doc_id, data in bytes_by_id.items():
        is_repeated = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                is_repeated[i : i + window] = True
        spans = [match.span() for match in re.finditer(b"\x01+", is_repeated.tobytes())]
        results[doc_id] = (
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~is_repeated].tobytes(),
        )
    return results


def simhash_groups(texts: dict[int, str], max_distance: int = 2) -> list[tuple]:
    """Cluster documents by SimHash and return sorted ``(doc_id, fingerprint, component_id)`` tuples."""
    fingerprints = {}
    for doc_id, text in texts.items():
        words = lowercase_words(text)
        shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
        hashes = np.array(
            [
                xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
                for shingle in shingles
            ],
            np.uint64,
        )
        fingerprints[doc_id] = sum(
            1 << bit
            for bit in range(64)
            if 2 * np.count_nonzero(hashes & 1 << bit) > len(hashes)
        )
    similar_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in connected_components(
            fingerprints, similar_pairs
        ).items()
    )


def duplicate_lines(
    texts: dict[int, str], shingle_chars: int = 7, threshold: float = 0.8
) -> list[tuple]:
    """Return near-duplicate lines as sorted ``(doc_id, line_no, kept_doc_id, kept_line_no)`` tuples."""
    shingles = {}
    for doc_id, text in texts.items():
        for line_no, line in enumerate(text.split("\n")):
            if line := line.strip(" \t\x0b\x0c\r").lower():
                shingles[doc_id, line_no] = {
                    line[i : i + shingle_chars]
                    for i in range(max(len(line) - shingle_chars + 1, 1))
                }
    similar_pairs = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= threshold
    )
    return sorted(
        (*line_key, *kept_key)
        for line_key, kept_key in connected_components(shingles, similar_pairs).items()
        if line_key != kept_key
    )


def rule_counts(text: str) -> tuple:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)`` for the text."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)
