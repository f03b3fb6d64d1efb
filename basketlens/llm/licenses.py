"""License detection for document text.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum hash in each window of character n-grams,
so any shared passage of a guaranteed length shares a fingerprint. An inverted index of template
fingerprints yields candidate templates and positions. Each candidate is verified by word alignment, in a
band around the diagonals on which fingerprints matched. Document text is never shuffled.

A one-line license statement is identified by the license name and version, which may be separated from
its prefix words. Names too short to guarantee a fingerprint are also matched by literal substring search.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from basketlens.llm.arrays import (
    CACHE_BATCH_BYTES,
    Batches,
    NormalizedTexts,
    from_code_points,
    to_code_points,
    fold,
    ngram_hashes,
    find_matching_indices,
    minimizer_positions,
    lengths_to_offsets,
    rebatch,
    run_start_mask,
)
from basketlens.llm.corpus import ID, TEXT, texts
from basketlens.llm.license_templates import TEMPLATES, LicenseTemplate

# Templates are shipped to every task. The full SPDX license list is about a third of this limit.
MAX_TEMPLATE_CHARS = 16 * 2**20

_GRAM_CHARS, _WINDOW_GRAMS = 10, 6
GUARANTEED_MATCH_CHARS = _GRAM_CHARS + _WINDOW_GRAMS - 1
_FILTER_SHIFT = np.uint64(44)
# Band padding on each side of the matched diagonals (words), and maximum drift between hits in one passage (characters).
_BAND_WORDS, _DRIFT_CHARS = 8, 256
# Shorter templates are statements. Every word after the prefix distinguishes the license, so all of them must match.
_STATEMENT_WORDS = 15
# Prefix words that precede a license name, and how many extra words may be interleaved, as in "under the terms of the".
_LEAD_WORDS = frozenset({"under", "the", "a"})
_ASIDE_WORDS = 8
_MATCH, _MISMATCH, _GAP = 2, -1, -1

_SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32()})
_FINDING_SCHEMA = pa.schema(
    {
        ID: pa.int64(),
        "license": pa.string(),
        "coverage": pa.float64(),
        "matched_words": pa.int32(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


class _Finding(NamedTuple):
    license: str
    coverage: float
    matched_words: int
    start: int
    stop: int
    spans: list[tuple[int, int]]


def winnow(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the winnowing fingerprints of a text and their positions."""
    hashes = ngram_hashes(code_points, _GRAM_CHARS)
    positions = minimizer_positions(hashes, _WINDOW_GRAMS)
    positions = positions[run_start_mask(positions)].astype(np.int64)
    return hashes[positions], positions


def align_words(
    template: Sequence[str], words: Sequence[str], min_diagonal: int, max_diagonal: int
) -> list[tuple[int, int]]:
    """Return the index pairs of matching words in the best banded local alignment (Smith and Waterman, 1981).

    The band covers pairs whose ``words`` index minus ``template`` index is from ``min_diagonal`` to ``max_diagonal``.
    """
    vocab = {word: i for i, word in enumerate(template)}
    word_ids = np.array([*(vocab.get(word, -1) for word in words), -1])
    width = max_diagonal - min_diagonal + 1
    positions = np.arange(len(template))[:, None] + np.arange(
        min_diagonal, max_diagonal + 1
    )
    is_match = (
        word_ids[np.clip(positions, -1, len(words))]
        == np.array([vocab[word] for word in template])[:, None]
    )
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_penalties = _GAP * np.arange(width)
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    for prev_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        from_prev_row = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] + _GAP), 0
        )
        row[:-1] = np.maximum.accumulate(from_prev_row - gap_penalties) + gap_penalties

    pairs, (i, j) = [], divmod(int(scores.argmax()), width + 1)
    while score := scores[i, j]:
        if score == scores[i - 1, j] + match_scores[i - 1, j]:
            i -= 1
            if is_match[i, j]:
                pairs.append((i, i + min_diagonal + j))
        elif score == scores[i - 1, j + 1] + _GAP:
            i, j = i - 1, j + 1
        else:
            j -= 1
    return pairs[::-1]


def _chain_hits(
    text_positions: list[int], template_positions: list[int], template_len: int
) -> Iterator[list[tuple[int, int]]]:
    """Group one template's hits in one text into collinear chains, each of which is a candidate passage."""
    open_chains: list[list[tuple[int, int]]] = []
    for text_pos, template_pos in zip(text_positions, template_positions):
        while (
            open_chains
            and text_pos - open_chains[0][-1][0] > template_len + _DRIFT_CHARS
        ):
            yield open_chains.pop(0)
        drifts = (
            (abs(text_pos - template_pos - chain[-1][0] + chain[-1][1]), i)
            for i, chain in enumerate(open_chains)
            if chain[-1][0] < text_pos and chain[-1][1] < template_pos
        )
        # Divide by chain length so that a long chain is preferred over a spurious hit on a closer diagonal.
        eligible = [
            (drift / len(open_chains[i]), i)
            for drift, i in drifts
            if drift <= min(template_len // 2, _DRIFT_CHARS)
        ]
        if eligible:
            open_chains[min(eligible)[1]].append((text_pos, template_pos))
        else:
            open_chains.append([(text_pos, template_pos)])
    yield from open_chains


def _count_prefix_words(statement: Sequence[str]) -> int:
    """Return the number of words that precede the license name in a statement."""
    return next((i for i, word in enumerate(statement) if word not in _LEAD_WORDS), 0)


def _align_statement(
    statement: Sequence[str], words: Sequence[str], min_diagonal: int, max_diagonal: int
) -> list[int]:
    """Return the positions in ``words`` of any matched prefix words, then the name. Empty unless the full name matches."""
    prefix_len = _count_prefix_words(statement)
    name_positions = [
        pos
        for i, pos in align_words(statement, words, min_diagonal, max_diagonal)
        if i >= prefix_len
    ]
    if prefix_len + len(name_positions) < len(statement):
        # A detached prefix can outscore a short name, so retry with the name alone.
        name_positions = [
            pos
            for _, pos in align_words(
                statement[prefix_len:],
                words,
                min_diagonal + prefix_len,
                max_diagonal + prefix_len,
            )
        ]
    if prefix_len + len(name_positions) < len(statement):
        return []
    prefix_positions, search_start = [], name_positions[0] - prefix_len - _ASIDE_WORDS
    for i, word in enumerate(statement[:prefix_len]):
        prefix_positions += [
            pos
            for pos in range(max(search_start, 0), name_positions[0])
            if words[pos] == word
        ][-1:]
        search_start = (
            prefix_positions[-1] + 1
            if prefix_positions
            else name_positions[0] - prefix_len + i + 1
        )
    # Accept a non-contiguous name only if the full prefix precedes it.
    return (
        prefix_positions + name_positions
        if len(prefix_positions) == prefix_len
        or name_positions[-1] - name_positions[0] < len(name_positions)
        else []
    )


class _TemplateIndex:
    """Tokenized templates and an inverted index from fingerprint to template and position."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
            )
        self.licenses = [name for name, _ in templates]
        self.texts = [fold(text) for _, text in templates]
        if min(map(len, self.texts), default=0) < GUARANTEED_MATCH_CHARS:
            raise ValueError(
                f"need templates of at least {GUARANTEED_MATCH_CHARS} characters"
            )
        self.words = [text.split(" ") for text in self.texts]
        self.needed = [math.ceil(len(words) * min_coverage) for words in self.words]
        self.names = {
            i: w[_count_prefix_words(w) :]
            for i, w in enumerate(self.words)
            if len(w) < _STATEMENT_WORDS
        }
        fingerprints, positions = zip(
            *(winnow(to_code_points([text])[0]) for text in self.texts)
        )
        counts = np.array(list(map(len, fingerprints)))
        # An n-gram matches only if all its words are unchanged. Require half the hits expected with evenly spread edits.
        self.least_hits = np.maximum(
            (counts * max(1 - 4 * (1 - min_coverage), 0) / 2).astype(int), 1
        )
        self.least_hits[list(self.names)] = 1
        order = np.argsort(fingerprints := np.concatenate(fingerprints), kind="stable")
        self.prints = fingerprints[order]
        self.shifts = np.concatenate(positions)[order]
        self.owners = np.repeat(np.arange(len(templates)), counts)[order]
        self.may_be_print = np.zeros(2 ** (64 - int(_FILTER_SHIFT)), bool)
        self.may_be_print[fingerprints >> _FILTER_SHIFT] = True

    def _candidates(
        self, normalized: NormalizedTexts
    ) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
        """Yield ``(text_idx, template_idx, chain)`` for each chain with enough fingerprint hits."""
        fingerprints, positions = winnow(normalized.points)
        prefiltered = np.flatnonzero(self.may_be_print[fingerprints >> _FILTER_SHIFT])
        hit_indices, postings = find_matching_indices(
            self.prints, fingerprints[prefiltered]
        )
        positions = positions[prefiltered[hit_indices]]
        template_indices = self.owners[postings]
        order = np.argsort(template_indices, kind="stable")
        positions = positions[order]
        template_indices = template_indices[order]
        template_positions = self.shifts[postings[order]]
        text_indices = normalized.text_at(positions)
        boundaries = [
            *np.flatnonzero(run_start_mask(template_indices, text_indices)),
            len(positions),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            template_idx = template_indices[start]
            if stop - start >= self.least_hits[template_idx]:
                chains = _chain_hits(
                    positions[start:stop].tolist(),
                    template_positions[start:stop].tolist(),
                    len(self.texts[template_idx]),
                )
                yield from (
                    (text_indices[start], template_idx, chain)
                    for chain in chains
                    if len(chain) >= self.least_hits[template_idx]
                )

    def _short_names(
        self, normalized: NormalizedTexts
    ) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
        """Yield ``(text_idx, template_idx, chain)`` for each literal match of a name that winnowing could miss."""
        text = from_code_points(normalized.points)
        for template_idx, words in self.names.items():
            if len(name := " ".join(words)) < GUARANTEED_MATCH_CHARS:
                for hit in re.finditer(re.escape(name), text):
                    yield normalized.text_at(hit.start()), template_idx, [
                        (hit.start(), len(self.texts[template_idx]) - len(name))
                    ]

    def _verify(
        self,
        normalized: NormalizedTexts,
        text_idx: int,
        template_idx: int,
        chain: list[tuple[int, int]],
    ) -> tuple[_Finding, int] | None:
        """Return a candidate's finding and the start offset of its exclusive range, or None if it does not match.

        The exclusive range omits a statement's prefix, because statements may share a prefix but not a name.
        """
        template, (text_positions, template_positions) = (
            self.words[template_idx],
            np.array(chain).T,
        )
        start = max(
            text_positions[0] - template_positions[0] - _DRIFT_CHARS,
            normalized.offsets[text_idx],
        )
        stop = min(
            text_positions[-1]
            - template_positions[-1]
            + len(self.texts[template_idx])
            + _DRIFT_CHARS,
            normalized.offsets[text_idx + 1],
        )
        words = from_code_points(normalized.points[start:stop]).split(" ")
        word_set = set(words)
        name = self.names.get(template_idx, [])
        if sum(map(word_set.__contains__, template)) < self.needed[
            template_idx
        ] or not word_set.issuperset(name):
            return None
        word_starts, template_starts = (
            lengths_to_offsets([len(word) + 1 for word in side])
            for side in (words, template)
        )
        diagonals = np.searchsorted(word_starts, text_positions - start, "right")
        diagonals -= np.searchsorted(template_starts, template_positions, "right")
        band = min(_BAND_WORDS, len(template) // 2)
        align_args = (
            template,
            words,
            int(diagonals.min()) - band,
            int(diagonals.max()) + band,
        )
        matched = (
            _align_statement(*align_args)
            if name
            else [pos for _, pos in align_words(*align_args)]
        )
        if len(matched) < self.needed[template_idx]:
            return None
        runs = np.split(np.array(matched), np.flatnonzero(np.diff(matched) > 1) + 1)
        spans = [
            normalized.source_span(
                start + word_starts[run[0]], start + word_starts[run[-1] + 1] - 1
            )
            for run in runs
        ]
        coverage = len(matched) / len(template)
        finding = _Finding(
            self.licenses[template_idx],
            coverage,
            len(matched),
            spans[0][0],
            spans[-1][1],
            spans,
        )
        exclusive_start = (
            start + word_starts[matched[-len(name)] if name else matched[0]]
        )
        return finding, normalized.source_span(exclusive_start, exclusive_start + 1)[0]

    def search(self, strings: Sequence[str]) -> Iterator[tuple[int, _Finding]]:
        """Yield ``(text_idx, finding)`` pairs, keeping only the highest-scoring finding where several overlap."""
        normalized = NormalizedTexts.of(strings)
        candidates = itertools.chain(
            self._candidates(normalized), self._short_names(normalized)
        )
        verified = (
            (*hit, text_idx)
            for text_idx, template_idx, chain in candidates
            if (hit := self._verify(normalized, text_idx, template_idx, chain))
        )
        ranked = sorted(
            (-finding.matched_words * finding.coverage, finding, *location)
            for finding, *location in verified
        )
        covered = np.zeros(normalized.source_offsets[-1], bool)
        for _, finding, exclusive_start, text_idx in ranked:
            range_mask = covered[normalized.source_offsets[text_idx] :][
                exclusive_start : finding.stop
            ]
            if not range_mask.any():
                range_mask[:] = True
                yield text_idx, finding


def _scan_batches(batches: Batches, index: _TemplateIndex) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, CACHE_BATCH_BYTES, TEXT):
        ids = batch[ID].to_pylist()
        if rows := [
            {ID: ids[text_idx], **finding._asdict()}
            for text_idx, finding in index.search(batch[TEXT].to_pylist())
        ]:
            yield pa.RecordBatch.from_pylist(rows, _FINDING_SCHEMA)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return one row per passage that matches at least ``min_coverage`` of a template's words, in order.

    Each row has the ``license``, its ``coverage``, the ``matched_words`` count, the passage's character
    offsets ``start`` and ``stop``, and the ``spans`` of matched words within it. Matching ignores case and
    punctuation. A one-line statement must contain the full license name and version, with up to eight
    extra words between "under" and the name; several names may share one "under". When matches overlap,
    the one with the highest product of matched words and coverage is kept, with ties broken by
    license name.

    Texts are scanned in full regardless of length. Null or empty texts and empty input produce no rows.
    Rows are scanned independently, even if their ids are duplicated; null ids are passed through. Other
    columns are ignored.
    """
    return texts(docs).mapInArrow(
        partial(_scan_batches, index=_TemplateIndex(templates, min_coverage)),
        from_arrow_schema(_FINDING_SCHEMA),
    )
