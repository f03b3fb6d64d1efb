"""Tests for license detection."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketlens.llm import licenses, queries
from basketlens.llm.arrays import to_code_points
from basketlens.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
)
from tests.support import rows, get_sample_data_dir

_MIT_TEXT = max((text for name, text in TEMPLATES if name == "MIT"), key=len)
_CONTEXT_STRATEGY = st.text("abc ", max_size=30)


@given(
    _CONTEXT_STRATEGY,
    _CONTEXT_STRATEGY,
    st.text("abc ", min_size=licenses.GUARANTEED_MATCH_CHARS, max_size=30),
)
def test_common_substring_of_guaranteed_length_yields_shared_fingerprint(
    prefix, suffix, passage
):
    left_fingerprints, right_fingerprints = (
        set(licenses.winnow(to_code_points([text])[0])[0])
        for text in (prefix + passage, passage + suffix)
    )
    assert left_fingerprints & right_fingerprints


@given(st.text("abcd", min_size=1, max_size=15), st.text("abcd", max_size=20))
def test_wide_band_finds_optimal_local_alignment(template, words):
    scores = [[0] * (len(words) + 1) for _ in range(len(template) + 1)]
    for i, template_word in enumerate(template):
        for j, word in enumerate(words):
            scores[i + 1][j + 1] = max(
                0,
                scores[i][j] + (2 if word == template_word else -1),
                scores[i][j + 1] - 1,
                scores[i + 1][j] - 1,
            )
    pairs = licenses.align_words(template, words, -15, 20)
    gap_penalty = sum(
        max(next_i - i, next_j - j) - 1
        for (i, j), (next_i, next_j) in zip(pairs, pairs[1:])
    )
    assert all(template[i] == words[j] for i, j in pairs) and 2 * len(
        pairs
    ) - gap_penalty == max(map(max, scores))


def test_each_template_matches_its_own_license(spark):
    prefix = make_random_text(0, 30) + "\n"
    texts = [
        f"{prefix}{text.upper()}\n{make_random_text(1, 30)}" for _, text in TEMPLATES
    ]
    matches = rows(
        licenses.scan_licenses(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "license",
        "coverage",
        "start",
        "stop",
    )
    spans = [(len(prefix), len(prefix + text.rstrip("./"))) for _, text in TEMPLATES]
    assert matches == [
        (doc_id, name, 1.0, *spans[doc_id])
        for doc_id, (name, _) in enumerate(TEMPLATES)
    ]


def test_modified_partial_repeated_and_edge_case_texts(spark):
    modified_text = (
        _MIT_TEXT.replace("AUTHORS", "EXAMPLE COMPANY AND ITS STAFF")
        .replace("sublicense, ", "")
        .replace("\n", "\n * ")
    )
    texts = [
        modified_text,
        _MIT_TEXT[: len(_MIT_TEXT) // 2],
        f"{_MIT_TEXT} {_MIT_TEXT}",
        "Not under the Apache License, Version 1.1",
        "all rights",
    ]
    texts += [
        "All rights reserved. " * 3,
        f"{make_random_text(0, 200_000)} Licensed under CC BY-SA 3.0",
    ]
    docs_df = make_documents_df(
        spark,
        [*enumerate(texts), (None, "ALL RIGHTS RESERVED"), *make_edge_case_rows()],
    )
    matches = licenses.scan_licenses(docs_df).orderBy("doc_id", "start").collect()
    all_rights_reserved = TEMPLATES[0].license
    expected = [
        (None, all_rights_reserved),
        (0, "MIT"),
        *[(2, "MIT")] * 2,
        *[(5, all_rights_reserved)] * 3,
        (6, "CC-BY-SA-3.0"),
    ]
    assert [row[:2] for row in matches] == expected
    assert matches[1].coverage == pytest.approx(1 - 2 / matches[2].matched_words)
    first_span, second_span = matches[1].spans
    assert (
        modified_text[first_span.stop : second_span.start]
        == " EXAMPLE COMPANY AND ITS STAFF "
    )


def test_allows_extra_words_between_under_and_license_name(spark):
    # The license statements are synthetic.
    insertions = (
        "the terms of",
        "the terms and conditions of",
        "one two three four five six seven eight",
    )
    cases = [
        (name, text.replace("under", f"Licensed under {insertion}"))
        for name, text in TEMPLATES
        for insertion in insertions
        if text.startswith("under")
    ]
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{text}. {make_random_text(doc_id, 5)}")
            for doc_id, (_, text) in enumerate(cases)
        ],
    )
    matches = rows(
        licenses.scan_licenses(docs_df),
        "doc_id",
        "license",
        "coverage",
        "start",
        "stop",
    )
    assert matches == [
        (doc_id, name, 1.0, len("Licensed "), len(text))
        for doc_id, (name, text) in enumerate(cases)
    ]


def test_statement_requires_full_license_name_and_min_coverage(spark):
    # The license statements are synthetic.
    texts = [
        "Released under MIT License",
        "Offered under the MIT License or the Apache License 2.0",
        "The code is under Apache License, Version 2.0",
        "under the terms of the Apache License, Version 2.1",
        "under the terms of the GNU General Public License, section 3",
        "under the terms of CC BY-NC 2.0",
        "An essay on the MIT License",
        "under the permit license",
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    full_matches = [(0, "MIT"), (1, "Apache-2.0"), (1, "MIT")]
    assert rows(licenses.scan_licenses(docs_df), "doc_id", "license") == [
        *full_matches,
        (2, "Apache-2.0"),
    ]
    assert (
        rows(licenses.scan_licenses(docs_df, min_coverage=1), "doc_id", "license")
        == full_matches
    )


def test_empty_table_and_invalid_templates(spark):
    assert licenses.scan_licenses(make_documents_df(spark, [])).isEmpty()
    assert licenses.scan_licenses(make_documents_df(spark, [(1, None)])).isEmpty()
    with pytest.raises(ValueError, match="at least"):
        licenses.scan_licenses(
            make_documents_df(spark, []), [LicenseTemplate("X", "too short")]
        )


def test_sample_corpus(spark):
    phrases = {
        "MIT": "under the MIT License",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        TEMPLATES[0].license: "All rights reserved",
    }
    expected = {
        (doc_id, name)
        for doc_id, text in load_sample_rows()
        for name, phrase in phrases.items()
        if phrase.lower() in text.lower()
    }
    assert (
        set(
            rows(
                queries.license_findings(spark, get_sample_data_dir("sf0.01")),
                "doc_id",
                "license",
            )
        )
        == expected
        != set()
    )
