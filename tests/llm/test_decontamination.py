"""Tests for detecting benchmark contamination in documents."""

from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketlens.llm import decontamination, queries
from basketlens.llm.arrays import fold
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
)
from tests.support import rows, get_sample_data_dir


def _make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=90))
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert decontamination.find_best_match_end(pattern, text)[
        0
    ] == brute_force.substring_distance(pattern, text)


@pytest.mark.parametrize("edit_rate", [0.03, 0.1])
def test_meets_target_recall_at_max_allowed_edits(spark, edit_rate):
    tolerance = decontamination.MatchTolerance(edit_rate)
    items = [make_random_text(i, 5 + i * i // 10) for i in range(50)]
    positives = [
        apply_random_edits(item, tolerance.edits(len(item)), i)
        for i, item in enumerate(items * 20)
    ]
    negatives = [apply_random_edits(item, len(item), 0) for item in items] + [
        item[: len(item) // 2] for item in items
    ]
    texts = [
        f"{make_random_text(100 + i, i % 7)} {passage} {make_random_text(5000 + i, i % 5)}"
        for i, passage in enumerate(positives + negatives)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = _make_benchmark_df(spark, enumerate(items))
    matches = decontamination.find_contamination(
        docs_df, benchmark_df, tolerance
    ).collect()

    distances = (
        decontamination.find_best_match_end(items[i % 50], fold(text))[0]
        for i, text in enumerate(texts)
    )
    expected = {
        (i, i % 50, edits)
        for i, edits in enumerate(distances)
        if edits <= tolerance.edits(len(items[i % 50]))
    }
    assert {row[:3] for row in matches} <= expected and len(
        matches
    ) >= tolerance.recall * len(expected) > 950
    for row in matches[:100]:
        passage = fold(texts[row.doc_id][row.start : row.stop])
        assert (
            decontamination.find_best_match_end(items[row.item_id], passage)[0]
            == row.edits
        )


def test_edge_case_rows_with_multi_block_benchmark(spark, configure):
    configure(decontamination.BENCHMARK_BYTES.key, 200)
    question = "What is the capital of the old kingdom?"
    random_item = make_random_text(1, 20)
    padding = make_random_text(2, 400_000)
    items = [
        (1, question),
        (1, question),
        (None, random_item),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    texts = [
        question,
        f"Q: {question.upper().replace(' ', '!! ')} {question}",
        f"{padding} {random_item}",
        question[:20],
        question[20:],
        "too short",
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (None, question), *make_edge_case_rows()], 1
    )
    benchmark_df = _make_benchmark_df(spark, items)
    assert rows(decontamination.find_contamination(docs_df, benchmark_df)) == [
        (None, 1, 0, 38, 0, 38),
        (0, 1, 0, 38, 0, 38),
        (1, 1, 0, 38, 3, 55),
        (2, None, 0, len(random_item), len(padding) + 1, len(texts[2])),
        (5, 5, 0, 9, 0, 9),
    ]
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df) == rows(docs_df.filter("doc_id NOT IN (0, 1, 2, 5)"))


def test_drops_documents_containing_any_long_excerpt(spark):
    # The benchmark items, excerpts and typos are synthetic.
    words = make_random_text(0, 48).split()
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 600)))
    ngrams = [" ".join(words[start : start + 13]) for start in range(36)]
    long_excerpts = [
        *ngrams,
        apply_random_edits(" ".join(words[10:30]), 6, 0),
        cjk_text[101:351],
    ]
    short_excerpts = [" ".join(words[5:12]), " ".join(words[:3]), ""]
    texts = [
        f"{make_random_text(100 + i, 20)} {passage} {make_random_text(200 + i, 20)}"
        for i, passage in enumerate(short_excerpts + long_excerpts)
    ]
    benchmark_df = _make_benchmark_df(
        spark, [(0, " ".join(words[:3]) + "\n" + " ".join(words[3:])), (1, cjk_text)]
    )
    clean_df = decontamination.drop_contaminated(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert rows(clean_df, "doc_id") == [(0,), (1,), (2,)]


def test_short_items_match_only_whole_lines(spark):
    # The questions and texts are synthetic.
    benchmark_df = _make_benchmark_df(
        spark, [(0, "What is 2+2?"), (1, "what is 2 - 2"), (2, "梦"), (3, "?!")]
    )
    texts = [
        "What is 2+2?",
        "Quiz\r\n\n  WHAT is 2+2 ?\r\nwhat is 2+2\nend",
        "What is\n\n2+2?\n",
        "a\n梦",
        "So what is 2+2?",
        "What is 2+22?",
        "What is",
        "2+2?",
        "?!",
        None,
    ]
    docs_df = make_documents_df(spark, enumerate(texts), 1)
    spans = [(0, 0, 11), (1, 9, 20), (2, 0, 12)]
    expected = [
        (doc_id, item_id, 0, 11, start, stop)
        for doc_id, start, stop in spans
        for item_id in (0, 1)
    ]
    assert rows(decontamination.find_contamination(docs_df, benchmark_df)) == [
        *expected,
        (3, 2, 0, 1, 2, 3),
    ]
    assert rows(decontamination.drop_contaminated(docs_df, benchmark_df), "doc_id") == [
        (doc_id,) for doc_id in range(4, 10)
    ]
    assert decontamination.find_contamination(
        make_documents_df(spark, [(0, None), (1, "\n")]), benchmark_df
    ).isEmpty()


def test_empty_tables(spark):
    non_empty_rows = [(1, make_random_text(0, 20))]
    for doc_rows, items in (
        ([], non_empty_rows),
        (non_empty_rows, []),
        ([(1, None)], non_empty_rows),
    ):
        assert decontamination.find_contamination(
            make_documents_df(spark, doc_rows), _make_benchmark_df(spark, items)
        ).isEmpty()


def test_sample_corpus(spark):
    items, doc_rows = (
        [(row_id, fold(text)) for row_id, text in load_sample_rows(table)]
        for table in ("benchmark", "documents")
    )
    exact_matches_df = queries.benchmark_contamination(
        spark, get_sample_data_dir("sf0.01")
    ).filter("edits = 0")
    assert rows(exact_matches_df, "doc_id", "item_id") == sorted(
        (doc_id, item_id)
        for doc_id, text in doc_rows
        for item_id, item in items
        if item in text
    )


def test_searches_all_texts_in_batches_under_one_megabyte():
    texts = [make_random_text(0, 300)] * 3000
    batch_sizes = []
    stub_index = SimpleNamespace(
        search=lambda batch: batch_sizes.append(sum(map(len, batch))) or {}
    )
    assert not list(
        decontamination._search_batches(
            [pa.record_batch({"doc_id": [0] * len(texts), "text": texts})], [stub_index]
        )
    )
    assert sum(batch_sizes) == sum(map(len, texts)) > 2**21 and max(batch_sizes) < 2**20
