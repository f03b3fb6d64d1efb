"""Tests for the quality rule cascade. The low-quality texts are synthetic."""

import re

from pyspark.sql.functions import col, crc32, length, raise_error, repeat, sha2

from basketlens.llm import quality_rules, queries
from basketlens.llm.quality_rules import RuleStats, QualityRule
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
)
from tests.support import get_physical_plan, rows, get_sample_data_dir


def test_counts_match_brute_force_and_filter_matches_report(spark):
    repeated_passage = make_random_text(0, 15)
    texts = [
        make_random_text(1, 19),
        make_random_text(1, 20),
        "a " * 8,
        "a " * 9,
        "x\n\nx\n \n \nx \nx",
        "#*$%&|<>@",
        make_random_text(2, 50_000, 6),
    ]
    texts += [
        f"{repeated_passage} {make_random_text(3, gap_words)} {repeated_passage}"
        for gap_words in (69, 70)
    ] + [make_random_text(seed, 80, 2) for seed in range(9)]
    docs_df = make_documents_df(
        spark, input_rows := [*enumerate(texts), *make_edge_case_rows()]
    )
    report_df = quality_rules.quality_report(docs_df)
    actual = rows(report_df)
    expected = [
        (doc_id, *brute_force.rule_counts(text or "")) for doc_id, text in input_rows
    ]
    assert sorted((row[:-1] for row in actual), key=str) == sorted(expected, key=str)
    kept_ids = [(doc_id,) for doc_id, *_, is_kept in actual if is_kept]
    assert {(1,), (8,)} <= set(kept_ids) and not any(
        row[-1] and row[-2] for row in actual
    )

    filtered_df = quality_rules.drop_rejected(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and rows(filtered_df, "doc_id") == kept_ids
    )


def test_each_extra_rule_rejects_its_target_text(spark):
    words = make_random_text(0, 40).split()
    text_by_failed_rule = {
        None: " ".join(words),
        "symbols": " | ".join(words),
        "shouting": " ".join(words).upper(),
        "word_length": "".join(words),
        "few_letters": " 1234567890 ".join(words),
        "duplicate_lines": "\n".join(words[:3] * 3),
        "bullet_lines": "\n".join(f"- {word}" for word in words),
        "cut_off_lines": "…\n".join(words),
        "placeholder": " ".join([*words, "Lorem ipsum"]),
    }
    cascade = [RuleStats(rule, 0, 0) for rule in quality_rules.EXTRA_RULES]
    failed_rules_df = make_documents_df(
        spark, enumerate(text_by_failed_rule.values())
    ).select("doc_id", quality_rules.first_failed_rule(cascade, col("text")))
    assert rows(failed_rules_df) == list(enumerate(text_by_failed_rule))


def test_rules_are_ordered_by_rejection_rate_per_unit_cost(spark):
    def has_even_checksum(text):
        return crc32(text.cast("binary")) % 2 == 0

    rules = [
        QualityRule("never", lambda text: length(text) < 0),
        QualityRule(
            "dear", lambda text: has_even_checksum(sha2(repeat(text, 3000), 512))
        ),
        QualityRule("cheap", has_even_checksum),
    ]
    cascade = quality_rules.plan_cascade(
        make_documents_df(
            spark, ((doc_id, make_random_text(doc_id, 10)) for doc_id in range(900))
        ),
        rules,
        300,
    )
    assert [stats.rule.name for stats in cascade] == ["cheap", "dear", "never"]
    assert (
        0.35 < cascade[0].rejected_share < 0.65
        and cascade[1].nanoseconds > 5 * cascade[0].nanoseconds
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        QualityRule("first", lambda text: length(text) > 0),
        QualityRule("trap", lambda text: raise_error(text).isNull()),
    ]
    failed_rule = quality_rules.first_failed_rule(
        [RuleStats(rule, 0, 0) for rule in rules], col("text")
    )
    assert rows(make_documents_df(spark, [(1, "a")]).select(failed_rule)) == [
        ("first",)
    ]


def test_empty_table(spark):
    assert quality_rules.quality_report(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force_without_python_udfs(spark):
    report_df = queries.rule_verdicts(spark, get_sample_data_dir("sf0.01"))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))
    actual = rows(report_df)
    labels = dict(load_sample_rows("labels"))
    assert [row[:-1] for row in actual] == sorted(
        (doc_id, *brute_force.rule_counts(text)) for doc_id, text in load_sample_rows()
    )
    label_matches = [
        is_kept == labels[doc_id]
        for doc_id, *_, base_failed, is_kept in actual
        if doc_id in labels and not base_failed
    ]
    assert sum(label_matches) > 0.95 * len(label_matches)
