"""Heuristic quality rules, run as a cascade that short-circuits on the first rejection. No Python runs on executors.

For independent rules, expected cost is minimised by ordering them by descending rejection rate per unit cost.
Both are measured on a sample of the input corpus. Rule order never affects which documents pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    least,
    length,
    lit,
    median,
    reflect,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from basketlens.llm.corpus import ID, TEXT, WORD_PATTERN, let, texts, sanitize_text

SAMPLE_ROWS = 1000
MIN_WORDS = 20
WINDOW_WORDS, MAX_REPEAT_PERCENT = 8, 30

_SYMBOL_PATTERN = r"[#*$%&|<>]"


class QualityRule(NamedTuple):
    """A named predicate that is true for texts that should be rejected."""

    name: str
    rejects: Callable[[Column], Column]


class RuleStats(NamedTuple):
    """A rule's rejection rate and evaluation time, measured on a sample."""

    rule: QualityRule
    rejected_share: float
    nanoseconds: float
    """Median evaluation time per document."""


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _count_word_chars(words: Column) -> Column:
    return length(concat_ws("", words)).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda arr: (size(arr) - size(array_distinct(arr))).cast("long"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated sliding window. Windows are only sorted if their hashes repeat."""

    def map_windows(func: Callable[[list[Column], Column], Column]) -> Column:
        # Indexing individual words is much cheaper than slicing the array.
        starts = sequence(lit(0), size(words) - WINDOW_WORDS)
        return transform(
            starts,
            lambda start: func([words[start + i] for i in range(WINDOW_WORDS)], start),
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.words == get(windows, i - 1).words) | (
                window.words == get(windows, i + 1).words
            )

        return sort_array(F.filter(windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, n_words: acc + n_words)

    ngrams = map_windows(
        lambda window, start: struct(
            concat_ws(" ", *window).alias("words"), start.alias("start")
        )
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(
            _count_duplicates(map_windows(lambda window, _: xxhash64(*window))) == 0, 0
        )
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
        .cast("long")
    )


def _is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words.cast("long")


def _make_predicate(
    tokenize: Callable[[Column], Column], predicate: Callable[[Column], Column]
) -> Callable[[Column], Column]:
    return lambda text: let(tokenize(text), predicate)


def _match_ratio(values: Column, pattern: str) -> Column:
    return try_divide(
        size(F.filter(values, lambda value: value.rlike(pattern))), size(values)
    )


BASE_RULES = (
    QualityRule(
        "too_short", lambda text: _count_matches(text, WORD_PATTERN) < MIN_WORDS
    ),
    QualityRule(
        "repetitive",
        _make_predicate(
            _extract_words,
            lambda words: _is_repetitive(_count_repeated_words(words), size(words)),
        ),
    ),
)

# Adapted from the web-text filters of Rae et al. (2021) and Raffel et al. (2020), excluding English-specific ones.
EXTRA_RULES = (
    QualityRule(
        "symbols",
        lambda text: _count_matches(text, _SYMBOL_PATTERN) > 0.04 * length(text),
    ),
    QualityRule(
        "shouting",
        lambda text: 4 * _count_matches(text, r"\p{Lu}{4}") > 0.2 * length(text),
    ),
    QualityRule(
        "word_length",
        _make_predicate(
            _extract_words,
            lambda words: ~try_divide(_count_word_chars(words), size(words)).between(
                2, 15
            ),
        ),
    ),
    QualityRule(
        "few_letters",
        lambda text: _count_matches(text, r"[^\p{L}\p{M}\s]") > 0.4 * length(text),
    ),
    QualityRule(
        "duplicate_lines",
        _make_predicate(
            _non_blank_lines, lambda lines: 2 * _count_duplicates(lines) > size(lines)
        ),
    ),
    QualityRule(
        "bullet_lines",
        _make_predicate(
            _non_blank_lines, lambda lines: _match_ratio(lines, r"^\s*[-*•]") > 0.9
        ),
    ),
    QualityRule(
        "cut_off_lines",
        _make_predicate(
            _non_blank_lines, lambda lines: _match_ratio(lines, r"(\.\.\.|…)\s*$") > 0.3
        ),
    ),
    QualityRule("placeholder", lambda text: text.rlike("(?i)lorem ipsum")),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = SAMPLE_ROWS
) -> list[RuleStats]:
    """Profile the rules on about ``sample_rows`` random documents and order them by rejection rate per unit cost.

    The executor clock is read just before and after each evaluation, so a single job profiles all rules
    without counting job overhead. Ties, such as between rules that reject nothing, go to the cheaper rule.
    """
    n_docs = docs.count()
    if not n_docs or not rules:
        return [RuleStats(rule, 0.0, 0.0) for rule in rules]
    sample_df = texts(docs.sample(min(sample_rows / n_docs, 1.0), seed=42))
    trials_df = sample_df.select(
        TEXT, explode(lit(list(range(len(rules))))).alias("no")
    )
    is_rejected = coalesce(
        *(when(col("no") == i, rule.rejects(col(TEXT))) for i, rule in enumerate(rules))
    )
    start_ns, end_ns = (
        reflect(lit("java.lang.System"), lit("nanoTime")).cast("long") for _ in range(2)
    )
    timings_df = trials_df.select(
        "no",
        struct(
            start_ns.alias("before"),
            is_rejected.alias("verdict"),
            end_ns.alias("after"),
        ).alias("t"),
    )
    # The median is robust to JIT compilation and GC pauses.
    cost = median(col("t.after") - col("t.before"))
    metrics_df = timings_df.groupBy("no").agg(count_if("t.verdict") / count("*"), cost)
    metrics_by_rule = {i: metrics for i, *metrics in metrics_df.collect()}
    rule_stats = (
        RuleStats(rule, *metrics_by_rule.get(i, (0.0, 0.0)))
        for i, rule in enumerate(rules)
    )
    return sorted(
        rule_stats,
        key=lambda stats: (
            -stats.rejected_share / max(stats.nanoseconds, 1),
            stats.nanoseconds,
        ),
    )


def first_failed_rule(cascade: Sequence[RuleStats], text: Column) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are not evaluated."""
    return coalesce(
        *(when(rule.rejects(text), rule.name) for rule, *_ in cascade),
        lit(None).cast("string"),
    )


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[QualityRule] = BASE_RULES + EXTRA_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Keep the rows that pass ``quality_report``, with all columns, computing only the metrics the rules need."""
    return docs.filter(
        first_failed_rule(
            plan_cascade(docs, rules, sample_rows), sanitize_text()
        ).isNull()
    )


def quality_report(
    docs: DataFrame,
    rules: Sequence[QualityRule] = EXTRA_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return five counts and the ``base_failed`` and ``kept`` flags for each row.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line) and ``n_repeat_words`` (words in a repeated 8-gram). ``base_failed`` means fewer than
    20 words or over 30% repeated words; a text exactly at a threshold passes. These two rules reuse the
    counts at no extra cost, so they run first and ``rules`` are evaluated only on the remaining rows.

    Null or empty text has no words and fails. Long texts are not truncated. Each row is evaluated
    independently, regardless of id. Empty input returns no rows. Other columns are ignored.
    """
    text, words = col(TEXT), col("words")
    counts = {
        "n_words": size(words).cast("long"),
        "word_chars": _count_word_chars(words),
        "n_symbols": _count_matches(text, _SYMBOL_PATTERN),
        "n_dup_lines": _count_duplicates(_non_blank_lines(text)),
        "n_repeat_words": let(words, _count_repeated_words),
    }
    base_failed = (col("n_words") < MIN_WORDS) | _is_repetitive(
        col("n_repeat_words"), col("n_words")
    )
    passes_rules = first_failed_rule(
        plan_cascade(docs, rules, sample_rows), text
    ).isNull()
    is_kept = when(col("base_failed"), False).otherwise(passes_rules)
    metrics_df = (
        texts(docs)
        .withColumn("words", _extract_words(text))
        .withColumns(counts)
        .withColumn("base_failed", base_failed)
    )
    return metrics_df.select(ID, *counts, "base_failed", is_kept.alias("kept"))
