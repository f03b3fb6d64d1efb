"""Predefined corpus queries. Each takes a SparkSession and a data directory, and processes full tables.

The directory contains the tables ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, regexp_extract, sha2, size

from basketlens.llm import piece_encoding, quality_classifier, warc
from basketlens.llm.corpus import ID, in_holdout_fold, read_corpus
from basketlens.llm.decontamination import find_contamination
from basketlens.llm.language_model import score_documents
from basketlens.llm.licenses import scan_licenses
from basketlens.llm.line_dedup import dedup_lines
from basketlens.llm.quality_rules import quality_report
from basketlens.llm.simhash import find_near_duplicate_groups
from basketlens.llm.substring_dedup import remove_repeated_substrings
from basketlens.sources.storage import new_scratch_path
from basketlens.sources.tables import read_table

# Fold counts for the language model's documents and the classifier's labels. One fold of each is held out.
MODEL_FOLDS, LABEL_FOLDS = 10, 5
# Below 0.5 to favour recall: dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an interpolated trigram model trained on 90% of the corpus."""
    return score_documents(
        read_corpus(spark, data_dir), held_out=in_holdout_fold(MODEL_FOLDS)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a benchmark item, within one edit per ten characters, with the item and passage."""
    return find_contamination(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return piece_encoding.encode(
        read_corpus(spark, data_dir), piece_encoding.read_model()
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bytes covered by 200-byte substrings repeated in the corpus, and a digest of the rest."""
    return remove_repeated_substrings(read_corpus(spark, data_dir)).select(
        ID,
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _parse_page_id(record_id_col: str) -> Column:
    return regexp_extract(record_id_col, r"-?\d+", 0).cast("long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read the records back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages", "page_id"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        _parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_corpus(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license texts and statements found in the documents, with their coverage and spans."""
    return scan_licenses(read_corpus(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    return quality_report(read_corpus(spark, data_dir))


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality_classifier.Classifier:
    """Train a classifier on ``labels.quality``, excluding the held-out fold."""
    return quality_classifier.train(
        docs,
        read_table(spark, data_dir, "labels").filter(~in_holdout_fold(LABEL_FOLDS)),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, using a model trained on 80% of the labels."""
    docs = read_corpus(spark, data_dir)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return quality_classifier.score_quality(
        docs, train_quality_model(spark, docs, data_dir)
    ).select(
        ID,
        in_holdout_fold(LABEL_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
