"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the auxiliary tables ``labels``
and ``benchmark``. All stages but the last preserve their input columns, whatever their names. Null
text is treated as empty, long texts are not truncated, and empty input yields empty output. From the
second stage on, rows with a null ``doc_id`` are dropped and rows are deduplicated by ``doc_id``.

    spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from basketlens.llm import piece_encoding
from basketlens.llm.corpus import TEXT, read_corpus
from basketlens.llm.decontamination import drop_contaminated
from basketlens.llm.line_dedup import drop_duplicate_lines
from basketlens.llm.quality_classifier import drop_low_quality
from basketlens.llm.queries import QUALITY_THRESHOLD, train_quality_model
from basketlens.llm.simhash import drop_near_duplicates
from basketlens.session import get_session
from basketlens.sources.stages import create_resumable_store
from basketlens.sources.storage import new_scratch_path
from basketlens.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop the documents it rejects. Keep all documents if there are no labels."""
    return drop_low_quality(
        docs, train_quality_model(spark, docs, sf_dir), QUALITY_THRESHOLD
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first line in each group of similar lines, drop documents left empty, and update ``n_chars``."""
    deduped_df = drop_duplicate_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length(TEXT).cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, one of its word 13-grams, or one of its longer lines."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents with SentencePiece as ``(doc_id, n_tokens, token_ids, round_trip)``.

    ``round_trip`` indicates whether the token ids decode to the original text.
    """
    return piece_encoding.encode(docs, piece_encoding.read_model())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as a Parquet table in ``output_dir``.

    Stages whose output is already complete are skipped, so use a new directory for different input.
    """
    stage_store = create_resumable_store(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_store(name, partial(stage, spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline in a new scratch directory and return the token ids of documents that pass all stages."""
    return run_pipeline(spark, sf_dir, new_scratch_path(spark, "corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into training tokens."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run_pipeline(get_session(), arguments.tables, arguments.output)
