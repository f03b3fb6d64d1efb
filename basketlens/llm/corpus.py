"""Shared helpers for reading document tables and for checkpointing and joining derived tables.

Operators read only ``doc_id`` and ``text``, so other input columns never collide with their internal columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    transform,
)

from basketlens import limits
from basketlens.sources.storage import (
    materialize_with_count,
    materialize,
    materialize_with_size,
    releasing_shuffles,
)
from basketlens.sources.tables import read_table

ID, TEXT = "doc_id", "text"

# Words are separated by ASCII whitespace only.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPLIT_BYTES = 16 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents", key: str = ID
) -> DataFrame:
    """Read an input table, repartitioning by ``key`` only if its files are too few and too small to split."""
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    n_partitions = limits.task_count(df, size_bytes, _SPLIT_BYTES)
    return (
        df.repartition(n_partitions, key)
        if len(df.inputFiles()) < n_partitions <= cores
        else df
    )


def sanitize_text(column: str = TEXT) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` with sanitised text, for operators that process each row independently."""
    return docs.select(col(ID).cast("long").alias(ID), sanitize_text().alias(TEXT))


def deduplicate_by_id(
    df: DataFrame, key: str = ID, content_col: str = TEXT
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``content_col`` value.

    Only the id column is read and shuffled to detect duplicates. Full rows are shuffled only for duplicate ids.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_ids, n_duplicate_ids = materialize_with_count(
        df.select(key).groupBy(key).count().filter(col("count") > 1).select(key)
    )
    if not n_duplicate_ids:
        return df
    duplicate_rows = join_by_id(df, duplicate_ids, "left_semi", key).select(
        key, content_col, struct("*").alias("row")
    )
    deduplicated = duplicate_rows.groupBy(key).agg(
        max_by("row", struct(content_col, to_json("row"))).alias("row")
    )
    return join_by_id(df, duplicate_ids, "left_anti", key).unionByName(
        deduplicated.select("row.*")
    )


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Apply ``texts`` and then ``deduplicate_by_id``, for operators that relate documents to each other."""
    return deduplicate_by_id(texts(docs))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and let Spark clean up upstream shuffle files, which retries no longer need."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def join_by_id(
    docs: DataFrame, lookup: DataFrame, how: str = "inner", key: str = ID
) -> DataFrame:
    """Join documents to a lookup table with unique ids, broadcasting it when small enough to avoid shuffling the text."""
    with releasing_shuffles(docs.sparkSession):
        lookup, size_bytes = materialize_with_size(lookup)
    return docs.join(
        lookup.hint(
            "broadcast" if size_bytes <= limits.BROADCAST_BYTES.of(lookup) else "merge"
        ),
        key,
        how,
    )


def in_holdout_fold(n_folds: int) -> Column:
    """Check whether a document is in the holdout fold, meaning the CRC-32 of its id is divisible by ``n_folds``."""
    return crc32(col(ID).cast("string").cast("binary")) % n_folds == 0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]
