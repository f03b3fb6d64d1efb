"""TF-IDF weights and content vectors for catalogue items."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit, log, sqrt

from basketlens.functions.numbers import zero_if_tiny
from basketlens.functions.text import NAME_TERM_PATTERN, tokens
from basketlens.operators.features import min_max_scale
from basketlens.operators.joins import lookup_join
from basketlens.schema import ITEM_ID_COL
from basketlens.sources.storage import materialize_with_count, materialize

NAME_VOCABULARY_SIZE = 5000
# Tokens never contain "#", so this dimension name cannot collide with a term.
PRICE_DIMENSION = "#price"


def tfidf(
    documents: DataFrame, key: str, terms: Column, vocabulary_size: int | None = None
) -> DataFrame:
    """Compute L2-normalized TF-IDF weights with smoothed IDF, as ``(key, term, term_count, weight)`` rows.

    ``terms`` is an array of tokens. ``vocabulary_size`` limits the vocabulary to the most frequent terms.
    Documents without terms count towards the IDF but produce no rows.
    """
    documents, n_documents = materialize_with_count(
        documents.select(key, terms.alias("terms"))
    )
    occurrences = documents.select(key, explode("terms").alias("term"))
    term_counts = materialize(
        occurrences.groupBy(key, "term").agg(count("*").alias("term_count"))
    )
    vocabulary = term_counts.groupBy("term").agg(
        (1 + log((1 + n_documents) / (1 + count("*")))).alias("idf"),
        F.sum("term_count").alias("occurrences"),
    )
    if vocabulary_size is not None:
        vocabulary = vocabulary.orderBy(desc("occurrences"), "term").limit(
            vocabulary_size
        )
    raw_weight = col("term_count") * col("idf")
    l2_norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy(key)))
    return lookup_join(term_counts, vocabulary.select("term", "idf"), "term").select(
        key, "term", "term_count", (raw_weight / l2_norm).alias("weight")
    )


def build_content_vectors(catalog: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Build ``(item, dimension, weight)`` rows from the TF-IDF of each item's name and its price scaled to [0, 1]."""
    name_features = tfidf(
        catalog,
        ITEM_ID_COL,
        tokens("product_name", NAME_TERM_PATTERN, stop_words),
        NAME_VOCABULARY_SIZE,
    )
    price_features = min_max_scale(catalog, "weight", col("price")).select(
        ITEM_ID_COL,
        lit(PRICE_DIMENSION).alias("dimension"),
        zero_if_tiny(coalesce("weight", lit(0.0)), 1e-12).alias("weight"),
    )
    return name_features.select(
        ITEM_ID_COL, col("term").alias("dimension"), "weight"
    ).unionByName(price_features)
