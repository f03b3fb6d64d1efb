"""Input table loaders for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.jobs.dumps import parse_dump
from basketlens.jobs.extracts import get_cleaned_orders
from basketlens.operators import cleaning
from basketlens.operators.reviews import prepare_reviews
from basketlens.sources.tables import read_table, read_text_table, collect_stop_words


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order lines, regardless of status."""
    return read_table(spark, data_dir, "order_lines")


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order lines whose status counts as a sale in reports."""
    return cleaning.filter_valid_lines(order_lines(spark, data_dir))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines with non-null customer and item IDs."""
    return cleaning.filter_purchases(order_lines(spark, data_dir))


def sold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines included in extracts: completed or shipped purchases with a positive quantity."""
    return cleaning.filter_sold_lines(order_lines(spark, data_dir))


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sold lines with outliers and duplicates removed."""
    return get_cleaned_orders(order_lines(spark, data_dir))


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived dump files into typed order lines."""
    return parse_dump(read_text_table(spark, data_dir, "order_dump"))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and preprocess the product reviews."""
    return prepare_reviews(read_table(spark, data_dir, "product_reviews"))


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Load the stop words used by the text jobs."""
    return collect_stop_words(read_table(spark, data_dir, "stop_words"))
