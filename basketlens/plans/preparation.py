"""Queries that extract, clean, sample, enrich and split order lines.

Queries that run a job write its output tables to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.jobs import dumps, extracts
from basketlens.operators import cleaning, features, sampling
from basketlens.operators.interactions import rating_matrix
from basketlens.plans import inputs
from basketlens.schema import (
    CUSTOMER_ID_COL,
    ITEM_ID_COL,
    LINE_ID_COL,
    ORDER_ID_COL,
    SOLD_STATUSES,
    ORDER_TIME_COL,
)
from basketlens.sources.storage import materialize, new_scratch_path
from basketlens.sources.tables import read_text_table


def dump_prepare_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the dump lines and add dense customer and item indexes and calendar fields."""
    return dumps.prepare_lines(
        inputs.dump_lines(spark, data_dir), new_scratch_path(spark, "prepared")
    )["prepared_lines"]


def dump_interaction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump's indexed customer-item interactions to storage and read them back."""
    return dumps.store_interactions(
        inputs.dump_lines(spark, data_dir), new_scratch_path(spark, "store")
    )["interactions"]


def order_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sold lines to Parquet and read them back."""
    return extracts.export_orders(
        inputs.order_lines(spark, data_dir), new_scratch_path(spark, "export")
    ).rows


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 100,000 sold lines, stratified by market and status."""
    return extracts.sample_orders(
        inputs.order_lines(spark, data_dir), new_scratch_path(spark, "sample")
    )["sample"]


def clean_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the CSV extracts, then remove outliers and duplicates."""
    raw_csv_df = read_text_table(spark, data_dir, "order_csv")
    return extracts.clean_extracts(raw_csv_df, new_scratch_path(spark, "cleaned"))[
        "cleaned_lines"
    ]


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sold lines, then remove outliers and duplicates."""
    return extracts.clean_orders(
        inputs.order_lines(spark, data_dir), new_scratch_path(spark, "cleaned")
    )["cleaned_lines"]


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of lines removed by each cleaning rule, and the quantity and price outlier thresholds."""
    lines_df = inputs.order_lines(spark, data_dir)
    return cleaning.cleaning_audit(
        lines_df, cleaning.fit_cleaning_rules(lines_df, SOLD_STATUSES)
    )


def line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute implicit rating, price category, customer segment, calendar fields and item popularity per cleaned line."""
    lines_df = inputs.cleaned_lines(spark, data_dir).select(
        LINE_ID_COL,
        ORDER_ID_COL,
        CUSTOMER_ID_COL,
        ITEM_ID_COL,
        ORDER_TIME_COL,
        "quantity",
        "placed_price",
    )
    return features.add_line_features(lines_df).select(
        LINE_ID_COL,
        CUSTOMER_ID_COL,
        ITEM_ID_COL,
        "implicit_rating",
        "price_category",
        "total_orders_customer",
        "customer_segment",
        "order_year",
        "order_month",
        "order_dayofweek",
        "is_weekend",
        "product_popularity",
    )


def split_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned lines into train and test sets, deterministically holding out 20% per customer."""
    return sampling.split_by_customer(
        materialize(
            inputs.cleaned_lines(spark, data_dir).select(
                LINE_ID_COL, CUSTOMER_ID_COL, ITEM_ID_COL
            )
        )
    )


def split_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the implicit rating matrix into train and test sets, holding out each entry with probability 0.2."""
    return sampling.split_cells(rating_matrix(inputs.cleaned_lines(spark, data_dir)))


def leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split purchases into train and test sets, holding out each customer's latest purchase."""
    return sampling.leave_last_out(
        inputs.purchases(spark, data_dir).select(
            LINE_ID_COL, CUSTOMER_ID_COL, ITEM_ID_COL, ORDER_TIME_COL
        )
    )
