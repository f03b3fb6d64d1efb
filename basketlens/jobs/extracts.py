"""Jobs that export, sample, clean and analyse the order table and its extracts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from basketlens.operators import cleaning, customers, products, profiling, sales
from basketlens.operators.sampling import SEED, stratified_sample
from basketlens.schema import (
    EXTRACT_COLUMNS,
    EXTRACT_FIELDS,
    EXTRACT_MEASURES,
    LINE_ID_COL,
    SOLD_STATUSES,
    require_columns,
)
from basketlens.sources.delimited import read_delimited
from basketlens.sources.storage import materialize
from basketlens.sources.tables import write_csv, write_parquet, write_tables
from basketlens.sources.text_files import FILE, LINE_NO

_log = logging.getLogger(__name__)

_ANALYSES = {
    "customer_metrics": customers.customer_metrics,
    "repeat_customer_mix": customers.repeat_customer_mix,
    "recency_buckets": customers.recency_buckets,
    "product_metrics": products.product_metrics,
    "market_metrics": sales.market_metrics,
    "temporal_profile": sales.temporal_profile,
    "activity_summary": sales.activity_summary,
    "price_quantity_stats": profiling.shape_statistics,
    "correlation_matrices": products.correlation_matrices,
    "key_figures": sales.business_kpis,
}


class ExportResult(NamedTuple):
    """The exported table, read back from storage, and the number of rows written."""

    rows: DataFrame
    n_rows: int


def select_extract_columns(orders: DataFrame) -> DataFrame:
    """Select the line id and extract columns. Raises ``MissingColumnsError`` if any are missing."""
    require_columns(orders, [LINE_ID_COL, *EXTRACT_COLUMNS])
    return orders.select(LINE_ID_COL, *EXTRACT_COLUMNS)


def get_cleaned_orders(orders: DataFrame) -> DataFrame:
    """Return the cleaned sold order lines used by the analyses and collaborative filtering models."""
    return cleaning.clean_lines(select_extract_columns(orders), SOLD_STATUSES)


def export_orders(orders: DataFrame, output_dir: str) -> ExportResult:
    """Write the sold order lines to the Parquet table ``order_extract``.

    Raises ``ValueError`` if there are no sold lines, leaving any previous export untouched.
    """
    require_columns(orders, EXTRACT_COLUMNS)
    sold_lines = cleaning.filter_sold_lines(orders).select(*EXTRACT_COLUMNS)
    if sold_lines.isEmpty():
        raise ValueError("nothing to export: no order line qualifies")
    typed_lines = cleaning.coerce_timestamp(
        cleaning.coerce_numeric(sold_lines, EXTRACT_MEASURES)
    )
    observation = Observation()
    exported = write_parquet(
        typed_lines.observe(observation, count("*").alias("rows")),
        output_dir,
        "order_extract",
    )
    _log.info("exported %d order lines to %s", observation.get["rows"], output_dir)
    return ExportResult(exported, observation.get["rows"])


def sample_orders(
    orders: DataFrame,
    output_dir: str,
    size: int = 100_000,
    strata: Sequence[str] = ("market_id", "order_status"),
    seed: int = SEED,
) -> dict[str, DataFrame]:
    """Write a stratified sample of sold order lines as Parquet and CSV, along with row counts per stratum."""
    sample = write_parquet(
        stratified_sample(
            cleaning.filter_sold_lines(select_extract_columns(orders)),
            strata,
            size,
            seed=seed,
        ),
        output_dir,
        "sample",
    )
    stratum_counts = sample.groupBy(*strata, "stratum_rows", "quota").agg(
        count("*").alias("sampled_rows")
    )
    csv_tables = {"sample_csv": lambda: sample, "sample_strata": lambda: stratum_counts}
    return {
        "sample": sample,
        **write_tables(orders.sparkSession, csv_tables, output_dir, write_csv),
    }


def clean_orders(orders: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Clean the order table and write ``cleaned_lines`` as CSV, with an audit of row counts before and after each rule."""
    lines = select_extract_columns(orders)
    rules = cleaning.fit_cleaning_rules(lines, SOLD_STATUSES)
    tables = {
        "cleaned_lines": partial(cleaning.apply_cleaning_rules, lines, rules),
        "cleaning_audit": partial(cleaning.cleaning_audit, lines, rules),
    }
    return write_tables(orders.sparkSession, tables, output_dir, write_csv)


def clean_extracts(raw_lines: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Clean the numbered lines of CSV extracts, regardless of order status, and write them as CSV.

    Writes ``cleaned_lines`` along with the rejected lines, null counts per column and the cleaning audit.
    """
    fields, rejected = read_delimited(raw_lines, EXTRACT_FIELDS)
    lines = materialize(cleaning.parse_raw_fields(fields, EXTRACT_MEASURES))
    rules = cleaning.fit_cleaning_rules(lines)
    tables = {
        "cleaned_lines": lambda: cleaning.apply_cleaning_rules(
            lines, rules, [FILE, LINE_NO]
        ).drop(FILE, LINE_NO),
        "rejected_lines": lambda: rejected,
        "missing_values": partial(profiling.missing_values, lines.drop(FILE, LINE_NO)),
        "cleaning_audit": partial(cleaning.cleaning_audit, lines, rules),
    }
    return write_tables(raw_lines.sparkSession, tables, output_dir, write_csv)


def analyze_orders(orders: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Clean the order table once, then write the customer, product, market and time reports and the KPIs."""
    lines = materialize(get_cleaned_orders(orders))
    reports = {
        name: partial(build_report, lines) for name, build_report in _ANALYSES.items()
    }
    return write_tables(orders.sparkSession, reports, output_dir)
