"""Command-line interface with one subcommand per job. Options are derived from each job function's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from basketlens.jobs import dumps, extracts, items, recommendations, reviews
from basketlens.operators.cleaning import standardize_columns
from basketlens.recommenders import comparison
from basketlens.session import get_session
from basketlens.sources.database import read_database_table
from basketlens.sources.tables import read_csv, collect_stop_words
from basketlens.sources.text_files import read_lines
from basketlens.streaming.dumps import DumpIngest
from basketlens.streaming.orders import (
    CustomerProfiles,
    Interactions,
    MonthlySales,
    TrendingItems,
    read_order_stream,
)

_LIVE_TABLES = {
    table.name: table
    for table in (MonthlySales, TrendingItems, Interactions, CustomerProfiles)
}

_OPTIONS = {
    "dump": {"help": "fixed-width dump file, or a folder of them"},
    "extract": {"help": "CSV extract file, or a folder of them"},
    "crawl": {"help": "tab-separated review file, or a folder of them"},
    "orders": {"help": "Parquet order lines"},
    "stop_words": {"help": "Parquet table with the column 'word'"},
    "customers": {"help": "CSV list of the customers to serve"},
    "item_list": {"help": "CSV list of item ids"},
    "requests": {"help": "Parquet table of (request_id, uniq_id, item_name, top_n)"},
    "explain": {
        "help": "also store all candidates with their features and scores",
        "action": "store_true",
    },
    "model": {"help": "folder of the saved ranker"},
    "output": {"help": "folder for the job's tables"},
    "url": {"help": "JDBC URL of the shop database"},
    "table": {"help": "name of the order table in the database"},
    "live_table": {"help": "the table to keep current", "choices": list(_LIVE_TABLES)},
    "every": {
        "help": "how often to look for files, such as '1 minute'; without it, catch up and stop"
    },
    "size": {"help": "rows wanted", "type": int},
}


def ingest_dump(spark: SparkSession, dump: str, output: str) -> None:
    """Parse dump files into a typed CSV table."""
    dumps.ingest_dump(spark, dump, output)


def sales_report(spark: SparkSession, dump: str, output: str) -> None:
    """Write the sales report for dump files and show its control totals."""
    dumps.reconcile_report(dumps.sales_report(spark, dump, output)).show(truncate=False)


def prepare_dump(spark: SparkSession, dump: str, output: str) -> None:
    """Fill missing values and add index and date columns to the order lines in dump files."""
    dumps.prepare_lines(dumps.load_dump(spark, dump), output)


def store_interactions(spark: SparkSession, dump: str, output: str) -> None:
    """Write the interaction table and id mappings built from dump files."""
    dumps.store_interactions(dumps.load_dump(spark, dump), output)


def export_orders(spark: SparkSession, url: str, table: str, output: str) -> None:
    """Export sold order lines from the shop database to Parquet."""
    extracts.export_orders(read_database_table(spark, url, table), output)


def sample_orders(
    spark: SparkSession, orders: str, output: str, size: int = 100_000
) -> None:
    """Sample sold order lines, stratified by market and status."""
    extracts.sample_orders(spark.read.parquet(orders), output, size)


def clean_orders(spark: SparkSession, orders: str, output: str) -> None:
    """Clean the order table and show the audit."""
    extracts.clean_orders(spark.read.parquet(orders), output)["cleaning_audit"].show(
        truncate=False
    )


def clean_extracts(spark: SparkSession, extract: str, output: str) -> None:
    """Clean CSV extracts and show the audit."""
    extracts.clean_extracts(read_lines(spark, extract), output)["cleaning_audit"].show(
        truncate=False
    )


def analyze_orders(spark: SparkSession, orders: str, output: str) -> None:
    """Write the customer, product, market and time reports and show the KPIs."""
    extracts.analyze_orders(spark.read.parquet(orders), output)["key_figures"].show(
        truncate=False
    )


def ingest_reviews(spark: SparkSession, crawl: str, output: str) -> None:
    """Parse review crawls into a typed table."""
    reviews.ingest_reviews(spark, crawl, output)


def train_ranker(spark: SparkSession, orders: str, stop_words: str, model: str) -> None:
    """Train the hybrid ranker and save it."""
    recommendations.train_ranker(
        spark.read.parquet(orders),
        collect_stop_words(spark.read.parquet(stop_words)),
        model,
    )


def publish_daily(
    spark: SparkSession,
    orders: str,
    stop_words: str,
    model: str,
    customers: str,
    output: str,
    explain: bool = False,
) -> None:
    """Publish the top recommendations for each listed customer using the saved ranker."""
    words = collect_stop_words(spark.read.parquet(stop_words))
    recommendations.publish_daily(
        spark.read.parquet(orders), words, model, customers, output, explain=explain
    )


def recommend_from_dump(
    spark: SparkSession, dump: str, stop_words: str, customers: str, output: str
) -> None:
    """Run or resume the full pipeline from dump files to published recommendations."""
    recommendations.recommend_from_dump(
        spark,
        dump,
        collect_stop_words(spark.read.parquet(stop_words)),
        customers,
        output,
    )


def recommend_from_crawl(
    spark: SparkSession, crawl: str, requests: str, stop_words: str, output: str
) -> None:
    """Profile review crawls and generate recommendations for each request."""
    words = collect_stop_words(spark.read.parquet(stop_words))
    reviews.recommend_from_crawl(
        spark, crawl, spark.read.parquet(requests), words, output
    )


def find_item_neighbors(
    spark: SparkSession, orders: str, stop_words: str, item_list: str, output: str
) -> None:
    """Write the nearest neighbours of each listed item and show any ids missing from the catalogue."""
    query_items = standardize_columns(read_csv(spark, item_list))
    words = collect_stop_words(spark.read.parquet(stop_words))
    items.find_item_neighbors(spark.read.parquet(orders), query_items, words, output)[
        "unknown_items"
    ].show(truncate=False)


def compare_recommenders(spark: SparkSession, orders: str, stop_words: str) -> None:
    """Show how well each recommender predicts the customers' last purchases."""
    comparison.compare_recommenders(
        spark.read.parquet(orders), collect_stop_words(spark.read.parquet(stop_words))
    ).show()


def follow_dumps(
    spark: SparkSession, dump: str, output: str, every: str | None = None
) -> None:
    """Ingest dump files as they arrive in a directory."""
    DumpIngest(spark, output).start(dump, every=every).awaitTermination()


def follow_orders(
    spark: SparkSession,
    orders: str,
    live_table: str,
    output: str,
    every: str | None = None,
) -> None:
    """Incrementally update a table as order files arrive in a directory."""
    _LIVE_TABLES[live_table](spark, output).start(
        read_order_stream(spark, orders), every
    ).awaitTermination()


_COMMANDS = (
    ingest_dump,
    sales_report,
    prepare_dump,
    store_interactions,
    export_orders,
    sample_orders,
    clean_orders,
    clean_extracts,
    analyze_orders,
    ingest_reviews,
    train_ranker,
    publish_daily,
    recommend_from_dump,
    recommend_from_crawl,
    find_item_neighbors,
    compare_recommenders,
    follow_dumps,
    follow_orders,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "basketlens", description="Retail analytics and recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in _COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                "--" + name.replace("_", "-"), **kwargs, **_OPTIONS[name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig()
    logging.getLogger("basketlens").setLevel(logging.INFO)
    options.pop("job")(get_session(), **options)
