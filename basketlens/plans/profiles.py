"""Data profiling queries for the order table: missing values, distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from basketlens.functions.retail import price_category
from basketlens.operators import customers, products, profiling, sales
from basketlens.operators.features import implicit_rating
from basketlens.operators.profiling import unpivot_to_series
from basketlens.plans import inputs
from basketlens.sources.storage import materialize


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the order table's size, time range, distinct ID counts and value ranges."""
    return profiling.summarize_dataset(inputs.order_lines(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and null rate of each order column, highest null rate first."""
    return profiling.missing_values(inputs.order_lines(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments, min, max and exact quartiles for each measure column of the order table."""
    return profiling.describe_numeric(inputs.order_lines(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and outlier threshold of each measure column using quantile sketches."""
    return profiling.estimate_quantiles(inputs.order_lines(spark, data_dir))


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line counts and percentages by status, currency, market, price category and customer segment."""
    lines_df = inputs.order_lines(spark, data_dir)
    counts_df = profiling.value_counts(
        lines_df,
        "order_status",
        "billing_currency",
        "market_id",
        price_category=price_category(col("placed_price")),
    )
    return profiling.add_value_percentages(
        counts_df.union(customers.count_lines_by_segment(lines_df))
    ).withColumnRenamed("n", "n_lines")


def line_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of unit price, quantity and extended price for valid lines."""
    bins_by_column = {
        "placed_price": 30,
        "log_extended_price": 30,
        "quantity": 50,
        "extended_price": 50,
    }
    lines_df = inputs.valid_lines(spark, data_dir).withColumn(
        "log_extended_price", log1p("extended_price")
    )
    return profiling.compute_histograms(
        unpivot_to_series(lines_df, *bins_by_column), bins_by_column
    )


def cleaned_line_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of unit price, quantity, extended price and implicit rating after outlier removal."""
    lines_df = materialize(
        inputs.cleaned_lines(spark, data_dir).select(
            "placed_price", "quantity", "extended_price"
        )
    )
    rated_df = implicit_rating(lines_df)
    return profiling.compute_histograms(
        unpivot_to_series(rated_df, *rated_df.columns), 50
    )


def basket_customer_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of basket size, order total and customer recency, frequency and monetary value (RFM)."""
    lines_df = inputs.valid_lines(spark, data_dir)
    basket_series_df = unpivot_to_series(
        sales.basket_metrics(lines_df),
        "n_lines",
        "n_rows",
        log_order_total=log1p("order_total"),
    )
    customer_series_df = unpivot_to_series(
        customers.rfm_by_orders(lines_df),
        "recency_days",
        "frequency",
        log_monetary=log1p("monetary"),
    )
    return profiling.compute_histograms(
        materialize(basket_series_df.union(customer_series_df)), 30
    )


def customer_product_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of orders, spend and order value per customer, and of customer count and price per product."""
    lines_df = inputs.sold_lines(spark, data_dir)
    customer_series_df = unpivot_to_series(
        customers.customer_metrics(lines_df),
        "total_orders",
        "total_spent",
        "avg_order_value",
    )
    product_series_df = unpivot_to_series(
        products.product_metrics(lines_df), "unique_customers", "avg_price"
    )
    return profiling.compute_histograms(
        materialize(customer_series_df.union(product_series_df)), 50
    )


def customer_metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments, min, max and exact quartiles for each customer metric."""
    metric_cols = [
        "total_orders",
        "unique_products",
        "total_quantity",
        "total_spent",
        "avg_order_value",
    ]
    metrics_df = customers.customer_metrics(inputs.sold_lines(spark, data_dir))
    return profiling.describe_numeric(
        materialize(metrics_df.select(*metric_cols)), metric_cols
    )


def correlation_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlation matrices for the measure columns of sold lines and for the product metrics."""
    return products.correlation_matrices(inputs.sold_lines(spark, data_dir))


def price_quantity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the central tendency, range and skewness of unit price and quantity for sold lines."""
    return profiling.shape_statistics(inputs.sold_lines(spark, data_dir))


def price_band_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outliers) of unit price per price category."""
    price = col("placed_price")
    prices_df = inputs.sold_lines(spark, data_dir).select(
        price_category(price).alias("series"), price.alias("value")
    )
    return profiling.compute_box_plot_stats(prices_df).withColumnRenamed(
        "series", "price_category"
    )
