"""Queries on sales, customers, products and markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketlens.jobs.extracts import analyze_orders
from basketlens.operators import customers, products, sales
from basketlens.plans import inputs
from basketlens.schema import CUSTOMER_ID_COL
from basketlens.sources.storage import materialize, new_scratch_path


def _union_rankings(**rankings: DataFrame) -> DataFrame:
    first, second = (
        ranked_df.select(lit(name).alias("measure"), "*")
        for name, ranked_df in rankings.items()
    )
    return first.union(second)


def sales_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis of the cleaned lines, write its reports and return the key metrics."""
    return analyze_orders(
        inputs.order_lines(spark, data_dir), new_scratch_path(spark, "analysis")
    )["key_figures"]


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid line count and revenue per calendar month."""
    return sales.monthly_sales(inputs.valid_lines(spark, data_dir))


def seasonal_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid line count and revenue per month of the year."""
    return sales.seasonal_sales(inputs.valid_lines(spark, data_dir))


def temporal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sold lines by date, month, year, weekday and weekend flag."""
    return sales.temporal_profile(inputs.sold_lines(spark, data_dir))


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range, number of active days and months, and sold lines per active day."""
    return sales.activity_summary(inputs.sold_lines(spark, data_dir))


def basket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, units and amount per order."""
    return sales.basket_metrics(inputs.valid_lines(spark, data_dir))


def market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for all markets, ranked by revenue and by order value."""
    return sales.market_metrics(inputs.sold_lines(spark, data_dir))


def top_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 markets by revenue and the top 5 by average order value."""
    lines = inputs.sold_lines(spark, data_dir)

    def get_top_markets(by: str, k: int) -> DataFrame:
        return sales.top_markets(lines, by, k).select(
            "rank", "market_id", col(by).alias("value")
        )

    return _union_rankings(
        revenue=get_top_markets("total_revenue", 10),
        order_value=get_top_markets("avg_order_value", 5),
    )


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, item and order counts by market and month, by market and overall."""
    return sales.market_reach(inputs.sold_lines(spark, data_dir))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, products, units, spend and purchase times per customer."""
    return customers.customer_metrics(inputs.sold_lines(spark, data_dir))


def repeat_customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and shares of one-time and repeat customers."""
    return customers.repeat_customer_mix(inputs.sold_lines(spark, data_dir))


def customer_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend and by order count."""
    return customers.customer_rankings(inputs.valid_lines(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by spend and the top 20 by order count, without ranking all customers."""
    lines = inputs.valid_lines(spark, data_dir)

    def get_top_customers(by: str) -> DataFrame:
        return customers.top_customers(lines, by, 20).select(
            "rank", CUSTOMER_ID_COL, "total_spend", "order_count"
        )

    return _union_rankings(
        spend=get_top_customers("total_spend"), orders=get_top_customers("order_count")
    )


def rfm_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, order count and spend per customer, over valid lines."""
    return customers.rfm_by_orders(inputs.valid_lines(spark, data_dir))


def rfm_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, line count and spend per customer, over lines of any status."""
    return customers.rfm_by_lines(inputs.order_lines(spark, data_dir))


def recency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five equal-width recency buckets."""
    return customers.recency_buckets(inputs.sold_lines(spark, data_dir))


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers, orders, units, price statistics and revenue per product."""
    return products.product_metrics(inputs.sold_lines(spark, data_dir))


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name and one price per item."""
    return products.item_catalog(inputs.valid_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by quantity and the top 20 by revenue."""
    totals = materialize(products.product_totals(inputs.valid_lines(spark, data_dir)))
    return _union_rankings(
        **{by: products.top_products(totals, by) for by in ("quantity", "revenue")}
    )


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items by units sold."""
    return products.popular_items(inputs.valid_lines(spark, data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items by units sold in the last 30 days of the data."""
    return products.trending_items(inputs.valid_lines(spark, data_dir))
