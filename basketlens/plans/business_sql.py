"""DuckDB SQL equivalents of the queries in ``business``."""

from basketlens.plans.inputs_sql import (
    CLEANED_LINES,
    LINE_TIME,
    SOLD_LINES,
    VALID_LINES,
    elapsed_days_sql,
    row_number_sql,
    strip,
    total,
)

_DATED_SALES = f"SELECT * FROM ({SOLD_LINES}) WHERE line_item_ordering IS NOT NULL"

_MEAN_PRICE = (
    "if(min(placed_price) = max(placed_price), min(placed_price), avg(placed_price))"
)

SALES_ANALYSIS_REPORT = f"""
SELECT count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers, count(DISTINCT catalog_entry_id) AS n_products,
       count(DISTINCT order_group_id) AS n_orders, coalesce(sum(extended_price), 0) AS total_revenue,
       total_revenue / nullif(n_customers, 0) AS revenue_per_customer,
       n_orders / nullif(n_customers, 0) AS orders_per_customer,
       100 * (1 - n_lines / nullif(n_customers * n_products, 0)) AS sparsity_pct
FROM ({CLEANED_LINES})
"""


def monthly_sales_sql(lines_query: str) -> str:
    """Build a query that aggregates line count and revenue by calendar month."""
    return f"""
    SELECT strftime(line_item_ordering, '%Y-%m') AS order_month, count(*) AS transactions,
           {total("extended_price")} AS revenue
    FROM ({lines_query}) WHERE line_item_ordering IS NOT NULL GROUP BY 1
    """


MONTHLY_SALES = monthly_sales_sql(VALID_LINES)

SEASONAL_SALES = f"""
SELECT month({LINE_TIME})::INTEGER AS month_number, count(*) AS transactions, {total("extended_price")} AS revenue
FROM ({VALID_LINES}) GROUP BY 1
"""

TEMPORAL_PROFILE = f"""
SELECT grain, bucket, count(*) AS n_lines
FROM (SELECT unnest(['date', 'month', 'year', 'weekday', 'weekend']) AS grain,
             unnest([strftime(t, '%Y-%m-%d'), strftime(t, '%Y-%m'), strftime(t, '%Y'), (isodow(t) - 1)::VARCHAR,
                     if(isodow(t) > 5, '1', '0')]) AS bucket
      FROM (SELECT line_item_ordering AS t FROM ({_DATED_SALES})))
GROUP BY 1, 2
"""

ACTIVITY_SUMMARY = f"""
SELECT min(line_item_ordering) AS first_time, max(line_item_ordering) AS last_time,
       count(DISTINCT line_item_ordering::DATE) AS active_days,
       count(DISTINCT strftime(line_item_ordering, '%Y-%m')) AS active_months,
       count(*) / nullif(active_days, 0) AS mean_lines_per_day
FROM ({_DATED_SALES})
"""

BASKET_METRICS = f"""
SELECT order_group_id, count(DISTINCT line_item_id) AS n_lines, count(*) AS n_rows, {total("quantity")} AS qty_total,
       {total("extended_price")} AS order_total
FROM ({VALID_LINES}) WHERE order_group_id IS NOT NULL GROUP BY 1
"""

MARKET_METRICS = f"""
SELECT *, {row_number_sql("total_revenue DESC, market_id")} AS revenue_rank,
       {row_number_sql("avg_order_value DESC NULLS LAST, market_id")} AS order_value_rank
FROM (SELECT upper({strip("market_id")}) AS market_id, count(DISTINCT customer_id) AS unique_customers,
             count(DISTINCT order_group_id) AS total_orders, {total("extended_price")} AS total_revenue,
             {total("quantity")} AS total_quantity, total_revenue / nullif(total_orders, 0) AS avg_order_value
      FROM ({SOLD_LINES}) WHERE market_id IS NOT NULL GROUP BY 1)
"""

TOP_MARKETS = f"""
WITH markets AS ({MARKET_METRICS})
SELECT 'revenue' AS measure, revenue_rank AS rank, market_id, total_revenue AS value
FROM markets WHERE revenue_rank <= 10
UNION ALL SELECT 'order_value', order_value_rank, market_id, avg_order_value FROM markets WHERE order_value_rank <= 5
"""

EXACT_MARKET_REACH = f"""
SELECT ['market_month', 'market', NULL, 'total'][grouping(market, month) + 1] AS grain,
       coalesce(market, 'ALL') AS market_id, coalesce(month, 'ALL') AS order_month, count(*) AS n_lines,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT catalog_entry_id) AS n_items,
       count(DISTINCT order_group_id) AS n_orders
FROM (SELECT *, upper({strip("market_id")}) AS market, strftime(line_item_ordering, '%Y-%m') AS month
      FROM ({_DATED_SALES}) WHERE market_id IS NOT NULL)
GROUP BY ROLLUP (market, month) HAVING count(*) > 0
"""

CUSTOMER_METRICS = f"""
SELECT customer_id, count(DISTINCT order_group_id) AS total_orders, count(DISTINCT catalog_entry_id) AS unique_products,
       {total("quantity")} AS total_quantity, {total("extended_price")} AS total_spent,
       min(line_item_ordering) AS first_purchase, max(line_item_ordering) AS last_purchase,
       total_spent / nullif(total_orders, 0) AS avg_order_value
FROM ({SOLD_LINES}) GROUP BY 1
"""

REPEAT_CUSTOMER_MIX = f"""
SELECT segment, n_customers, n_customers / nullif(n_all, 0) AS share
FROM (SELECT unnest(['one_time', 'active']) AS segment, count(*) AS n_all,
             unnest([count(*) FILTER (WHERE total_orders = 1), count(*) FILTER (WHERE total_orders > 1)]) AS n_customers
      FROM ({CUSTOMER_METRICS}))
"""

RFM_BY_ORDERS = f"""
WITH lines AS ({VALID_LINES})
SELECT customer_id, max(line_item_ordering) AS last_purchase, count(DISTINCT order_group_id) AS frequency,
       {total("extended_price")} AS monetary,
       {elapsed_days_sql("max(line_item_ordering)", "(SELECT max(line_item_ordering) FROM lines)")} AS recency_days
FROM lines WHERE customer_id IS NOT NULL GROUP BY 1
"""

CUSTOMER_RANKINGS = f"""
SELECT customer_id, monetary AS total_spend, frequency AS order_count,
       row_number() OVER (ORDER BY monetary DESC, customer_id) AS spend_rank,
       row_number() OVER (ORDER BY frequency DESC, customer_id) AS orders_rank
FROM ({RFM_BY_ORDERS})
"""

TOP_CUSTOMERS = f"""
SELECT * FROM (SELECT unnest(['spend', 'orders']) AS measure, unnest([spend_rank, orders_rank])::INTEGER AS rank,
                      customer_id, total_spend, order_count
               FROM ({CUSTOMER_RANKINGS}))
WHERE rank <= 20
"""

RFM_BY_LINES = f"""
WITH lines AS (SELECT *, {LINE_TIME} AS t FROM order_lines)
SELECT coalesce(customer_id, '0') AS customer_id,
       {elapsed_days_sql("max(t)", "(SELECT max(t) + INTERVAL 24 HOUR FROM lines)")} AS recency,
       count(*) AS frequency, {total("extended_price")} AS monetary
FROM lines GROUP BY 1
"""

RECENCY_BUCKETS = f"""
WITH recencies AS (
    SELECT {elapsed_days_sql("max(line_item_ordering)", "max(max(line_item_ordering)) OVER ()")} AS r
    FROM ({_DATED_SALES}) GROUP BY customer_id),
bands AS (
    SELECT if(lo = hi, 3, greatest(1, ceil(5 * (r - lo) / nullif(hi - lo, 0)))) AS band
    FROM (SELECT r, min(r) OVER () AS lo, max(r) OVER () AS hi FROM recencies))
SELECT 'R' || (6 - no) AS bucket, count(band) AS n_customers,
       count(band) / nullif((SELECT count(*) FROM bands), 0) AS share
FROM range(1, 6) t(no) LEFT JOIN bands ON band = no GROUP BY no
"""

PRODUCT_METRICS = f"""
SELECT catalog_entry_id, {strip("product_name")} AS product_name, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT order_group_id) AS total_orders, {total("quantity")} AS total_quantity,
       {_MEAN_PRICE} AS avg_price, stddev_samp(placed_price) AS price_std,
       {total("extended_price")} AS total_revenue,
       {total("quantity")} / nullif(total_orders, 0) AS avg_quantity_per_order
FROM ({SOLD_LINES}) WHERE product_name IS NOT NULL GROUP BY 1, 2
"""


def item_catalog_sql(lines_query: str) -> str:
    """Build a query that returns one row per item with its first non-null name and mean price."""
    return f"""
    SELECT catalog_entry_id, coalesce(name, '') AS product_name, coalesce(mean, median(mean) OVER ()) AS price
    FROM (SELECT catalog_entry_id, {_MEAN_PRICE} AS mean,
                 first(product_name ORDER BY line_item_id) FILTER (WHERE product_name IS NOT NULL) AS name
          FROM ({lines_query}) WHERE catalog_entry_id IS NOT NULL GROUP BY 1)
    """


def best_sellers_sql(lines_query: str, k: int) -> str:
    """Build a query for the top ``k`` items by units sold."""
    return f"""
    SELECT {row_number_sql("units DESC, catalog_entry_id")} AS rank, *
    FROM (SELECT catalog_entry_id, {total("quantity")} AS units FROM ({lines_query})
          WHERE catalog_entry_id IS NOT NULL GROUP BY 1)
    QUALIFY rank <= {k}
    """


def last_30_days_sql(lines_query: str) -> str:
    """Build a query that filters to lines within 30 days of the latest order timestamp."""
    return f"SELECT * FROM ({lines_query}) QUALIFY line_item_ordering >= max(line_item_ordering) OVER () - INTERVAL 30 DAY"


ITEM_CATALOG = item_catalog_sql(VALID_LINES)

POPULAR_ITEMS = best_sellers_sql(VALID_LINES, 10)

TRENDING_ITEMS = best_sellers_sql(last_30_days_sql(VALID_LINES), 10)

TOP_PRODUCTS = f"""
SELECT measure, {row_number_sql("total DESC, catalog_entry_id, product_name", "measure")} AS rank, * EXCLUDE (measure)
FROM (SELECT catalog_entry_id, product_name, unnest(['quantity', 'revenue']) AS measure,
             unnest([{total("quantity")}, {total("extended_price")}]) AS total
      FROM ({VALID_LINES}) WHERE catalog_entry_id IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 20
"""
