"""DuckDB SQL equivalents of the ``profiles`` queries."""

from basketlens.plans.business_sql import (
    BASKET_METRICS,
    CUSTOMER_METRICS,
    PRODUCT_METRICS,
    RFM_BY_ORDERS,
)
from basketlens.plans.inputs_sql import (
    PRICE_CATEGORY,
    SOLD_LINES,
    VALID_LINES,
    histograms_sql,
    row_number_sql,
)
from basketlens.plans.preparation_sql import RATED_LINES
from basketlens.schema import DUMP_MEASURES


def _unpivot_sql(table: str, *columns: str, **derived: str) -> str:
    """Build SQL that unpivots columns and named expressions into ``(series, x)`` rows.

    Each series gets an extra null row so that it still appears when the table is empty.
    """
    measures = {**{name: name for name in columns}, **derived}
    values = ", ".join(f"({value})::DOUBLE" for value in measures.values())
    names = f"unnest({list(measures)})"
    return f"SELECT {names} AS series, unnest([{values}]) AS x FROM ({table}) UNION ALL SELECT {names}, NULL"


def _log1p_sql(column: str) -> str:
    return f"ln(if({column} > -1, 1 + {column}, NULL))"


def _summary_stats_sql(values_sql: str) -> str:
    return f"""
    SELECT series AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM ({values_sql}) GROUP BY 1
    """


def _correlations_sql(scope: str, table: str, variables: list[str]) -> str:
    pair_queries = (f"""
        SELECT '{scope}' AS scope, '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n,
               if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM observations WHERE {a} IS NOT NULL AND {b} IS NOT NULL
        """ for a in variables for b in variables)
    return f"(WITH observations AS ({table}) {' UNION ALL '.join(pair_queries)})"


DATASET_SUMMARY = """
SELECT count(*) AS n_rows, (SELECT count(*)::INTEGER FROM (DESCRIBE order_lines)) AS n_columns,
       min(line_item_ordering) AS first_time, max(line_item_ordering) AS last_time,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT catalog_entry_id) AS n_items,
       count(DISTINCT order_group_id) AS n_orders, min(quantity) AS min_quantity, max(quantity) AS max_quantity,
       avg(quantity) AS mean_quantity, min(extended_price) AS min_amount, max(extended_price) AS max_amount,
       avg(extended_price) AS mean_amount
FROM order_lines
"""

MISSING_VALUE_PROFILE = f"""
SELECT column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(column_type) END AS data_type,
       null_count, 100 * null_count / nullif((SELECT count(*) FROM order_lines), 0) AS null_pct,
       {row_number_sql("null_count DESC, column_name")} AS rank
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM order_lines)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
JOIN (DESCRIBE order_lines) USING (column_name)
"""

ORDER_MEASURES = _unpivot_sql("FROM order_lines", *DUMP_MEASURES)

NUMERIC_PROFILE = _summary_stats_sql(ORDER_MEASURES)

CUSTOMER_METRIC_PROFILE = _summary_stats_sql(
    _unpivot_sql(
        CUSTOMER_METRICS,
        "total_orders",
        "unique_products",
        "total_quantity",
        "total_spent",
        "avg_order_value",
    )
)

VALUE_DISTRIBUTIONS = f"""
WITH lines AS (SELECT *, count(DISTINCT order_group_id) OVER (PARTITION BY customer_id) AS orders FROM order_lines)
SELECT attribute, value, count(*) AS n_lines, 100 * count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS pct
FROM (SELECT unnest(['order_status', 'billing_currency', 'market_id', 'price_category',
                     'customer_segment']) AS attribute,
             unnest([order_status, billing_currency, market_id, {PRICE_CATEGORY},
                     if(customer_id IS NULL, NULL, if(orders = 1, 'one_time', 'active'))]) AS value
      FROM lines)
WHERE value IS NOT NULL GROUP BY 1, 2
"""

LINE_HISTOGRAMS = histograms_sql(f"""
SELECT *, 30 FROM ({_unpivot_sql(VALID_LINES, "placed_price", log_extended_price=_log1p_sql("extended_price"))})
UNION ALL SELECT *, 50 FROM ({_unpivot_sql(VALID_LINES, "quantity", "extended_price")})
""")

CLEANED_LINE_HISTOGRAMS = histograms_sql(f"""
SELECT *, 50 FROM ({_unpivot_sql(RATED_LINES, "placed_price", "quantity", "extended_price", "implicit_rating")})
""")

BASKET_CUSTOMER_HISTOGRAMS = histograms_sql(f"""
SELECT *, 30 FROM ({_unpivot_sql(BASKET_METRICS, "n_lines", "n_rows", log_order_total=_log1p_sql("order_total"))})
UNION ALL SELECT *, 30 FROM ({_unpivot_sql(RFM_BY_ORDERS, "recency_days", "frequency", log_monetary=_log1p_sql("monetary"))})
""")

CUSTOMER_PRODUCT_HISTOGRAMS = histograms_sql(f"""
SELECT *, 50 FROM ({_unpivot_sql(CUSTOMER_METRICS, "total_orders", "total_spent", "avg_order_value")})
UNION ALL SELECT *, 50 FROM ({_unpivot_sql(PRODUCT_METRICS, "unique_customers", "avg_price")})
""")

CORRELATION_MATRICES = " UNION ALL ".join(
    [
        _correlations_sql(
            "line",
            f"SELECT *, ln(1 + quantity) AS implicit_rating FROM ({SOLD_LINES})",
            ["quantity", "placed_price", "extended_price", "implicit_rating"],
        ),
        _correlations_sql(
            "product",
            PRODUCT_METRICS,
            [
                "unique_customers",
                "total_orders",
                "total_quantity",
                "avg_price",
                "total_revenue",
            ],
        ),
    ]
)

PRICE_QUANTITY_STATS = " UNION ALL ".join(f"""
    SELECT '{x}' AS measure, count({x}) AS n, avg({x}) AS mean, median({x}) AS median, min({x}) AS min_value,
           max({x}) AS max_value, CASE WHEN n > 2 THEN if(min({x}) = max({x}), 0, skewness({x})) END AS skewness
    FROM ({SOLD_LINES})
    """ for x in ("placed_price", "quantity"))

PRICE_BAND_BOX_STATS = f"""
WITH prices AS (SELECT {PRICE_CATEGORY} AS price_category, placed_price AS x FROM ({SOLD_LINES})),
boxes AS (
    SELECT price_category, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
    FROM prices GROUP BY 1)
SELECT price_category, count(*) AS n, q1, median, q3, min(x) FILTER (WHERE inside) AS whisker_low,
       max(x) FILTER (WHERE inside) AS whisker_high, count(*) FILTER (WHERE NOT inside) AS n_outliers
FROM (SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
      FROM prices JOIN boxes USING (price_category))
GROUP BY price_category, q1, median, q3
"""
