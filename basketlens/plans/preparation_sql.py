"""DuckDB SQL equivalents of the queries in ``preparation``."""

from basketlens.plans.inputs_sql import (
    CLEANED_LINES,
    EXTRACT_COLUMNS,
    LINE_SCORE,
    LINE_TIME,
    PRICE_CATEGORY,
    PURCHASES,
    SOLD_LINES,
    WHITESPACE_PATTERN,
    clean_lines_sql,
    row_number_sql,
    strip,
    total,
)
from basketlens.schema import DUMP_MEASURES, DUMP_STRING_COLUMNS


def number(expr: str) -> str:
    """Build an expression that parses a decimal string as a double, or returns null if it is invalid."""
    return rf"try_cast(regexp_extract({expr}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)"


def _parse_timestamp_sql(expr: str) -> str:
    return rf"try_cast(regexp_extract({expr}, '^\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$') AS TIMESTAMP)"


def split_fields_sql(table: str, delimiter: str, max_fields: int) -> str:
    """Build a query that splits each delimited line into a list ``f`` of unquoted fields.

    Header lines, blank lines and lines with more than ``max_fields`` fields are skipped.
    """
    return f"""
    SELECT file_name, line_no,
           [nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line_text || '{delimiter}',
                                        '("(?:[^"]|"")*"|[^{delimiter}]*){delimiter}', 1)] AS f
    FROM {table} WHERE line_no > 1 AND {strip("line_text")} <> '' AND len(f) <= {max_fields}
    """


def _dump_field_sql(column: str) -> str:
    return f"max(value) FILTER (WHERE name = '{column.replace('_', '')}')"


DUMP_LINES = f"""
WITH inked AS (
    SELECT DISTINCT file_name, place
    FROM (SELECT *, unnest(range(1, length(line_text) + 1)) AS place FROM order_dump WHERE line_no <= 100)
    WHERE NOT regexp_matches(line_text[place], '{WHITESPACE_PATTERN}')),
spans AS (
    SELECT file_name, min(place) AS first, max(place) AS last
    FROM (SELECT *, place - {row_number_sql("place", "file_name")} AS run FROM inked) GROUP BY file_name, run),
fields AS (
    SELECT file_name, body.line_no, {strip("head.line_text[first:last]")} AS name,
           {strip("body.line_text[first:last]")} AS value
    FROM order_dump body JOIN order_dump head USING (file_name) JOIN spans USING (file_name)
    WHERE head.line_no = 1 AND body.line_text <> head.line_text AND {strip("body.line_text")} <> ''),
unfused AS (
    SELECT file_name, line_no, unnest(string_split(lower(replace(name, '_', '')), ' ')) AS name,
           unnest(if(name LIKE '% %',
                     [regexp_replace(value, '{WHITESPACE_PATTERN}.*', ''), regexp_extract(value, '{WHITESPACE_PATTERN}+(.*)', 1)],
                     [value])) AS value
    FROM fields),
typed AS (
    SELECT file_name, line_no,
           {", ".join(f"{_dump_field_sql(name)} AS {name}" for name in DUMP_STRING_COLUMNS)},
           {", ".join(f"{number(_dump_field_sql(name))} AS {name}" for name in DUMP_MEASURES)},
           {_parse_timestamp_sql(_dump_field_sql("line_item_ordering"))} AS line_item_ordering
    FROM (SELECT * REPLACE (if(value IN ('', 'NULL'), NULL, value) AS value) FROM unfused) GROUP BY 1, 2)
SELECT * FROM typed WHERE coalesce(order_group_id, '') NOT LIKE '%-%'
"""

FILLED_DUMP_LINES = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS line_item_id,
       coalesce(customer_id, '0') AS customer_id, coalesce(catalog_entry_id, 'Unknown') AS catalog_entry_id,
       coalesce(product_name, 'Unknown') AS product_name, coalesce(quantity, 0) AS quantity,
       coalesce(placed_price, 0) AS placed_price, coalesce(list_price, 0) AS list_price,
       coalesce(extended_price, 0) AS extended_price, coalesce(order_status, 'Unknown') AS order_status,
       {LINE_TIME} AS line_item_ordering
FROM ({DUMP_LINES})
"""

DUMP_PREPARE_LINES = f"""
SELECT * EXCLUDE (line_item_id), dense_rank() OVER (ORDER BY customer_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY catalog_entry_id) - 1 AS item_idx, day(line_item_ordering)::INTEGER AS order_day,
       month(line_item_ordering)::INTEGER AS order_month, year(line_item_ordering)::INTEGER AS order_year
FROM ({FILLED_DUMP_LINES})
"""

DUMP_INTERACTION_STORE = f"""
WITH cells AS (
    SELECT customer_id, catalog_entry_id, sum({LINE_SCORE}) AS score, sum(quantity) AS qty,
           {total("extended_price")} AS spend, min(customer_id) OVER (PARTITION BY catalog_entry_id) AS first_buyer
    FROM ({FILLED_DUMP_LINES}) WHERE order_status IN ('Completed', 'Shipped', 'Delivered', 'Paid') GROUP BY 1, 2)
SELECT customer_id, catalog_entry_id, if(abs(score) <= 1e-9, 0, score) AS score, qty, spend,
       dense_rank() OVER (ORDER BY customer_id) - 1 AS u_idx,
       dense_rank() OVER (ORDER BY first_buyer, catalog_entry_id) - 1 AS i_idx
FROM cells
"""

ORDER_EXTRACT_EXPORT = f"SELECT {EXTRACT_COLUMNS} FROM ({SOLD_LINES})"

_EXTRACT_LINES = f"""
SELECT file_name, line_no, nullif(f[1], 'NULL') AS order_group_id, nullif(f[2], 'NULL') AS customer_id,
       nullif(f[3], 'NULL') AS catalog_entry_id, nullif(f[4], 'NULL') AS product_name, {number("f[5]")} AS quantity,
       {number("f[6]")} AS extended_price, {number("f[7]")} AS placed_price, nullif(f[8], 'NULL') AS market_id,
       {_parse_timestamp_sql("f[9]")} AS line_item_ordering, nullif(f[10], 'NULL') AS order_status
FROM ({split_fields_sql("order_csv", ",", 10)})
"""

CLEAN_EXTRACT_FILES = f"SELECT * EXCLUDE (file_name, line_no) FROM ({clean_lines_sql(_EXTRACT_LINES, 'file_name, line_no')})"

CLEAN_ORDER_LINES = CLEANED_LINES

CLEANING_AUDIT = """
WITH s1 AS (SELECT * FROM order_lines WHERE order_status IN ('Completed', 'Shipped')),
s2 AS (SELECT * FROM s1 WHERE customer_id IS NOT NULL),
s3 AS (SELECT * FROM s2 WHERE catalog_entry_id IS NOT NULL),
s4 AS (SELECT * FROM s3 WHERE quantity IS NOT NULL),
s5 AS (SELECT * FROM s4 WHERE placed_price IS NOT NULL),
s6 AS (SELECT * FROM s5 WHERE quantity > 0 AND placed_price >= 0),
quantity_cut AS (SELECT quantile_cont(quantity, 0.99) FROM s6),
s7 AS (SELECT * FROM s6 WHERE quantity <= (FROM quantity_cut)),
price_cut AS (SELECT quantile_cont(placed_price, 0.99) FROM s7),
s8 AS (SELECT * FROM s7 WHERE placed_price <= (FROM price_cut)),
s9 AS (SELECT DISTINCT order_group_id, customer_id, catalog_entry_id FROM s8),
funnel(step, rule, rows_out, cutoff) AS (
    SELECT 0, 'input', count(*), NULL FROM order_lines
    UNION ALL SELECT 1, 'status', count(*), NULL FROM s1
    UNION ALL SELECT 2, 'missing_customer', count(*), NULL FROM s2
    UNION ALL SELECT 3, 'missing_item', count(*), NULL FROM s3
    UNION ALL SELECT 4, 'missing_quantity', count(*), NULL FROM s4
    UNION ALL SELECT 5, 'missing_price', count(*), NULL FROM s5
    UNION ALL SELECT 6, 'out_of_range', count(*), NULL FROM s6
    UNION ALL SELECT 7, 'quantity_outlier', count(*), (FROM quantity_cut) FROM s7
    UNION ALL SELECT 8, 'price_outlier', count(*), (FROM price_cut) FROM s8
    UNION ALL SELECT 9, 'duplicate', count(*), NULL FROM s9)
SELECT step, rule, lag(rows_out) OVER (ORDER BY step) AS rows_in, rows_in - rows_out AS rows_removed, rows_out, cutoff,
       rows_out / nullif(max(rows_out) OVER (), 0) AS retained_share
FROM funnel QUALIFY step > 0
"""

RATED_LINES = f"""
SELECT *, coalesce((x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0), 0) AS implicit_rating
FROM (SELECT *, ln(1 + quantity) AS x FROM ({CLEANED_LINES}))
"""

RATING_MATRIX = f"""
SELECT customer_id, catalog_entry_id, sum(implicit_rating) AS weight FROM ({RATED_LINES}) GROUP BY 1, 2
"""

LINE_FEATURES = f"""
SELECT line_item_id, customer_id, catalog_entry_id, implicit_rating, {PRICE_CATEGORY} AS price_category,
       count(DISTINCT order_group_id) OVER (PARTITION BY customer_id) AS total_orders_customer,
       if(total_orders_customer = 1, 'one_time', 'active') AS customer_segment, order_year, order_month,
       order_dayofweek, if(order_dayofweek >= 5, 1, 0) AS is_weekend,
       count(DISTINCT customer_id) OVER (PARTITION BY catalog_entry_id) AS product_popularity
FROM ({RATED_LINES})
"""

SPLIT_BY_CUSTOMER = f"""
SELECT line_item_id, customer_id, catalog_entry_id, if(n > 1 AND place <= (n + 4) // 5, 'test', 'train') AS split
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n,
             {row_number_sql("md5('42:' || line_item_id), line_item_id", "customer_id")} AS place
      FROM ({CLEANED_LINES}))
"""

SPLIT_INTERACTIONS = f"""
SELECT *, if(('0x' || md5('42:' || customer_id || ':' || catalog_entry_id)[1:8])::BIGINT / 2 ** 32 < 0.2,
             'test', 'train') AS split
FROM ({RATING_MATRIX})
"""

SPLIT_PURCHASES = f"""
SELECT *, if({row_number_sql(f"{LINE_TIME} DESC, line_item_id", "customer_id")} = 1, 'test', 'train') AS split FROM ({PURCHASES})
"""

LEAVE_LAST_OUT = f"""
SELECT line_item_id, customer_id, catalog_entry_id, line_item_ordering, split FROM ({SPLIT_PURCHASES})
"""
