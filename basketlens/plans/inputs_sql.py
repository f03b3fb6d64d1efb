"""DuckDB SQL for the inputs of the built-in queries, plus shared SQL fragments."""

VALID_LINES = "SELECT * FROM order_lines WHERE order_status IN ('Completed', 'Shipped', 'Delivered', 'Paid')"

PURCHASES = f"SELECT * FROM ({VALID_LINES}) WHERE customer_id IS NOT NULL AND catalog_entry_id IS NOT NULL"

SOLD_LINES = f"SELECT * FROM ({PURCHASES}) WHERE order_status IN ('Completed', 'Shipped') AND quantity > 0"

REVIEWS = """
SELECT row_no, uniq_id, product_id, coalesce(product_rating, 0) AS rating,
       coalesce(product_reviews_count, 0) AS review_count, coalesce(product_category, '') AS category,
       coalesce(product_brand, '') AS brand, product_name AS name, product_image_url AS image_url,
       coalesce(product_description, '') AS description, product_tags AS tags
FROM product_reviews
"""

LINE_SCORE = (
    "1 + ln(1 + greatest(coalesce(extended_price, 0), 0)) + 0.2 * coalesce(quantity, 0)"
)

LINE_TIME = "coalesce(line_item_ordering, TIMESTAMP '1970-01-01')"

PRICE_CATEGORY = """
CASE WHEN placed_price < 0 THEN NULL WHEN placed_price <= 50 THEN 'low' WHEN placed_price <= 200 THEN 'medium'
     WHEN placed_price <= 500 THEN 'high' WHEN placed_price <= 1000 THEN 'premium'
     WHEN placed_price > 1000 THEN 'luxury' END
"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip(expr: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def total(expr: str) -> str:
    """Build a sum expression that treats nulls as 0 and rounds to 2 decimal places."""
    return f"round(coalesce(sum({expr}), 0), 2)"


def elapsed_days_sql(start: str, end: str) -> str:
    """Build an expression for the number of full 24-hour periods between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) // 86400000000"


def row_number_sql(order: str, partition_by: str = "NULL") -> str:
    """Build a ``row_number()`` window expression cast to a 32-bit integer."""
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order}) AS INTEGER)"


def clean_lines_sql(lines_query: str, order: str) -> str:
    """Build a query that validates lines, removes quantity and price outliers, and deduplicates.

    Among duplicates, the first row by ``order`` is kept.
    """
    return f"""
    WITH in_range AS (
        SELECT * FROM ({lines_query})
        WHERE customer_id IS NOT NULL AND catalog_entry_id IS NOT NULL AND quantity > 0 AND placed_price >= 0),
    usual_quantity AS (SELECT * FROM in_range WHERE quantity <= (SELECT quantile_cont(quantity, 0.99) FROM in_range)),
    usual_price AS (
        SELECT * FROM usual_quantity
        WHERE placed_price <= (SELECT quantile_cont(placed_price, 0.99) FROM usual_quantity))
    SELECT * REPLACE ({strip("product_name")} AS product_name, upper({strip("market_id")}) AS market_id),
           year(line_item_ordering)::INTEGER AS order_year, month(line_item_ordering)::INTEGER AS order_month,
           (isodow(line_item_ordering) - 1)::INTEGER AS order_dayofweek
    FROM usual_price
    QUALIFY {row_number_sql(order, "order_group_id, customer_id, catalog_entry_id")} = 1
    """


def histograms_sql(values_query: str) -> str:
    """Build a query that computes an equal-width histogram per series from ``(series, x, bins)`` rows."""
    return f"""
    WITH known AS (SELECT * FROM ({values_query}) t(series, x, bins) WHERE x IS NOT NULL),
    ranges AS (
        SELECT series, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM known GROUP BY series, bins),
    counts AS (
        SELECT series, least(floor((x - lo) * bins / (hi - lo)), bins - 1) AS bin, count(*) AS n
        FROM known JOIN ranges USING (series, bins) GROUP BY 1, 2),
    grid AS (SELECT *, unnest(range(bins)) AS bin FROM ranges)
    SELECT series, grid.bin::INTEGER AS bin, lo + grid.bin * (hi - lo) / bins AS bin_low,
           lo + (grid.bin + 1) * (hi - lo) / bins AS bin_high, coalesce(n, 0) AS n
    FROM grid LEFT JOIN counts USING (series, bin)
    """


def cosine_similarity_sql(entries_query: str) -> str:
    """Build a query that computes pairwise cosine similarity from ``(id, feature, weight)`` rows.

    The query returns ``(id, other, similarity)`` for every pair of vectors that share a feature.
    """
    return f"""
    WITH unit AS (
        SELECT id, feature, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS weight
        FROM ({entries_query}) t(id, feature, weight) WHERE weight > 0)
    SELECT a.id, b.id AS other, sum(a.weight * b.weight) AS similarity
    FROM unit a JOIN unit b USING (feature) GROUP BY 1, 2
    """


def nearest(pairs_query: str, id_col: str, k: int) -> str:
    """Build a query for the ``k`` nearest neighbors of each ID from ``(id, other, similarity, ...)`` rows."""
    return f"""
    SELECT id AS {id_col}, {row_number_sql("round(similarity, 9) DESC, other", "id")} AS rank, other AS neighbor_id,
           * EXCLUDE (id, other)
    FROM ({pairs_query}) WHERE id <> other QUALIFY rank <= {k}
    """


def tfidf_sql(
    documents_query: str, token_pattern: str, vocabulary_size: int | None = None
) -> str:
    """Build a query that computes L2-normalized TF-IDF as ``(id, term, term_count, weight)`` from ``(id, text)`` rows."""
    return f"""
    WITH texts AS (SELECT * FROM ({documents_query}) t(id, text)),
    counts AS (
        SELECT id, term, count(*) AS term_count
        FROM (SELECT id, unnest(regexp_extract_all(lower(text), '{token_pattern}')) AS term FROM texts)
        WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY 1, 2),
    vocabulary AS (
        SELECT term, 1 + ln((1 + (SELECT count(*) FROM texts)) / (1 + count(*))) AS idf
        FROM counts GROUP BY 1 ORDER BY sum(term_count) DESC, term LIMIT {vocabulary_size or "ALL"})
    SELECT id, term, term_count, term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY id)) AS weight
    FROM counts JOIN vocabulary USING (term)
    """


EXTRACT_COLUMNS = """
order_group_id, customer_id, catalog_entry_id, product_name, quantity, extended_price, placed_price, market_id,
line_item_ordering, order_status
"""

CLEANED_LINES = clean_lines_sql(
    f"SELECT line_item_id, {EXTRACT_COLUMNS} FROM ({SOLD_LINES})", "line_item_id"
)
