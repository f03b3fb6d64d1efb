"""DuckDB SQL equivalents of the ``reviews`` queries. The recommenders use brute-force similarity search."""

from basketlens.plans.inputs_sql import (
    REVIEWS,
    cosine_similarity_sql,
    histograms_sql,
    nearest,
    row_number_sql,
    tfidf_sql,
)

_PRODUCTS = f"SELECT * FROM ({REVIEWS}) WHERE product_id IS NOT NULL QUALIFY {row_number_sql('row_no', 'product_id')} = 1"

_PRODUCT_DETAIL_COLUMNS = "name, review_count, brand, image_url, rating"

REVIEW_SUMMARY = f"""
WITH reviews AS (SELECT * EXCLUDE (row_no) FROM ({REVIEWS}))
SELECT count(*) AS n_rows, count(DISTINCT uniq_id) AS n_users, count(DISTINCT product_id) AS n_products,
       count(DISTINCT rating) AS n_rating_values,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS n_duplicates
FROM reviews
"""

RATING_PROFILE = f"""
SELECT rating, count(*) AS n_reviews, 100 * count(*) / sum(count(*)) OVER () AS pct,
       avg(review_count) AS mean_review_count,
       avg(try_cast(regexp_extract(uniq_id, '[0-9]+') AS DOUBLE)) AS mean_user_no
FROM ({REVIEWS}) GROUP BY 1
"""

REVIEW_DEGREE_HISTOGRAMS = histograms_sql("""
SELECT 'user', count(*)::DOUBLE, 10 FROM product_reviews WHERE uniq_id IS NOT NULL GROUP BY uniq_id
UNION ALL SELECT 'product', count(*), 10 FROM product_reviews WHERE product_id IS NOT NULL GROUP BY product_id
""")

MOST_REVIEWED_PRODUCTS = f"""
SELECT {row_number_sql("count(*) DESC, product_id")} AS rank, product_id, count(*) AS n_reviews
FROM product_reviews WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY rank <= 5
"""

TOP_RATED_PRODUCTS = f"""
SELECT {row_number_sql("mean_rating DESC, name, shown, brand, image_url")} AS rank, name, trunc(shown)::BIGINT AS review_count,
       brand, image_url, mean_rating, trunc(mean_rating)::BIGINT AS rating
FROM (SELECT name, review_count AS shown, brand, image_url, round(avg(rating), 9) AS mean_rating
      FROM ({REVIEWS}) WHERE name IS NOT NULL AND image_url IS NOT NULL GROUP BY 1, 2, 3, 4)
QUALIFY rank <= 10
"""

REVIEW_RATING_MATRIX = f"""
SELECT uniq_id, product_id, avg(rating) AS mean_rating
FROM ({REVIEWS}) WHERE uniq_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
"""


def _tags_sql(column: str) -> str:
    tokens = rf"regexp_extract_all(lower({column}), '[\p{{L}}\p{{N}}]+')"
    return f"coalesce(array_to_string([w FOR w IN {tokens} IF NOT list_contains(stop, w)], ', '), '') AS {column}_tags"


REVIEW_TAGS = f"""
SELECT *, concat_ws(', ', category_tags, brand_tags, description_tags) AS tags
FROM (SELECT row_no, {_tags_sql("category")}, {_tags_sql("brand")}, {_tags_sql("description")}
      FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop FROM ({REVIEWS})))
"""

_TAG_WEIGHTS = tfidf_sql(
    f"SELECT product_id, concat_ws(' ', category, brand, description) FROM ({_PRODUCTS})",
    r"[\p{L}\p{N}]{2,}",
)

TAG_TFIDF = f"SELECT id AS product_id, term, term_count, weight FROM ({_TAG_WEIGHTS})"

_TAG_COSINES = cosine_similarity_sql(f"SELECT id, term, weight FROM ({_TAG_WEIGHTS})")

TAG_SIMILAR_PRODUCTS = nearest(_TAG_COSINES, "product_id", 10)

REVIEW_CONTENT_RECOMMENDATIONS = f"""
WITH seeds AS (
    SELECT product_name AS item_name, first(product_id ORDER BY row_no) AS id
    FROM product_reviews WHERE product_id IS NOT NULL GROUP BY 1)
SELECT request_id, {row_number_sql("round(similarity, 9) DESC, other", "request_id")} AS rank, product_id, similarity, {_PRODUCT_DETAIL_COLUMNS}
FROM rec_requests JOIN seeds USING (item_name) JOIN ({_TAG_COSINES}) USING (id) JOIN ({_PRODUCTS}) ON product_id = other
WHERE id <> other QUALIFY rank <= coalesce(top_n, 10)
"""

_USER_CF_RANKING = f"""
WITH rated AS (SELECT * FROM ({REVIEW_RATING_MATRIX}) WHERE mean_rating > 0),
scores AS (
    SELECT id AS uniq_id, product_id, max(similarity) AS score
    FROM ({cosine_similarity_sql("FROM rated")}) JOIN rated ON rated.uniq_id = other GROUP BY 1, 2),
unrated AS (SELECT * FROM scores ANTI JOIN rated USING (uniq_id, product_id))
SELECT uniq_id, {row_number_sql("round(score, 9) DESC, product_id", "uniq_id")} AS rank, product_id, score, {_PRODUCT_DETAIL_COLUMNS}
FROM unrated JOIN (SELECT product_id, {_PRODUCT_DETAIL_COLUMNS} FROM ({_PRODUCTS})) USING (product_id)
"""

REVIEW_USER_CF_RECOMMENDATIONS = f"SELECT * FROM ({_USER_CF_RANKING}) WHERE rank <= 10"

REVIEW_HYBRID_RECOMMENDATIONS = f"""
WITH entries AS (
    SELECT request_id, 1 AS turn, rank AS place, 'content' AS source, product_id, {_PRODUCT_DETAIL_COLUMNS}
    FROM ({REVIEW_CONTENT_RECOMMENDATIONS})
    UNION ALL
    SELECT request_id, 2, rank, 'collaborative', product_id, {_PRODUCT_DETAIL_COLUMNS}
    FROM rec_requests JOIN ({_USER_CF_RANKING}) USING (uniq_id) WHERE rank <= coalesce(top_n, 10)),
different AS (SELECT * FROM entries QUALIFY {row_number_sql("turn, place", f"request_id, {_PRODUCT_DETAIL_COLUMNS}")} = 1)
SELECT request_id, {row_number_sql("turn, place", "request_id")} AS rank, source, product_id, {_PRODUCT_DETAIL_COLUMNS}
FROM different QUALIFY rank <= 10
"""
