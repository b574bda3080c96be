WITH products AS (
    SELECT product_name, regexp_replace(' ' || lower(product_name) || ' ', '[^a-z]+', ' ', 'g') AS text,
           count(*) AS review_count
    FROM (SELECT product_name FROM shop_reviews UNION ALL SELECT product_name FROM sheet_reviews)
    GROUP BY product_name
)
SELECT keyword_id,
       CAST(row_number() OVER (PARTITION BY keyword_id ORDER BY review_count DESC, product_name) AS INT) AS hit_rank,
       category, keyword, product_name, review_count
FROM products JOIN keyword_phrases ON feed = 'product' AND contains(text, words)
QUALIFY hit_rank <= 5
