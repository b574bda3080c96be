WITH listings AS (
    SELECT run_id, asin, category, keyword_used, product_title, brand, price
    FROM flatten_product_results
    WHERE entry_no <= 5 AND asin <> ''
    QUALIFY row_number() OVER (PARTITION BY run_id, asin ORDER BY request_seq, entry_no) = 1
)
SELECT run_id, asin, review_text, 'Amazon_RapidAPI' AS source, category, keyword_used, product_title, brand, price,
       rating, review_title, review_date, reviewer, verified_purchase, collected_at, sentiment_label
FROM flatten_product_reviews JOIN listings USING (run_id, asin) JOIN text_sentiment USING (request_seq, entry_no)
WHERE corpus = 'review'
QUALIFY row_number() OVER (PARTITION BY run_id, asin, review_text ORDER BY request_seq, entry_no) = 1
