-- Both marketplaces under common columns, before cleaning.
SELECT 'flipkart' AS source, review_id, cells[1] AS product, cells[2] AS review_text, cells[3] AS review_title,
       cells[4] AS rating, NULL AS category, NULL AS review_date, NULL AS sentiment_label
FROM (
    SELECT review_id, [
        trim(regexp_replace(regexp_replace(cell, '[^\x00-\x7F]', ' ', 'g'), '[{space}]+', ' ', 'g'))
        FOR cell IN [product_name, summary, review, rate]
    ] AS cells
    FROM shop_reviews
)
UNION ALL
SELECT 'amazon', review_id, product_name, user_review, NULL, star_rating, category, date_of_review, sentiment
FROM sheet_reviews
