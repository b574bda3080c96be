SELECT review_id,
       (SELECT cleaned FROM cleaned_texts WHERE raw = kept.product_name) AS product_name,
       (SELECT cleaned FROM cleaned_texts WHERE raw = kept.price) AS price,
       (SELECT cleaned FROM cleaned_texts WHERE raw = kept.rate) AS rate,
       (SELECT cleaned FROM cleaned_texts WHERE raw = kept.review) AS review,
       (SELECT cleaned FROM cleaned_texts WHERE raw = kept.summary) AS summary
FROM (
    SELECT * FROM shop_reviews
    QUALIFY row_number() OVER (PARTITION BY product_name, price, rate, review, summary ORDER BY review_id) = 1
) AS kept
