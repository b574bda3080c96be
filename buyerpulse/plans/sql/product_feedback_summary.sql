WITH complaints AS (
    SELECT product, topic_label AS top_complaint
    FROM labelled_reviews
    WHERE sentiment_label = 'Negative' AND topic_label IS NOT NULL
    GROUP BY product, topic_label
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, topic_label) = 1
)
SELECT product, count(*) AS review_count, count(*) FILTER (score = 1) AS positive_count,
       count(*) FILTER (score = -1) AS negative_count, avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_rating,
       max(review_day) AS last_review_day, top_complaint
FROM (
    SELECT *, TRY_CAST(regexp_extract(trim(rating, {white_space}), '^\d+(\.\d+)?$') AS DOUBLE) AS stars
    FROM dated_reviews
)
LEFT JOIN complaints USING (product)
WHERE trim(product, {white_space}) <> ''
GROUP BY product, top_complaint
