-- The product API reviews with the sentiment of their whole stars, or ''.
SELECT * EXCLUDE (stars), CASE
    WHEN stars IN (1, 2) THEN 'Negative' WHEN stars = 3 THEN 'Neutral' WHEN stars IN (4, 5) THEN 'Positive' ELSE ''
END AS rating_label
FROM (
    SELECT *, TRY_CAST(regexp_extract(trim(rating, {white_space}), '^\d+(\.\d+)?$') AS DOUBLE) AS stars
    FROM ingest_api_reviews
)
