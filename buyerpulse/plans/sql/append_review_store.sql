SELECT source, CAST(date_trunc('month', review_day) AS DATE) AS month_start, count(*) AS review_count,
       count(*) FILTER (age <= 28 * 86400000000) AS second_load_count,
       CAST(coalesce(sum(length(review_text)), 0) AS BIGINT) AS text_chars
FROM (SELECT *, max(epoch_us(loaded_at)) OVER () - epoch_us(loaded_at) AS age FROM dated_reviews)
GROUP BY ALL
