SELECT *, negative_count / nullif(sum(negative_count) OVER (PARTITION BY category), 0) AS complaint_share,
       CAST(row_number() OVER (PARTITION BY category ORDER BY negative_count DESC, topic_label) AS INT)
           AS complaint_rank
FROM (
    SELECT category, topic_label, count(*) AS review_count, count(*) FILTER (score = -1) AS negative_count,
           sum(score) / count(*) AS mean_sentiment
    FROM dated_reviews
    WHERE category IS NOT NULL AND topic_label IS NOT NULL AND score IS NOT NULL
    GROUP BY ALL
)
