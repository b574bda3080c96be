SELECT topic_label, count(*) AS review_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, topic_label) AS INT) AS topic_rank
FROM labelled_reviews
WHERE topic_label IS NOT NULL
GROUP BY topic_label
