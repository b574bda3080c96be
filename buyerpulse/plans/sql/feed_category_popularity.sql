SELECT feed, category, count(*) AS mentions,
       CAST(row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, category) AS INT) AS category_rank
FROM (SELECT 'post' AS feed, category FROM ingest_posts UNION ALL SELECT 'news', category FROM ingest_news)
GROUP BY feed, category
