SELECT category, coalesce(reviews, 0) AS review_mentions, coalesce(posts, 0) AS post_mentions,
       coalesce(articles, 0) AS news_mentions
FROM (SELECT category, count(*) AS reviews FROM labelled_reviews GROUP BY ALL)
FULL JOIN (SELECT category, count(*) AS posts FROM ingest_posts GROUP BY ALL) USING (category)
FULL JOIN (SELECT category, count(*) AS articles FROM ingest_news GROUP BY ALL) USING (category)
WHERE category IS NOT NULL
