SELECT 'total' AS panel, NULL AS category, NULL AS label, NULL AS period_end, count(*) AS row_count
FROM labelled_reviews
UNION ALL
SELECT if(corpus = 'news', 'news_sentiment', 'sentiment'), NULL, sentiment_label, NULL, row_count
FROM sentiment_distribution
UNION ALL SELECT 'topic', NULL, topic_label, NULL, review_count FROM topic_distribution
UNION ALL
SELECT 'review_category', category, NULL, NULL, review_mentions FROM cross_source_comparison WHERE review_mentions > 0
UNION ALL SELECT 'category_sentiment', category, sentiment_label, NULL, review_count FROM category_sentiment_counts
UNION ALL SELECT 'weekly_sentiment', NULL, sentiment_label, week_end, review_count FROM weekly_sentiment_counts
UNION ALL SELECT 'monthly_demand', category, NULL, month_end, review_count FROM monthly_category_demand
UNION ALL SELECT feed || '_category', category, NULL, NULL, mentions FROM feed_category_popularity
