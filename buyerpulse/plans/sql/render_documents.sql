SELECT 'review:' || review_id AS doc_id, source,
       concat('Product: ', product, E'\nReview: ', review_text, E'\nSentiment: ', sentiment_label,
              E'\nCategory: ', category, E'\nTopic: ', topic_label) AS text,
       MAP {'source': source, 'product': product, 'category': category, 'sentiment': sentiment_label} AS metadata
FROM labelled_reviews
UNION ALL
SELECT concat('news:', request_seq, ':', entry_no), 'news',
       concat('News Title: ', title, E'\nDescription: ', description, E'\nContent: ', content,
              E'\nCategory: ', category, E'\nSentiment: ', sentiment_label),
       MAP {'source': 'news', 'category': category, 'sentiment': sentiment_label}
FROM ingest_news
UNION ALL
SELECT concat('post:', request_seq, ':', entry_no), 'reddit',
       concat('Reddit Post: ', title, E'\nDiscussion: ', selftext, E'\nCategory: ', category),
       MAP {'source': 'reddit', 'subreddit': subreddit, 'category': category}
FROM ingest_posts
