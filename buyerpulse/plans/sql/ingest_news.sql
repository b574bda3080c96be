SELECT articles.*, sentiment_label
FROM flatten_news_articles AS articles JOIN text_sentiment USING (request_seq, entry_no)
WHERE corpus = 'news'
QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY request_seq, entry_no) = 1
