SELECT request_seq AS review_id, sentiment_label, sentiment_score, sentiment_numeric
FROM text_sentiment
WHERE corpus = 'shop'
