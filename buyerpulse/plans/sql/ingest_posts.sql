SELECT posts.*, left(title || ' ' || selftext, 500) AS combined_text, lower(sentiment_label) AS sentiment_label,
       sentiment_score, sentiment_numeric
FROM flatten_forum_posts AS posts JOIN text_sentiment USING (request_seq, entry_no)
WHERE corpus = 'post' AND trim(selftext, {white_space}) <> ''
