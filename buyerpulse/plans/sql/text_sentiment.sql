-- The word model's verdict on every shop review, article, post and fetched review.
WITH texts AS (
    SELECT 'shop' AS corpus, review_id AS request_seq, 0 AS entry_no, [summary] AS fields, 512 AS word_limit
    FROM shop_reviews
    UNION ALL SELECT 'news', request_seq, entry_no, [title, description, content], 512 FROM flatten_news_articles
    UNION ALL SELECT 'post', request_seq, entry_no, [left(title || ' ' || selftext, 500)], 512 FROM flatten_forum_posts
    UNION ALL SELECT 'review', request_seq, entry_no, [review_title, review_text], 256 FROM flatten_product_reviews
),
words AS (
    SELECT corpus, request_seq, entry_no, trim(text, {white_space}) = '' AS is_blank,
           unnest(regexp_extract_all(lower(text), '[a-z]+')[:word_limit] || ['']) AS word
    FROM (SELECT *, coalesce(array_to_string(fields, ' '), '') AS text FROM texts)
),
logits AS (
    SELECT corpus, request_seq, entry_no, is_blank, coalesce(sum(negative_weight), 0) AS negative,
           coalesce(sum(neutral_weight), 0) AS neutral, coalesce(sum(positive_weight), 0) AS positive
    FROM words LEFT JOIN word_model USING (word)
    GROUP BY ALL
)
SELECT corpus, request_seq, entry_no,
       CASE WHEN positive > greatest(negative, neutral) THEN 1 WHEN negative > greatest(neutral, positive) THEN -1
            ELSE 0 END AS sentiment_numeric,
       ['Negative', 'Neutral', 'Positive'][sentiment_numeric + 2] AS sentiment_label,
       if(is_blank, 0, 1 / (exp(negative - top) + exp(neutral - top) + exp(positive - top))) AS sentiment_score
FROM (SELECT *, greatest(negative, neutral, positive) AS top FROM logits)
