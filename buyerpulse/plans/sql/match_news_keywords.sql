WITH articles AS (
    SELECT url, published_at, CAST(make_timestamp(epoch_us(collected_at)) AS DATE) AS collected_day,
           [title, description, content] AS fields
    FROM flatten_news_articles
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY request_seq, entry_no) = 1
),
fields AS (
    SELECT url, regexp_replace(' ' || lower(unnest(fields)) || ' ', '[^a-z]+', ' ', 'g') AS text
    FROM articles JOIN publication_days USING (published_at)
    WHERE published_day >= collected_day - 7
)
SELECT DISTINCT url, keyword_id, category, keyword
FROM fields JOIN keyword_phrases ON feed = 'news' AND contains(text, words)
