WITH posts AS (
    SELECT request_seq, entry_no, title, selftext, score
    FROM flatten_forum_posts
    QUALIFY row_number() OVER (PARTITION BY title, selftext, subreddit, created_date ORDER BY request_seq, entry_no) = 1
),
matches AS (
    SELECT DISTINCT keyword_id, category, request_seq, entry_no, title, score
    FROM (
        SELECT *, regexp_replace(' ' || lower(unnest([title, selftext])) || ' ', '[^a-z]+', ' ', 'g') AS text FROM posts
    )
    JOIN keyword_phrases ON feed = 'post' AND contains(text, words)
)
SELECT keyword_id,
       CAST(row_number() OVER (PARTITION BY keyword_id ORDER BY score DESC, request_seq, entry_no) AS INT) AS hit_rank,
       category, request_seq, entry_no, title, score
FROM matches
QUALIFY hit_rank <= 100
