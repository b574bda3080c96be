SELECT request_seq, entry_no, run_id, 'Reddit' AS source, category, search_query,
       coalesce(entry ->> '$.data.title', '') AS title,
       coalesce(entry ->> '$.data.selftext', '') AS selftext,
       coalesce(entry ->> '$.data.subreddit', '') AS subreddit,
       coalesce(CAST(entry ->> '$.data.score' AS BIGINT), 0) AS score,
       coalesce(CAST(entry ->> '$.data.num_comments' AS BIGINT), 0) AS num_comments,
       to_timestamp(if(seconds >= -62135596800 AND seconds < 253402300800, seconds, NULL)) AS created_date,
       collected_at
FROM (SELECT *, coalesce(CAST(entry ->> '$.data.created_utc' AS DOUBLE), 0) AS seconds FROM response_entries)
WHERE feed = 'post'
