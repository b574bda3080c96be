-- One row per entry of the sound responses of all feeds.
SELECT * EXCLUDE (entries), unnest(entries) AS entry, CAST(generate_subscripts(entries, 1) AS INT) AS entry_no
FROM (
    SELECT feed, request_seq, run_id, category, search_query, asin, collected_at, CASE feed
        WHEN 'news' THEN json_extract(payload, '$.articles[*]')
        WHEN 'post' THEN json_extract(payload, '$.data.children[*]')
        WHEN 'product' THEN json_extract(payload, '$.data.products[*]')
        ELSE json_extract(payload, '$.data.reviews[*]')
    END AS entries
    FROM checked_responses
)
