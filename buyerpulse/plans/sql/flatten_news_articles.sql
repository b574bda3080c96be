SELECT request_seq, entry_no, run_id, entry ->> '$.source.name' AS source, entry ->> 'author' AS author,
       entry ->> 'title' AS title, entry ->> 'description' AS description, entry ->> 'content' AS content,
       entry ->> 'url' AS url, entry ->> 'urlToImage' AS image_url, entry ->> 'publishedAt' AS published_at,
       category, search_query AS query_used, collected_at
FROM response_entries
WHERE feed = 'news'
