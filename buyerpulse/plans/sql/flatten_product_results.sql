SELECT request_seq, entry_no, run_id, category, search_query AS keyword_used, entry ->> 'asin' AS asin,
       entry ->> 'title' AS product_title, entry ->> 'brand' AS brand, entry ->> 'price' AS price, collected_at
FROM response_entries
WHERE feed = 'product'
