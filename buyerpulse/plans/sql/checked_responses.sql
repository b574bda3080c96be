-- Every response of every feed once, with the reason it failed or else its body as `payload`.
WITH landed AS (
    SELECT 'news' AS feed, * FROM news_responses
    UNION BY NAME SELECT 'post' AS feed, * FROM post_responses
    UNION BY NAME SELECT 'product' AS feed, * FROM product_responses
    UNION BY NAME SELECT 'review' AS feed, * FROM review_responses
),
shapes AS (
    SELECT *, if(json_valid(body), body, NULL) AS document,
           json_type(document, CASE feed
               WHEN 'news' THEN '$.articles' WHEN 'post' THEN '$.data.children'
               WHEN 'product' THEN '$.data.products' ELSE '$.data.reviews'
           END) AS entries,
           CASE feed
               WHEN 'news' THEN json_type(document, '$.articles[*]') || json_type(document, '$.articles[*].source')
               WHEN 'post' THEN [json_type(document, '$.data')] || json_type(document, '$.data.children[*]')
                   || json_type(document, '$.data.children[*].data')
               WHEN 'product' THEN [json_type(document, '$.data')] || json_type(document, '$.data.products[*]')
               ELSE [json_type(document, '$.data')] || json_type(document, '$.data.reviews[*]')
           END AS objects,
           json_type(document, '$.data.children[*].data.score')
               || json_type(document, '$.data.children[*].data.num_comments') AS integers,
           json_type(document, '$.data.children[*].data.created_utc') AS numbers,
           json_type(document, '$.data.reviews[*].verified_purchase') AS flags
    FROM landed
)
SELECT feed, request_seq, run_id, category, search_query, asin, status, collected_at, body,
       CASE
           WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
           WHEN json_type(document) = 'OBJECT'
               AND list_has_all(['NULL', 'ARRAY'], [entries])
               AND list_has_all(['NULL', 'OBJECT'], objects)
               AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], integers)
               AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], numbers)
               AND list_has_all(['NULL', 'BOOLEAN'], flags) THEN NULL
           ELSE 'bad_body'
       END AS reason,
       if(reason IS NULL, document, NULL) AS payload
FROM shapes
