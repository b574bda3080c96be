WITH arrivals AS (
    SELECT 'review' AS kind, 'review:' || review_id AS doc_id, epoch_us(loaded_at) AS arrived FROM labelled_reviews
    UNION ALL SELECT 'news', concat('news:', request_seq, ':', entry_no), epoch_us(collected_at) FROM ingest_news
    UNION ALL SELECT 'post', concat('post:', request_seq, ':', entry_no), epoch_us(collected_at) FROM ingest_posts
)
SELECT doc_id, source, if(max(arrived) OVER (PARTITION BY kind) - arrived <= 7 * 86400000000, 2, 1) AS load_no,
       embedding
FROM build_vector_index JOIN arrivals USING (doc_id)
QUALIFY kind <> 'post' OR load_no = 2
