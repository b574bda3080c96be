SELECT request_seq, entry_no, run_id, asin,
       trim(coalesce(entry ->> 'review_title', ''), {white_space}) AS review_title,
       trim(coalesce(entry ->> 'review_text', ''), {white_space}) AS review_text,
       entry ->> 'rating' AS rating, entry ->> 'review_date' AS review_date, entry ->> 'reviewer_name' AS reviewer,
       CAST(entry ->> 'verified_purchase' AS BOOLEAN) AS verified_purchase, collected_at
FROM response_entries
WHERE feed = 'review'
