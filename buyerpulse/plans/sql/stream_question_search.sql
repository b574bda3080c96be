SELECT question_id, hit_rank, doc_id, distance, asked_at
FROM similarity_search JOIN analyst_questions USING (question_id)
