-- The prompts without their instructions.
SELECT question_id, question, list(doc_id ORDER BY hit_rank) AS doc_ids,
       string_agg(text, E'\n\n' ORDER BY hit_rank) AS context
FROM similarity_search JOIN analyst_questions USING (question_id) JOIN render_documents USING (doc_id)
GROUP BY question_id, question
