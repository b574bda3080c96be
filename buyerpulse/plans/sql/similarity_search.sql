WITH distances AS (
    SELECT question_id, doc_id,
           list_distance(CAST(asked.embedding AS DOUBLE[]), CAST(documents.embedding AS DOUBLE[])) AS distance
    FROM analyst_questions
    JOIN text_embeddings AS asked ON asked.text = question
    JOIN build_vector_index AS documents ON true
)
SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY distance, doc_id) AS INT) AS hit_rank,
       doc_id, distance
FROM distances
QUALIFY hit_rank <= 10
