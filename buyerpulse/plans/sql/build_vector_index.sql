SELECT doc_id, source, text, metadata, coalesce(embedding, [CAST(0 AS FLOAT) FOR place IN range(32)]) AS embedding
FROM render_documents LEFT JOIN text_embeddings USING (text)
