SELECT category, doc_count, coalesce(terms, 0) AS vocabulary_size, CASE
    WHEN doc_count < 20 THEN 'too_few_documents' WHEN vocabulary_size < 5 THEN 'too_few_terms' ELSE 'eligible'
END AS verdict
FROM (SELECT category, count(*) AS doc_count FROM sheet_documents GROUP BY ALL)
LEFT JOIN (SELECT category, count(*) AS terms FROM category_vocabulary GROUP BY ALL) USING (category)
